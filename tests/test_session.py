"""A session that names no shared folder takes the one a caller gives."""

import os
import subprocess
import sys
from pathlib import Path

REPO = Path(__file__).resolve().parent.parent

FRESH_SESSION = """
import sys
from shopfold.session import local_session, shared_dir
spark = local_session(cores=1, checkpoint_dir=sys.argv[1])
print("SHARED", shared_dir(spark))
"""


def test_checkpoint_folder_fills_in_where_the_session_names_none(tmp_path):
    # An empty configuration folder, so no defaults file names a checkpoint folder.
    conf = tmp_path / "conf"
    conf.mkdir()
    folder = tmp_path / "shared"
    env = {**os.environ, "SPARK_CONF_DIR": str(conf)}
    done = subprocess.run(
        [sys.executable, "-c", FRESH_SESSION, str(folder)],
        cwd=REPO, env=env, capture_output=True, text=True, timeout=300,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    shared = [line for line in done.stdout.splitlines() if line.startswith("SHARED ")]
    assert shared and str(folder) in shared[0]
