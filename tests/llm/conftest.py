import os

import pytest

from shopfold.llm.byte_bpe import read_ranks
from shopfold.llm.common import prepare

#: Made-up texts with odd cases: null, empty, blank, repeated, and equal up to white space.
ODD_TEXTS = [None, "", " \t\n", "one two three four five", "one  two\nthree four five", "one two three four five", "x", "12 . 7", "Ünï código 漢字\x1c  end ", "a" * 5000]


@pytest.fixture(scope="session")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture
def documents(spark):
    """Odd texts, with an extra column whose name clashes with result columns."""
    prepare(spark)
    rows = [(k, text, "en", "kept?") for k, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string").repartition(3)
