"""Tables stored for lookups: sorted by key, with a Bloom filter of the keys in each row group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Up to this many keys are stated in the scan's filter; more are joined.
STATED_KEYS = 1000


def write_keyed(rows: DataFrame, path: str, key: str) -> None:
    """Writes ``rows`` to the new folder ``path`` so that ``read_keys`` opens few of its row groups."""
    (
        rows.repartitionByRange(key)
        .sortWithinPartitions(key)
        .write.option(f"parquet.bloom.filter.enabled#{key}", "true")
        .option("parquet.bloom.filter.adaptive.enabled", "true")
        .parquet(path)
    )


def read_keys(wanted: DataFrame, path: str, key: str) -> DataFrame:
    """The stored rows whose ``key`` is in ``wanted``, each once.

    The keys' ranges and Bloom filters rule out row groups before they are read. A table
    of many keys touches most row groups anyway and is joined instead.
    """
    keys = wanted.select(key).dropna().distinct()
    stored = wanted.sparkSession.read.parquet(path)
    few = [row[0] for row in keys.limit(STATED_KEYS + 1).collect()]
    if len(few) > STATED_KEYS:
        return stored.join(keys, key, "left_semi")
    return stored.where(F.col(key).isin(few))
