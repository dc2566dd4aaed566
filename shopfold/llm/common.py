"""Helpers that the corpus operators share."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfold.session import configure, work_dir

#: Rows per Arrow batch; texts can be long, so batches stay well below Spark's default.
BATCH_ROWS = 1000


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the session settings that the corpus operators assume."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return spark


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage at a table every executor can reach, so a lost
    executor never forces the steps before it to run again.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hashed(rows: DataFrame) -> DataFrame:
    """``rows`` with a hash of their ``vector``, to stand before it in the keys of joins and windows.

    Spark sorts by such keys, and comparing numbers first leaves few arrays to compare.
    """
    return rows.withColumn("hash", F.xxhash64("vector"))


_BEFORE_WORD = re.compile(r" (?=\S)")
_OTHER_SPACE = re.compile(r" (?!\S)")


def chunks(text: str) -> tuple[str, list[str]]:
    """Cut a text at every space that a visible character follows: the first chunk, and the others without that space.

    The split patterns of byte-level tokenizers always start a new match there,
    so chunks can be encoded one by one, each with its space before it.
    """
    first, *rest = _BEFORE_WORD.split(text) if _OTHER_SPACE.search(text) else text.split(" ")
    return first, rest


class Memo(dict):
    """Remembers what ``encode`` gives for words; when full, forgets those met last.

    ``encode`` maps a list of new words to one value each, never None. Frequent words
    are met early and so stay. Forgetting only costs time: a word that returns is
    encoded again.
    """

    def __init__(self, encode: Callable[[list], Iterable], most: int = 400_000, longest: int = 64):
        super().__init__()
        self.encode, self.most, self.longest = encode, most, longest

    def values_of(self, words: list) -> list:
        values = list(map(self.get, words))
        if None not in values:
            return values
        new = list(dict.fromkeys(w for w, value in zip(words, values) if value is None))
        found = dict(zip(new, self.encode(new), strict=True))
        if len(self) > self.most:
            for word in list(islice(reversed(self), self.most // 2)):
                del self[word]
        self.update((w, value) for w, value in found.items() if len(w) <= self.longest)
        return [found[w] if value is None else value for w, value in zip(words, values)]
