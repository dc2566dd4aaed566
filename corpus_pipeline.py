"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder) and gives a
DataFrame, which ``run`` writes as Parquet and hands to the next step. All but the
last give the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfold.llm import exact_dedup, language, packing, simhash
from shopfold.llm.common import prepare, staged
from shopfold.llm.queries import table, vocabulary


def keep_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop null texts and those without a letter, and name the language of documents that don't state theirs.

    The documents that state one are what the names are learned from; if none does, ``lang`` stays null.
    """
    prepare(spark)
    model = language.train(docs, F.col("doc_id").cast("string"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select("*", language.predict_language(F.col("text"), model).alias("_found"))
    found = found.where(F.col("_found.lang") != "und")
    return found.withColumn("lang", F.coalesce("lang", "_found.lang")).drop("_found")


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of equal texts."""
    prepare(spark)
    return _without(docs, exact_dedup.exact_duplicates(docs).where("doc_id <> keep_id"))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    prepare(spark)
    groups = simhash.near_duplicates(docs, words_per_shingle=4, max_bits=4)
    return _without(docs, groups.where("doc_id <> component_id"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents that are left into sequences of at most 2048 tokens."""
    prepare(spark)
    return packing.pack(docs, vocabulary(), size=2048, end_id=0)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    # Written first, so that Spark knows the size and broadcasts the ids only when they are few.
    return docs.join(staged(dropped.select("doc_id"), "dropped"), "doc_id", "left_anti").select(*docs.columns)


STAGES = [
    ("language", keep_known_language),
    ("exact_copies", keep_one_exact_copy),
    ("near_copies", keep_one_near_copy),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs
