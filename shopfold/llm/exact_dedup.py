"""Exact deduplication by merging sorted runs of text digests."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfold.llm.common import staged

RUN = "digest string, n_bytes long, keep_id long, group_size long, slot int"


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _merge_run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge neighbouring rows of equal digest and length in a sorted partition."""
    held = None
    for frame in frames:
        if held is not None:
            frame = pd.concat([held, frame], ignore_index=True)
        if frame.empty:
            continue
        digest, size = frame["digest"].to_numpy(), frame["n_bytes"].to_numpy()
        first = np.flatnonzero(np.r_[True, (digest[1:] != digest[:-1]) | (size[1:] != size[:-1])])
        merged = frame.iloc[first].copy()
        merged["keep_id"] = np.minimum.reduceat(frame["keep_id"].to_numpy(), first)
        merged["group_size"] = np.add.reduceat(frame["group_size"].to_numpy(), first)
        held = merged.iloc[-1:]
        yield merged.iloc[:-1]
    if held is not None:
        yield held


def merge_runs(rows: DataFrame, rounds: int = 2) -> DataFrame:
    """One row per digest and length with its smallest id and its number of rows.

    Every partition first sorts its digests into a run and merges equal ones, so
    a text that fills a third of the table leaves each partition as one row.
    Then the partitions, numbered in binary, exchange runs: a round fixes some
    bits of the partition number to those of the digest, and each receiver merges
    the runs of all partitions that differ in these bits only. After the last
    round a digest has a single owner, no partition ever holds more than its share
    of the digests, and each level passes on verified minima only: rows count as
    equal when both SHA-256 and byte length agree.
    """
    spark = rows.sparkSession
    bits = max(rounds, (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())
    runs = rows.withColumn("slot", F.spark_partition_id().bitwiseAND(2**bits - 1).cast("int"))
    order = ("digest", "n_bytes", "keep_id")
    runs = runs.sortWithinPartitions(*order).mapInPandas(_merge_run, RUN)
    owner = F.conv(F.substring("digest", 1, 7), 16, 10).cast("int")
    for k in range(rounds):
        mask = 2 ** (bits * (k + 1) // rounds) - 2 ** (bits * k // rounds)
        slot = F.col("slot").bitwiseAND(2**bits - 1 - mask).bitwiseOR(owner.bitwiseAND(mask))
        runs = runs.withColumn("slot", slot).repartitionById(2**bits, F.col("slot"))
        runs = runs.sortWithinPartitions(*order).mapInPandas(_merge_run, RUN)
    return runs.drop("slot")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal up to runs of ASCII white space.

    Returns one row per input row: ``id_col``, keep_id (smallest id of the group),
    group_size, kept (whether this row is the one that stays) and text_sha256 of
    the normalised text. A null text counts as empty; other columns are ignored;
    an id that is repeated within a group stays once per repetition; rows with a
    null id are never kept; an empty table gives an empty result.
    """
    text = normalised(F.col(text_col))
    digests = docs.select(
        F.col(id_col).cast("long").alias("id"), F.sha2(text, 256).alias("digest"), F.octet_length(text).cast("long").alias("n_bytes")
    )
    digests = staged(digests, "digests")
    # A null id sorts last as the largest number, and becomes null again below.
    last = 2**63 - 1
    rows = digests.select("digest", "n_bytes", F.coalesce("id", F.lit(last)).alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    groups = staged(merge_runs(rows), "digest-groups")
    return digests.join(groups, ["digest", "n_bytes"]).select(
        F.col("id").alias(id_col),
        F.when(F.col("keep_id") < last, F.col("keep_id")).alias("keep_id"),
        "group_size",
        F.coalesce(F.col("id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
