"""Audience sizes from bitmaps of the segments' members.

Users are numbered without gaps and each segment keeps one bit per user, in pieces of
32,768 users. Any choice of segments is then counted exactly by combining a few small
pieces, without reading the memberships again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfold.operators.numbering import number_rows


def segment_bitmaps(members: DataFrame) -> DataFrame:
    """(segment_id, piece, bits) of all memberships; to be stored after each refresh.

    A segment that holds a third of all users is built by many tasks, one per piece.
    """
    pairs = members.select("segment_id", "user_id").dropna()
    users = number_rows(pairs.select("user_id").distinct(), "user_id", name="number")
    return (
        pairs.join(users, "user_id")
        .groupBy("segment_id", F.bitmap_bucket_number("number").alias("piece"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits"))
    )


def _covered(bitmaps: DataFrame, segment_ids) -> DataFrame:
    """(piece, covered): the users of any chosen segment."""
    chosen = bitmaps.where(F.col("segment_id").isin(*segment_ids))
    return chosen.groupBy("piece").agg(F.bitmap_or_agg("bits").alias("covered"))


def reach(bitmaps: DataFrame, segment_ids) -> DataFrame:
    """One row with the ``total`` of distinct users in any of the chosen segments."""
    return _covered(bitmaps, segment_ids).agg(F.coalesce(F.sum(F.bitmap_count("covered")), F.lit(0)).alias("total"))


def added_reach(bitmaps: DataFrame, segment_ids) -> DataFrame:
    """For each segment that is not chosen and has members: how many, and how many of them
    the chosen segments don't reach yet."""
    others = bitmaps.where(~F.col("segment_id").isin(*segment_ids))
    joined = others.join(_covered(bitmaps, segment_ids), "piece", "left").select(
        "segment_id", "piece",
        F.bitmap_count("bits").alias("members"),
        F.coalesce(F.bitmap_count("covered"), F.lit(0)).alias("reached"),
        F.explode(F.array_compact(F.array("bits", "covered"))).alias("part"),
    )
    pieces = joined.groupBy("segment_id", "piece", "members", "reached").agg(F.bitmap_or_agg("part").alias("both"))
    return pieces.groupBy("segment_id").agg(
        F.sum("members").alias("members"), F.sum(F.bitmap_count("both") - F.col("reached")).alias("new_users")
    )
