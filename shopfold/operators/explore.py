"""Views for list and detail pages: lookups, paging and flattened nested values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfold import config
from shopfold.functions.cleaning import scrub_non_finite
from shopfold.operators.numbering import read_places, store_order
from shopfold.operators.profiles import flatten_maps
from shopfold.operators.segments import audience_size, chosen_members, segment_name_lists, user_segment_lists
from shopfold.schemas import SERVED_FIELDS
from shopfold.session import work_dir


def lookup_profiles(profiles: DataFrame, members: DataFrame, users: DataFrame) -> DataFrame:
    """Served fields of the requested users that have a profile, with all their segment ids."""
    wanted = users.select("user_id").where(F.col("user_id").isNotNull())
    served = scrub_non_finite(profiles.join(wanted, "user_id", "left_semi").select(*SERVED_FIELDS))
    lists = user_segment_lists(members)
    return served.join(lists, "user_id", "left").withColumn(
        "segments_list", F.coalesce("segments_list", F.array().cast("array<bigint>"))
    )


def _check_page(page: int, size: int) -> int:
    if page < 1:
        raise ValueError(f"page must be at least 1, got {page}")
    if not 1 <= size <= config.MAX_PAGE_SIZE:
        raise ValueError(f"size must be from 1 to {config.MAX_PAGE_SIZE}, got {size}")
    return (page - 1) * size


def store_page_index(profiles: DataFrame, path: str) -> None:
    """Stores the order of a snapshot's users at ``path``, once for all its list pages."""
    store_order(profiles.select("user_id").where(F.col("user_id").isNotNull()), path, "user_id")


def read_page(spark: SparkSession, path: str, page: int = 1, size: int = 10) -> DataFrame:
    """One page of a stored index in ascending user_id, with the 1-based position in the whole order.

    Reads the part of the index that holds the page and writes nothing.
    """
    found = read_places(spark, path, _check_page(page, size), size)
    return found.select("user_id", (F.col("position") + 1).alias("position"))


def page_profiles(profiles: DataFrame, page: int = 1, size: int = 10) -> DataFrame:
    """One page of profiles in ascending user_id, with the 1-based position in the whole order."""
    _check_page(page, size)
    path = work_dir(profiles.sparkSession, "page-index")
    store_page_index(profiles, path)
    return read_page(profiles.sparkSession, path, page, size)


def flatten_orders(profiles: DataFrame) -> DataFrame:
    """One row per order item with 1-based order and item positions."""
    orders = profiles.select("user_id", F.posexplode("purchase_history").alias("op", "o"))
    items = orders.select("user_id", "op", "o", F.posexplode("o.items").alias("ip", "i"))
    return items.select(
        "user_id",
        (F.col("op") + 1).cast("int").alias("order_position"),
        (F.col("ip") + 1).cast("int").alias("item_position"),
        F.col("o.order_id").alias("order_id"),
        F.col("o.order_timestamp").alias("order_timestamp"),
        F.col("o.total_amount").alias("total_amount"),
        F.col("i.product_id").alias("product_id"),
        F.col("i.quantity").alias("quantity"),
        F.col("i.price").alias("price"),
    )


def flatten_preferences(profiles: DataFrame) -> DataFrame:
    """Rows (user_id, kind, pref_key, score, strength); strength is capped at 100."""
    scale = F.when(F.col("kind") == "category", F.lit(20)).otherwise(F.lit(100))
    return flatten_maps(profiles).withColumn("strength", F.least(F.col("score") * scale, F.lit(100.0)))


def segment_profile_page(
    profiles: DataFrame,
    members: DataFrame,
    segments: DataFrame,
    segment_ids,
    page: int = 1,
    size: int = 10,
) -> DataFrame:
    """One page of the chosen segments' members (by user_id) that have a profile, with
    segment names, tier, churn band, spend, the audience total and the page count."""
    candidates = page_profiles(chosen_members(members, segment_ids).distinct(), page, size).select("user_id")
    totals = audience_size(profiles, members, segment_ids, size).first()
    names = segment_name_lists(members.join(candidates, "user_id", "left_semi"), segments)
    rows = (
        profiles.select("user_id", "total_spend", "segments", "churn_risk")
        .join(candidates, "user_id", "left_semi")
        .join(names, "user_id", "left")
    )
    return rows.select(
        "user_id",
        F.coalesce("segments_list", F.array().cast("array<bigint>")).alias("segments_list"),
        F.coalesce("segment_names", F.lit("")).alias("segment_names"),
        "total_spend",
        "segments",
        "churn_risk",
        F.lit(totals["total"]).cast("bigint").alias("total"),
        F.lit(totals["pages"]).cast("bigint").alias("pages"),
    )
