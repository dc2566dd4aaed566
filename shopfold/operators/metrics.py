"""Per user and day metrics (the dashboard's time series) and queries over them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfold import config
from shopfold.functions.cleaning import without_nan
from shopfold.operators.daily import as_date, user_clicks
from shopfold.operators.support import contacts

METRIC_COLUMNS = [
    "user_id",
    "date",
    "daily_total_event",
    "daily_total_visits",
    "daily_total_view",
    "daily_total_add_to_cart",
    "daily_total_purchase",
    "daily_total_spend",
    "daily_total_interaction",
    "daily_average_satisfaction",
]


def daily_click_metrics(clicks: DataFrame) -> DataFrame:
    """Per user and date: events, distinct sessions, views, carts, purchases and the
    unrounded purchase spend (NULL without purchases)."""
    kind = F.col("event_type")
    is_purchase = kind == config.PURCHASE
    per_session = (
        user_clicks(clicks)
        .withColumn("date", F.to_date("event_time"))
        .groupBy("user_id", "date", "user_session")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(kind == config.VIEW).alias("v"),
            F.count_if(kind == config.CART).alias("c"),
            F.count_if(is_purchase).alias("p"),
            F.sum(F.when(is_purchase, F.col("price"))).alias("s"),
        )
    )
    return per_session.groupBy("user_id", "date").agg(
        F.sum("n").alias("daily_total_event"),
        F.count("user_session").alias("daily_total_visits"),
        F.sum("v").alias("daily_total_view"),
        F.sum("c").alias("daily_total_add_to_cart"),
        F.sum("p").alias("daily_total_purchase"),
        F.sum("s").alias("daily_total_spend"),
    )


def daily_support_metrics(support: DataFrame) -> DataFrame:
    """Per user and date: contacts and mean satisfaction (NaN and NULL ignored)."""
    return (
        contacts(support)
        .where(F.col("event_time").isNotNull())
        .groupBy("user_id", F.to_date("event_time").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("daily_total_interaction"),
            F.avg(without_nan(F.col("satisfaction_score"))).alias("daily_average_satisfaction"),
        )
    )


def daily_user_metrics(clicks: DataFrame, support: DataFrame) -> DataFrame:
    """Click and support metrics per user and date, fully joined.

    Events, visits, spend, contacts and satisfaction read 0 where missing;
    views, carts and purchases stay NULL on support-only days.
    """
    joined = daily_click_metrics(clicks).join(daily_support_metrics(support), ["user_id", "date"], "full")
    zero_filled = {
        "daily_total_event": 0,
        "daily_total_visits": 0,
        "daily_total_spend": 0.0,
        "daily_total_interaction": 0,
        "daily_average_satisfaction": 0.0,
    }
    return joined.fillna(zero_filled).select(*METRIC_COLUMNS)


def metrics_in_range(metrics: DataFrame, start=None, end=None, today=None, users: DataFrame | None = None) -> DataFrame:
    """Metric rows with start <= date <= end, in date order, for all users or the
    ``users`` given (a table with user_id).

    Both bounds or neither: with neither, each user's rows from the first date
    to ``today``. Raises on one bound, start after end, or end after today.
    """
    today = as_date(today) if today is not None else dt.date.today()
    if users is not None:
        metrics = metrics.join(users.select("user_id"), "user_id", "left_semi")
    if (start is None) != (end is None):
        raise ValueError("give both start and end, or neither")
    if start is None:
        rows = metrics.where(F.col("date") <= F.lit(today))
    else:
        s, e = as_date(start), as_date(end)
        if s > e:
            raise ValueError(f"start {s} is after end {e}")
        if e > today:
            raise ValueError(f"end {e} is after today {today}")
        rows = metrics.where(F.col("date").between(F.lit(s), F.lit(e)))
    return rows.orderBy("date", "user_id")


def metric_series(metrics: DataFrame) -> DataFrame:
    """Per user and date: spend and purchases for charts, NULL read as 0."""
    return metrics.select(
        "user_id",
        "date",
        F.coalesce("daily_total_spend", F.lit(0.0)).alias("spend"),
        F.coalesce("daily_total_purchase", F.lit(0).cast("bigint")).alias("purchases"),
    )


def behaviour_totals(metrics: DataFrame) -> DataFrame:
    """Per user: views, carts and purchases summed (NULL as 0) with first and last date."""
    zero = F.lit(0).cast("bigint")
    return metrics.groupBy("user_id").agg(
        F.sum(F.coalesce("daily_total_view", zero)).alias("views"),
        F.sum(F.coalesce("daily_total_add_to_cart", zero)).alias("carts"),
        F.sum(F.coalesce("daily_total_purchase", zero)).alias("purchases"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def segment_metrics(metrics: DataFrame, members: DataFrame, segments: DataFrame) -> DataFrame:
    """Per segment and date with a metrics row of any member: all its members, those
    active and those buying that day, and the members' purchases, spend and contacts.

    A user counts in full in each of their segments. The name is NULL for a segment
    that is not defined.
    """
    pairs = members.select("user_id", "segment_id").dropna().distinct()
    sizes = pairs.groupBy("segment_id").agg(F.count(F.lit(1)).alias("members"))
    names = segments.groupBy("segment_id").agg(F.min("segment_name").alias("segment_name"))
    zero = F.lit(0).cast("bigint")
    per_day = metrics.join(pairs, "user_id").groupBy("segment_id", "date").agg(
        F.count_if(F.col("daily_total_event") > 0).alias("active_members"),
        F.count_if(F.col("daily_total_purchase") > 0).alias("buyers"),
        F.sum(F.coalesce("daily_total_purchase", zero)).alias("purchases"),
        F.sum(F.coalesce("daily_total_spend", F.lit(0.0))).alias("spend"),
        F.sum(F.coalesce("daily_total_interaction", zero)).alias("contacts"),
    )
    return per_day.join(sizes, "segment_id").join(names, "segment_id", "left").select(
        "segment_id", "date", "segment_name", "members", "active_members", "buyers", "purchases", "spend", "contacts"
    )
