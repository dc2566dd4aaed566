"""Replay feed queries: a per-day manifest and cursor pages of a day's clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfold.operators.daily import rows_in_days


def day_manifest(log: DataFrame, id_column: str = "event_id") -> DataFrame:
    """Per event date: row count and lowest row id (rows without a time are left out)."""
    return (
        log.where(F.col("event_time").isNotNull())
        .groupBy(F.to_date("event_time").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min(id_column).alias("first_event_id"))
    )


def slice_day(log: DataFrame, day, after, size: int, key: str = "event_id") -> DataFrame:
    """Rows of ``day`` with ``key`` > ``after``, the first ``size`` in key order.

    Paging with ``after`` set to the last key of the previous page visits every
    row of the day exactly once. The sort keeps only ``size`` rows per task.
    """
    if size < 1:
        raise ValueError("size must be at least 1")
    rows = rows_in_days(log, day, day)
    if after is not None:
        rows = rows.where(F.col(key) > F.lit(after))
    return rows.orderBy(key).limit(size)
