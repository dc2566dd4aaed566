"""Cleaning the raw click log: repaired event types, one row per event, and the reason
why a row can't be used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfold import config

EVENT_TYPES = (config.VIEW, config.CART, config.PURCHASE, config.REMOVE)
REQUIRED = ("event_time", "user_id", "product_id")


def repaired_type(event_type: Column) -> Column:
    """The event type in lower case and without surrounding white space of any kind."""
    return F.lower(F.regexp_replace(event_type, r"(?U)^\s+|\s+$", ""))


def unusable_reason() -> Column:
    """What is wrong with a click, all faults in one text; empty for a usable one."""
    known = F.coalesce(repaired_type(F.col("event_type")).isin(*EVENT_TYPES), F.lit(False))
    missing = [F.when(F.col(name).isNull(), F.lit(f"no {name}")) for name in REQUIRED]
    return F.concat_ws(", ", *missing, F.when(~known, F.lit("unknown event_type")))


def quarantined(clicks: DataFrame) -> DataFrame:
    """The unusable rows as they arrived, with the ``reason``."""
    return clicks.withColumn("reason", unusable_reason()).where("reason <> ''")


def clean_clicks(clicks: DataFrame) -> DataFrame:
    """Usable clicks with repaired types. Of rows that differ in nothing but their
    event_id, the one with the lowest id stays; NULL equals NULL and NaN equals NaN.

    Repeats are combined before the shuffle, whose key is the whole event, so neither a
    busy user nor an event sent a million times burdens one task.
    """
    usable = clicks.where(unusable_reason() == "").withColumn("event_type", repaired_type(F.col("event_type")))
    event = [c for c in clicks.columns if c != "event_id"]
    return usable.groupBy(*event).agg(F.min("event_id").alias("event_id")).select(*clicks.columns)
