"""Value tier and churn band of a profile."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopfold import config
from shopfold.config import ChurnLimits, TierLimits


def _date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def value_tier_label(
    spend: Column,
    visits: Column,
    items: Column,
    last_purchase: Column,
    as_of,
    limits: TierLimits = config.DAILY_TIERS,
) -> Column:
    """First match wins; a comparison with NULL is false."""
    recent_since = F.date_sub(_date(as_of), limits.recent_days).cast("timestamp_ntz")
    vip = (spend > limits.vip_spend) & (visits > limits.vip_visits) & (items > limits.vip_items)
    return (
        F.when(F.coalesce(vip, F.lit(False)), config.VIP)
        .when(F.coalesce(spend > limits.high_value_spend, F.lit(False)), config.HIGH_VALUE)
        .when(
            F.coalesce((last_purchase >= recent_since) & (items > 0), F.lit(False)),
            config.RECENT_BUYER,
        )
        .otherwise(config.GENERAL)
    )


def churn_risk_label(
    last_purchase: Column, last_active: Column, as_of, limits: ChurnLimits = config.DEFAULT_CHURN
) -> Column:
    """Band from calendar days since the last purchase (p) and last activity (a)."""
    day = _date(as_of)
    p = F.datediff(day, F.to_date(last_purchase))
    a = F.datediff(day, F.to_date(last_active))

    def true(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    return (
        F.when(true((p >= limits.very_high) & (a >= limits.very_high)), config.CHURN_VERY_HIGH)
        .when(true(p >= limits.high) | true(a >= limits.high), config.CHURN_HIGH)
        .when(true((p >= limits.normal) & (a < limits.normal)), config.CHURN_NORMAL)
        .otherwise(config.CHURN_LOW)
    )


def value_tier(profiles, as_of, limits: TierLimits = config.DAILY_TIERS):
    """Profiles with their value tier in ``segments``."""
    return profiles.withColumn(
        "segments",
        value_tier_label(
            F.col("total_spend"),
            F.col("total_visits"),
            F.col("total_items_purchased"),
            F.col("last_purchase_date"),
            as_of,
            limits,
        ),
    )


def churn_risk(profiles, as_of, limits: ChurnLimits = config.DEFAULT_CHURN):
    """Profiles with their churn band in ``churn_risk``."""
    return profiles.withColumn(
        "churn_risk",
        churn_risk_label(F.col("last_purchase_date"), F.col("last_active_date"), as_of, limits),
    )
