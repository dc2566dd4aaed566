"""What customers buy before and after they contact support.

Sums over a stretch of time are differences of running totals: what a user had bought
by its end, less what they had bought by its start. Each contact asks for the running
total at three moments. Totals run within a user's day and, separately, over the
user's days, so contacts never meet purchases pair by pair, and the rows of one very
busy user spread over as many tasks as there are days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfold import config
from shopfold.functions.cleaning import finite_or_null, money
from shopfold.operators.daily import as_date, rows_in_days
from shopfold.operators.support import contacts

_DAY = 24 * 3600 * 10**6


def _micros(time: Column) -> Column:
    return F.unix_micros(time.cast("timestamp"))


def bought_by(moments: DataFrame, clicks: DataFrame) -> DataFrame:
    """``moments`` (user_id, moment in microseconds, and others) with the ``items`` and
    ``spend`` that the user bought before that moment, among ``clicks``."""
    purchases = (
        clicks.where((F.col("event_type") == config.PURCHASE) & F.col("user_id").isNotNull())
        .groupBy("user_id", _micros(F.col("event_time")).alias("moment"))
        .agg(F.count("*").alias("items"), F.coalesce(F.sum(money(finite_or_null(F.col("price")))), F.lit(0)).alias("spend"))
        .withColumn("bought", F.lit(True))
    )
    asked = moments.withColumn("bought", F.lit(False))
    rows = asked.unionByName(purchases, allowMissingColumns=True).withColumn("day", F.floor(F.col("moment") / _DAY))
    rows = rows.fillna(0, ["items"]).withColumn("spend", F.coalesce("spend", F.lit(0)))

    per_day = rows.groupBy("user_id", "day").agg(F.sum("items").alias("items"), F.sum("spend").alias("spend"))
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.select(
        "user_id", "day", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_earlier") for c in ("items", "spend")]
    )
    # A moment sorts before the purchases made at it, which therefore don't count.
    today = Window.partitionBy("user_id", "day").orderBy("moment", "bought").rowsBetween(Window.unboundedPreceding, 0)
    running = rows.withColumns({c: F.sum(c).over(today) for c in ("items", "spend")}).where(~F.col("bought"))
    return running.join(per_day, ["user_id", "day"]).select(
        *moments.columns, *[(F.col(c) + F.col(f"{c}_earlier")).alias(c) for c in ("items", "spend")]
    )


def support_aftermath(support: DataFrame, clicks: DataFrame, start, end, days: int = 7) -> DataFrame:
    """Per issue category and outcome, the contacts of the days ``start`` to ``end`` and the
    purchases of these users in the ``days`` before and after each contact.

    A purchase near several contacts counts for each of them. Contacts without a readable
    user are left out; those of users who never bought count.
    """
    span = days * _DAY
    asked = (
        rows_in_days(contacts(support), start, end)
        .withColumn("issue_category", F.coalesce("issue_category", F.lit(config.MISSING_KEY)))
        .groupBy("user_id", _micros(F.col("event_time")).alias("at"), "issue_category", "resolution_status")
        .agg(F.count("*").alias("contacts"))
    )
    moments = asked.select("*", F.explode(F.array(F.col("at") - span, F.col("at"), F.col("at") + span)).alias("moment"))
    near = rows_in_days(clicks, as_date(start) - dt.timedelta(days), as_date(end) + dt.timedelta(days))
    totals = bought_by(moments, near)

    def at(column: str, shift: int) -> Column:
        return F.max(F.when(F.col("moment") == F.col("at") + shift, F.col(column)))

    weeks = totals.groupBy(*asked.columns).agg(
        *[(at(c, 0) - at(c, -span)).alias(f"{c}_before") for c in ("items", "spend")],
        *[(at(c, span) - at(c, 0)).alias(f"{c}_after") for c in ("items", "spend")],
    )
    n = F.col("contacts")
    return weeks.groupBy("issue_category", "resolution_status").agg(
        F.sum(n).alias("contacts"),
        *[F.sum(F.when(F.col(f"items_{side}") > 0, n).otherwise(0)).alias(f"bought_{side}") for side in ("before", "after")],
        *[F.sum(n * F.col(f"spend_{side}")).cast("double").alias(f"spend_{side}") for side in ("before", "after")],
    )
