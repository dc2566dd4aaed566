"""Per user and day click aggregates: activity, purchases, orders and preferences.

All aggregates group by keys that include the event date, so a heavy user's
events spread over as many tasks as there are days, and every aggregate is
partial (map-side) before its shuffle. Money is summed as exact decimals and
preference weights as integer hundredths; doubles appear only in outputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfold import config
from shopfold.functions.cleaning import money
from shopfold.functions.weights import event_weight

DEC = "decimal(38,2)"
ORDERS_TYPE = (
    "array<struct<order_id:string,order_timestamp:timestamp_ntz,total_amount:double,"
    "items:array<struct<product_id:bigint,quantity:bigint,price:double>>>>"
)


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def midnight(day) -> Column:
    """Midnight of a day as a wall-clock literal (folded to a constant, so it reaches the scan)."""
    return F.lit(as_date(day).isoformat() + " 00:00:00").cast("timestamp_ntz")


def between_days(ts: Column, start=None, end=None) -> Column:
    """``ts`` falls on a day from ``start`` to ``end`` inclusive; open bounds may be None."""
    cond = ts.isNotNull()
    if start is not None:
        cond = cond & (ts >= midnight(start))
    if end is not None:
        cond = cond & (ts < midnight(as_date(end) + dt.timedelta(days=1)))
    return cond


LAKE_PARTITIONS = ("year", "month", "day")


def rows_in_days(log: DataFrame, start=None, end=None, ts: str = "event_time") -> DataFrame:
    """Rows whose ``ts`` falls on a day from ``start`` to ``end`` (either may be None).

    When the input is a lake partitioned by year, month and day, the same range
    is also stated on the partition columns, so only those days' folders are
    listed and read; on a flat table the time range reaches the Parquet scan.
    """
    cond = between_days(F.col(ts), start, end)
    if (start is not None or end is not None) and set(LAKE_PARTITIONS) <= set(log.columns):
        day = F.make_date(F.col("year"), F.col("month"), F.col("day"))
        if start is not None:
            cond = cond & (day >= F.lit(as_date(start)))
        if end is not None:
            cond = cond & (day <= F.lit(as_date(end)))
    return log.where(cond)


def user_clicks(clicks: DataFrame, start=None, end=None) -> DataFrame:
    """Click rows with a user and an event time, within an optional inclusive day range."""
    return rows_in_days(clicks, start, end).where(F.col("user_id").isNotNull())


def _with_date(clicks: DataFrame) -> DataFrame:
    return clicks.withColumn("event_date", F.to_date("event_time"))


# ---------------------------------------------------------------- activity


def session_activity(clicks: DataFrame) -> DataFrame:
    """Per user, date and session: times, purchases and exact spend (first of two levels)."""
    et = F.col("event_time")
    kind = F.col("event_type")
    is_purchase = kind == config.PURCHASE
    return (
        _with_date(clicks)
        .groupBy("user_id", "event_date", "user_session")
        .agg(
            F.min(et).alias("first_visit_timestamp"),
            F.max(et).alias("last_visit_timestamp"),
            F.max(F.when(is_purchase, et)).alias("last_purchase_date"),
            F.max(F.when(kind.isin(config.VIEW, config.CART), et)).alias("last_active_date"),
            F.count_if(is_purchase).alias("purchases"),
            F.sum(F.when(is_purchase, money(F.col("price")))).alias("spend"),
        )
    )


def activity_totals(clicks: DataFrame) -> DataFrame:
    """Per user and date: first and last event, last purchase, last view or cart, distinct
    sessions, purchase count and exact purchase spend (unrounded).

    Two partial aggregations (session, then day) replace a distinct count, so no
    row expansion is needed.
    """
    return (
        session_activity(clicks)
        .groupBy("user_id", "event_date")
        .agg(
            F.min("first_visit_timestamp").alias("first_visit_timestamp"),
            F.max("last_visit_timestamp").alias("last_visit_timestamp"),
            F.max("last_purchase_date").alias("last_purchase_date"),
            F.max("last_active_date").alias("last_active_date"),
            F.count("user_session").alias("total_visits"),
            F.sum("purchases").alias("purchases"),
            F.sum("spend").alias("spend"),
        )
    )


def activity_summary(clicks: DataFrame) -> DataFrame:
    """Per user and date: visit times, last purchase, last view-or-cart and distinct sessions."""
    return activity_totals(user_clicks(clicks)).select(
        "user_id",
        "event_date",
        "first_visit_timestamp",
        "last_visit_timestamp",
        "last_purchase_date",
        "last_active_date",
        "total_visits",
    )


def purchase_totals(clicks: DataFrame) -> DataFrame:
    """Per buyer and date: items bought and spend rounded half up to a whole number."""
    return (
        _with_date(user_clicks(clicks).where(F.col("event_type") == config.PURCHASE))
        .groupBy("user_id", "event_date")
        .agg(
            F.count(F.lit(1)).alias("total_items_purchased"),
            F.round(F.sum(money(F.col("price"))), 0).cast("double").alias("total_spend"),
        )
        .select("user_id", "event_date", "total_items_purchased", "total_spend")
    )


# ---------------------------------------------------------------- orders


def order_lines(clicks: DataFrame, exact: bool = False, by_day: bool = False) -> DataFrame:
    """Per user, date, session and product: units bought, rounded unit price, first time.

    The unit price is the price of the earliest purchase row (lowest on a tie),
    rounded half up to a whole number. With ``exact`` the price stays a decimal.
    With ``by_day`` the lines, combined map-side first, are then partitioned by
    (user, date), so that sessions and days group within that partitioning
    without further shuffles. A user-day with very many purchase rows thus
    sends to one task no more than its distinct (session, product) lines, the
    entries its order array holds anyway.
    """
    et = F.col("event_time")
    price = money(F.col("price"))
    purchases = _with_date(user_clicks(clicks).where(F.col("event_type") == config.PURCHASE))
    lines = (
        purchases
        .groupBy(
            "user_id",
            F.col("event_date").alias("order_date"),
            F.col("user_session").alias("order_id"),
            "product_id",
        )
        .agg(
            F.count(F.lit(1)).alias("quantity"),
            F.min_by(price, F.struct(et, F.coalesce(price, F.lit(10**17).cast(DEC)))).alias("p"),
            F.min(et).alias("first_purchase_time"),
        )
        .withColumn("price", F.round("p", 0).cast(DEC))
        .drop("p")
    )
    if not exact:
        lines = lines.withColumn("price", F.col("price").cast("double"))
    if by_day:
        lines = lines.repartition("user_id", "order_date")
    return lines.select(
        "user_id", "order_date", "order_id", "product_id", "quantity", "price", "first_purchase_time"
    )


def session_orders(clicks: DataFrame, by_day: bool = False) -> DataFrame:
    """One order per user, date and session with purchases: time, exact total and items.

    Items are sorted by product id (NULL first); the total is the sum of
    quantity times rounded price, rounded half up to two places.
    """
    return (
        order_lines(clicks, exact=True, by_day=by_day)
        .groupBy("user_id", "order_date", "order_id")
        .agg(
            F.min("first_purchase_time").alias("order_timestamp"),
            F.round(F.sum(F.col("quantity") * F.col("price")), 2).cast("double").alias("total_amount"),
            F.sort_array(
                F.collect_list(
                    F.struct("product_id", "quantity", F.col("price").cast("double").alias("price"))
                )
            ).alias("items"),
        )
    )


def _order_struct(o: Column) -> Column:
    return F.struct(
        o["order_id"].alias("order_id"),
        o["order_timestamp"].alias("order_timestamp"),
        o["total_amount"].alias("total_amount"),
        o["items"].alias("items"),
    )


def day_orders(orders: DataFrame) -> DataFrame:
    """Per user and date: that day's orders as one array, by time then id (NULL id first)."""
    return (
        orders.groupBy("user_id", F.col("order_date").alias("event_date"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct("order_timestamp", "order_id", "total_amount", "items"))
            ).alias("o")
        )
        .select("user_id", "event_date", F.transform("o", _order_struct).alias("orders"))
    )


def purchase_history(clicks: DataFrame, day) -> DataFrame:
    """Per buyer, the orders of one day nested in the order the profile stores them."""
    return day_orders(session_orders(user_clicks(clicks, day, day), by_day=True)).select(
        "user_id", F.col("orders").alias("purchase_history")
    )


# ---------------------------------------------------------------- preferences


def preference_scores(clicks: DataFrame, label: str = config.MISSING_KEY) -> DataFrame:
    """Per user, date, kind (category or brand) and key: summed weight in hundredths.

    Keys are kept exactly; a missing category or brand becomes ``label``.
    Zero-weight events still create their key.
    """
    weight = event_weight(F.col("event_type"), config.PREFERENCE_WEIGHTS).cast("bigint")
    keys = F.array(
        F.struct(F.lit("category").alias("kind"), F.coalesce("category_code", F.lit(label)).alias("key")),
        F.struct(F.lit("brand").alias("kind"), F.coalesce("brand", F.lit(label)).alias("key")),
    )
    return (
        _with_date(clicks)
        .select("user_id", "event_date", weight.alias("w"), F.inline(keys))
        .groupBy("user_id", "event_date", "kind", "key")
        .agg(F.sum("w").alias("h"))
    )


def day_preferences(clicks: DataFrame) -> DataFrame:
    """Per user and date: category and brand maps of summed hundredths."""

    def entries(kind: str) -> Column:
        return F.map_from_entries(
            F.collect_list(F.when(F.col("kind") == kind, F.struct("key", "h")))
        )

    return (
        preference_scores(clicks)
        .groupBy("user_id", "event_date")
        .agg(entries("category").alias("cat"), entries("brand").alias("brand"))
    )


def to_scores(hundredths_map: Column) -> Column:
    """Map of hundredths to map of two-decimal doubles."""
    return F.transform_values(hundredths_map, lambda k, v: v / F.lit(100.0))


def category_preferences(clicks: DataFrame, day) -> DataFrame:
    """Per user, one day's summed category weights."""
    return day_preferences(user_clicks(clicks, day, day)).select(
        "user_id", to_scores(F.col("cat")).alias("category_preferences")
    )


def brand_preferences(clicks: DataFrame, day) -> DataFrame:
    """Per user, one day's summed brand weights."""
    return day_preferences(user_clicks(clicks, day, day)).select(
        "user_id", to_scores(F.col("brand")).alias("brand_preferences")
    )


# ---------------------------------------------------------------- daily rows


def activity_and_preferences(clicks: DataFrame, label: str = config.MISSING_KEY) -> DataFrame:
    """Per user and date: the activity totals and both preference maps, from one scan.

    Each click is tagged three ways (its session, its category key, its brand
    key) and one partial aggregation groups all three kinds of key; a second
    aggregation per (user, date) folds sessions into totals and keys into maps.
    That is two shuffles for what separate aggregates would do in four, and
    one read of the clicks instead of two.
    """
    et = F.col("event_time")
    kind = F.col("event_type")
    weight = event_weight(kind, config.PREFERENCE_WEIGHTS).cast("bigint")
    tags = F.array(
        F.struct(F.lit(0).alias("grain"), F.col("user_session").alias("g")),
        F.struct(F.lit(1).alias("grain"), F.coalesce("category_code", F.lit(label)).alias("g")),
        F.struct(F.lit(2).alias("grain"), F.coalesce("brand", F.lit(label)).alias("g")),
    )
    rows = _with_date(clicks).select(
        "user_id", "event_date", "event_time", "event_type", money(F.col("price")).alias("price"),
        weight.alias("w"), F.inline(tags),
    )
    session = F.col("grain") == 0
    purchase = session & (kind == config.PURCHASE)
    first = rows.groupBy("user_id", "event_date", "grain", "g").agg(
        F.min(F.when(session, et)).alias("fv"),
        F.max(F.when(session, et)).alias("lv"),
        F.max(F.when(purchase, et)).alias("lp"),
        F.max(F.when(session & kind.isin(config.VIEW, config.CART), et)).alias("la"),
        F.count_if(purchase).alias("purchases"),
        F.sum(F.when(purchase, F.col("price"))).alias("spend"),
        F.sum(F.when(~session, F.col("w"))).alias("h"),
    )

    def entries(grain: int) -> Column:
        return F.map_from_entries(F.collect_list(F.when(F.col("grain") == grain, F.struct("g", "h"))))

    return first.groupBy("user_id", "event_date").agg(
        F.min("fv").alias("first_visit_timestamp"),
        F.max("lv").alias("last_visit_timestamp"),
        F.max("lp").alias("last_purchase_date"),
        F.max("la").alias("last_active_date"),
        F.count(F.when(F.col("grain") == 0, F.col("g"))).alias("total_visits"),
        F.sum("purchases").alias("purchases"),
        F.sum("spend").alias("spend"),
        entries(1).alias("cat"),
        entries(2).alias("brand"),
    )


def daily_rows(clicks: DataFrame, start=None, end=None, nested: bool = True, history: bool = True) -> DataFrame:
    """One row per user and date holding everything a profile folds in.

    Columns: user_id, event_date, the four times, total_visits, items and
    spend (NULL without purchases; spend exact and rounded to a whole number),
    orders (NULL without purchases), cat and brand (maps of hundredths).
    Both inputs are partitioned by (user_id, event_date), so the join
    reuses that partitioning. Without ``nested`` only the activity aggregate runs
    and orders, cat and brand are NULL (for reports that need only totals); without
    ``history`` orders are NULL and purchases are not read for them.
    """
    base = user_clicks(clicks, start, end)
    items = F.when(F.col("purchases") > 0, F.col("purchases"))
    spend = F.when(F.col("purchases") > 0, F.round(F.col("spend"), 0).cast(DEC))
    if nested and not history:
        joined = activity_and_preferences(base).withColumn("orders", F.lit(None).cast(ORDERS_TYPE))
    elif nested:
        orders = day_orders(session_orders(base, by_day=True))
        joined = activity_and_preferences(base).join(orders, ["user_id", "event_date"], "left")
    else:
        joined = activity_totals(base).select(
            "*",
            F.lit(None).cast(ORDERS_TYPE).alias("orders"),
            F.lit(None).cast("map<string,bigint>").alias("cat"),
            F.lit(None).cast("map<string,bigint>").alias("brand"),
        )
    return (
        joined
        .select(
            "user_id",
            "event_date",
            "first_visit_timestamp",
            "last_visit_timestamp",
            "last_purchase_date",
            "last_active_date",
            "total_visits",
            items.alias("items"),
            spend.alias("spend"),
            "orders",
            "cat",
            "brand",
        )
    )
