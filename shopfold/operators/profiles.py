"""Lifetime click profiles: the daily profile, the merge into a snapshot, and the fold
of a run of days.

A profile on day d is the previous snapshot merged with every day up to d in
date order. The merge rules are: earliest first visit, latest of the other
three times, summed counts and spend, today's orders in front of older ones
(identical orders collapse), and preference keys merged by the rounded mean
of old and new score. The mean is not associative, so the fold keeps daily
scores in date order and reduces them with ``aggregate``.

A run of days needs one aggregation per (user, date), one shuffle by user and
one join with the previous snapshot, whatever the number of days; every
day's snapshot is then a projection of the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfold import config
from shopfold.config import ChurnLimits, TierLimits
from shopfold.functions.cleaning import hundredths
from shopfold.functions.labels import churn_risk_label, value_tier_label
from shopfold.operators.daily import DEC, ORDERS_TYPE, as_date, daily_rows, to_scores

PROFILE_COLUMNS = [
    "user_id",
    "first_visit_timestamp",
    "last_visit_timestamp",
    "last_purchase_date",
    "last_active_date",
    "total_visits",
    "total_items_purchased",
    "total_spend",
    "purchase_history",
    "category_preferences",
    "brand_preferences",
]
# What a restatement reports before and after, and the profile column of each.
RESTATED = {"visits": "total_visits", "spend": "total_spend", "segments": "segments", "churn": "churn_risk"}
LABELLED_COLUMNS = PROFILE_COLUMNS + ["segments", "churn_risk", "update_day"]

_EMPTY_H = "map<string,bigint>"


def _empty_hmap() -> Column:
    return F.create_map().cast(_EMPTY_H)


def _empty_history() -> Column:
    return F.array().cast("array<struct<order_id:string,order_timestamp:timestamp_ntz,"
                          "total_amount:double,items:array<struct<product_id:bigint,"
                          "quantity:bigint,price:double>>>>")


def _to_hundredths(prefs: Column) -> Column:
    return F.transform_values(prefs, lambda k, v: hundredths(v))


def merge_scores(old: Column, new: Column) -> Column:
    """Merge two maps of hundredths: a shared key gets the mean rounded half up."""
    return F.map_zip_with(
        old,
        new,
        lambda k, a, b: F.when(a.isNull(), b)
        .when(b.isNull(), a)
        .otherwise(F.floor((a + b + 1) / 2).cast("bigint")),
    )


def day_struct_columns() -> list[Column]:
    return [
        F.col(c)
        for c in (
            "event_date",
            "first_visit_timestamp",
            "last_visit_timestamp",
            "last_purchase_date",
            "last_active_date",
            "total_visits",
            "items",
            "spend",
            "orders",
            "cat",
            "brand",
        )
    ]


def _by_date(days: Column) -> Column:
    return F.array_sort(
        days,
        lambda l, r: F.when(l["event_date"] < r["event_date"], -1)
        .when(l["event_date"] > r["event_date"], 1)
        .otherwise(0),
    )


def distinct_keep_first(df: DataFrame, column: str, out: str) -> DataFrame:
    """Adds ``out``: the array ``column`` without repeats, first occurrences kept in order.

    Elements are sorted together with their positions (n log n), equal
    neighbours mark the later positions as repeats, and only those positions
    are dropped. Spark's own distinct compares struct elements pairwise, which
    is quadratic in a long order history.
    """
    tmp_sorted, tmp_dups = f"_{out}_sorted", f"_{out}_dups"
    df = df.withColumn(
        tmp_sorted,
        F.array_sort(F.transform(F.col(column), lambda o, i: F.struct(o.alias("o"), i.alias("i")))),
    )
    df = df.withColumn(
        tmp_dups,
        F.filter(
            F.transform(
                F.col(tmp_sorted),
                lambda x, k: F.when((k > 0) & (x["o"] == F.col(tmp_sorted)[k - 1]["o"]), x["i"]),
            ),
            lambda i: i.isNotNull(),
        ),
    )
    df = df.withColumn(
        out,
        F.when(
            F.size(F.col(tmp_dups)) == 0, F.col(column)
        ).otherwise(F.filter(F.col(column), lambda o, i: ~F.array_contains(F.col(tmp_dups), i))),
    )
    return df.drop(tmp_sorted, tmp_dups)


def _preference_states(prev: Column, days: Column, prev_field: str, field: str, every_day: bool) -> Column:
    """The fold of a preference map after 0, 1, .. k days: k + 1 maps of hundredths.

    One pass over a user's days; each snapshot day then picks its state. Without
    ``every_day`` only the last state is kept.
    """
    start = F.coalesce(_to_hundredths(prev[prev_field]), _empty_hmap())
    if not every_day:
        return F.array(F.aggregate(days, start, lambda acc, d: merge_scores(acc, F.coalesce(d[field], _empty_hmap()))))
    return F.aggregate(
        days,
        F.array(start),
        lambda acc, d: F.concat(
            acc, F.array(merge_scores(F.element_at(acc, -1), F.coalesce(d[field], _empty_hmap())))
        ),
    )


def _fold_frame(joined: DataFrame, start: dt.date, snapshot_days: Column | None,
                bootstrap: bool = False) -> DataFrame:
    """Merged profile fields for each user and snapshot day.

    ``joined`` has user_id, prev (struct or NULL) and days (date-sorted array).
    ``snapshot_days`` is an array of dates to emit per user, or None for one
    snapshot covering every day (stamped by the caller). The user's state is
    computed once per user; each snapshot day then gets its own row, which
    builds only that day's snapshot, so an emitted row carries only its own
    snapshot, never the user's whole state. With ``bootstrap`` the
    start day (or the single snapshot) is the unmerged daily profile, which
    ``_raw`` marks.
    """
    every_day = snapshot_days is not None
    df = joined.select(
        "user_id",
        "prev",
        "days",
        F.coalesce(F.col("prev")["purchase_history"], _empty_history()).alias("_prior_history"),
        _preference_states(F.col("prev"), F.col("days"), "category_preferences", "cat", every_day).alias("_cat_states"),
        _preference_states(F.col("prev"), F.col("days"), "brand_preferences", "brand", every_day).alias("_brand_states"),
        F.transform("days", lambda d: F.coalesce(d["orders"], _empty_history())).alias("_orders"),
        *([snapshot_days.alias("_snapshot_days")] if snapshot_days is not None else []),
    )
    df = distinct_keep_first(df, "_prior_history", "_prior")
    # New orders are pairwise distinct (one per date and session, and dates differ in
    # time); a stored order can equal one only if it is timed inside the run.
    first_new = F.lit(start.isoformat() + " 00:00:00").cast("timestamp_ntz")

    def snapshot(day: Column | None) -> Column:
        j = F.size("days") if day is None else F.size(F.filter("days", lambda d: d["event_date"] <= day))
        state = j + 1 if every_day else F.lit(1)
        days_j = F.slice("days", 1, j)
        new = F.flatten(F.reverse(F.slice("_orders", 1, j)))
        kept_prior = F.filter(
            "_prior",
            lambda o: o["order_timestamp"].isNull() | (o["order_timestamp"] < first_new) | ~F.array_contains(new, o),
        )
        cols = _merged_scalars(F.col("prev"), days_j)
        cols["purchase_history"] = F.concat(new, kept_prior)
        cols["category_preferences"] = to_scores(F.element_at("_cat_states", state))
        cols["brand_preferences"] = to_scores(F.element_at("_brand_states", state))
        is_raw = F.lit(False)
        if bootstrap:
            is_raw = F.lit(True) if day is None else day == F.lit(start)
            raw = raw_day_columns(F.col("days")[0])
            cols = {c: F.when(is_raw, raw[c]).otherwise(cols[c]) for c in cols}
        fields = [cols[c].alias(c) for c in PROFILE_COLUMNS[1:]] + [is_raw.alias("_raw")]
        if day is not None:
            fields.append(day.alias("update_day"))
        return F.struct(*fields)

    if snapshot_days is None:
        return df.select("user_id", snapshot(None).alias("_s")).select("user_id", "_s.*")
    # One row per user and snapshot day, each building only its own snapshot from
    # the user's shared state, so no row ever holds every day's order history.
    per_day = df.select("*", F.explode("_snapshot_days").alias("_day"))
    return per_day.select("user_id", snapshot(F.col("_day")).alias("_s")).select("user_id", "_s.*")


def _merged_scalars(p: Column, days: Column) -> dict[str, Column]:
    zero = F.lit(0).cast("bigint")

    def total(field: str) -> Column:
        return F.aggregate(days, zero, lambda acc, d: acc + F.coalesce(d[field], zero))

    spend = F.aggregate(
        days,
        F.lit(0).cast(DEC),
        lambda acc, d: (acc + F.coalesce(d["spend"], F.lit(0).cast(DEC))).cast(DEC),
    )
    return {
        "first_visit_timestamp": F.least(
            p["first_visit_timestamp"], F.array_min(F.transform(days, lambda d: d["first_visit_timestamp"]))
        ),
        "last_visit_timestamp": F.greatest(
            p["last_visit_timestamp"], F.array_max(F.transform(days, lambda d: d["last_visit_timestamp"]))
        ),
        "last_purchase_date": F.greatest(
            p["last_purchase_date"], F.array_max(F.transform(days, lambda d: d["last_purchase_date"]))
        ),
        "last_active_date": F.greatest(
            p["last_active_date"], F.array_max(F.transform(days, lambda d: d["last_active_date"]))
        ),
        "total_visits": F.coalesce(p["total_visits"], zero) + total("total_visits"),
        "total_items_purchased": F.coalesce(p["total_items_purchased"], zero) + total("items"),
        "total_spend": (F.coalesce(p["total_spend"].cast(DEC), F.lit(0).cast(DEC)) + spend).cast("double"),
    }


def raw_day_columns(day: Column) -> dict[str, Column]:
    """Profile fields of a single day's row, unmerged (NULLs kept for non-buyers)."""
    return {
        "first_visit_timestamp": day["first_visit_timestamp"],
        "last_visit_timestamp": day["last_visit_timestamp"],
        "last_purchase_date": day["last_purchase_date"],
        "last_active_date": day["last_active_date"],
        "total_visits": day["total_visits"],
        "total_items_purchased": day["items"],
        "total_spend": day["spend"].cast("double"),
        "purchase_history": day["orders"],
        "category_preferences": to_scores(day["cat"]),
        "brand_preferences": to_scores(day["brand"]),
    }


def label_columns(cols: dict[str, Column], as_of: Column, tiers: TierLimits,
                  churn: ChurnLimits) -> dict[str, Column]:
    return {
        "segments": value_tier_label(
            cols["total_spend"],
            cols["total_visits"],
            cols["total_items_purchased"],
            cols["last_purchase_date"],
            as_of,
            tiers,
        ),
        "churn_risk": churn_risk_label(cols["last_purchase_date"], cols["last_active_date"], as_of, churn),
    }


# ---------------------------------------------------------------- public operators


def daily_profile(clicks: DataFrame, day) -> DataFrame:
    """One day's click profile per user, stamped with ``update_day``.

    Non-buyers have NULL items, spend and history.
    """
    d = as_date(day)
    rows = daily_rows(clicks, d, d)
    one = F.struct(*day_struct_columns())
    cols = raw_day_columns(one)
    return rows.select(
        "user_id", *[cols[c].alias(c) for c in PROFILE_COLUMNS[1:]], F.lit(d).alias("update_day")
    )


def first_day_profiles(
    clicks: DataFrame,
    day,
    tiers: TierLimits = config.FIRST_RUN_TIERS,
    churn: ChurnLimits = config.DEFAULT_CHURN,
) -> DataFrame:
    """The profile started from one day of clicks, labelled with the first-run limits."""
    d = as_date(day)
    prof = daily_profile(clicks, d)
    cols = {c: F.col(c) for c in PROFILE_COLUMNS}
    labels = label_columns(cols, F.lit(d), tiers, churn)
    return prof.select(*PROFILE_COLUMNS, labels["segments"].alias("segments"),
                       labels["churn_risk"].alias("churn_risk"), "update_day")


def _joined(previous: DataFrame, clicks: DataFrame, start: dt.date, end: dt.date,
            nested: bool = True, history: bool = True) -> DataFrame:
    """Per user: the date-sorted array of daily rows and the previous snapshot row
    (struct ``prev``, NULL for new users).

    Daily rows and snapshot rows are unioned and grouped by user once, which is
    a single shuffle for both and leaves the result hash-partitioned by
    user_id, so later joins by user (the support side of the unified profile)
    need no further shuffle.
    """
    daily = daily_rows(clicks, start, end, nested, history)
    day_type = daily.select(F.struct(*day_struct_columns()).alias("d")).schema["d"].dataType
    prev_cols = PROFILE_COLUMNS[1:]
    prev_type = previous.select(F.struct(*prev_cols).alias("p")).schema["p"].dataType
    days = daily.select("user_id", F.struct(*day_struct_columns()).alias("d"), F.lit(None).cast(prev_type).alias("p"))
    prev = previous.select("user_id", F.lit(None).cast(day_type).alias("d"), F.struct(*prev_cols).alias("p"))
    grouped = days.unionByName(prev).groupBy("user_id").agg(
        _by_date(F.collect_list("d")).alias("days"),
        F.first("p", ignorenulls=True).alias("prev"),
    )
    return grouped.select("user_id", "prev", "days")


def merge_profiles(previous: DataFrame, clicks: DataFrame, day) -> DataFrame:
    """The previous snapshot merged with one day's click profile; every row gets ``day``."""
    d = as_date(day)
    merged = _fold_frame(_joined(previous, clicks, d, d), d, None)
    return merged.select(*PROFILE_COLUMNS, F.lit(d).alias("update_day"))


def fold_profiles(
    previous: DataFrame | None,
    clicks: DataFrame,
    start,
    end,
    every_day: bool = False,
    tiers: TierLimits = config.DAILY_TIERS,
    first_tiers: TierLimits = config.FIRST_RUN_TIERS,
    churn: ChurnLimits = config.DEFAULT_CHURN,
    history: bool = True,
) -> DataFrame:
    """Labelled snapshots from ``start`` to ``end``: the last one, or with ``every_day``
    one per day (``update_day`` tells them apart).

    Equal to merging each day into the day before in date order, starting from
    ``previous``. With ``previous`` None the first day is the unmerged daily
    profile labelled with ``first_tiers``, as on a first run. Days without
    clicks still relabel every known user. Without ``history`` no order is read or
    built and every ``purchase_history`` is empty.
    """
    s, e = as_date(start), as_date(end)
    if e < s:
        raise ValueError(f"end {e} is before start {s}")
    bootstrap = previous is None
    if bootstrap:
        spark = clicks.sparkSession
        previous = spark.createDataFrame([], clicks_profile_schema())
    if not history:
        previous = previous.withColumn("purchase_history", F.lit(None).cast(ORDERS_TYPE))
    joined = _joined(previous, clicks, s, e, history=history)

    if every_day:
        # A user exists from the start (known before) or from the first day with clicks.
        first = F.when(F.col("prev").isNotNull(), F.lit(s)).otherwise(F.col("days")[0]["event_date"])
        merged = _fold_frame(joined, s, F.sequence(first, F.lit(e), F.expr("INTERVAL 1 DAY")), bootstrap)
    else:
        merged = _fold_frame(joined, s, None, bootstrap and s == e).withColumn("update_day", F.lit(e))

    cols = {c: F.col(c) for c in PROFILE_COLUMNS[1:]}
    daily = label_columns(cols, F.col("update_day"), tiers, churn)
    first_run = label_columns(cols, F.col("update_day"), first_tiers, churn)
    labels = {c: F.when(F.col("_raw"), first_run[c]).otherwise(daily[c]) for c in daily}
    return merged.select("user_id", *PROFILE_COLUMNS[1:], *[labels[c].alias(c) for c in ("segments", "churn_risk")],
                         "update_day")


def _joined_totals(previous: DataFrame, clicks: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """As ``_joined``, without order histories and preference maps."""
    return _joined(previous.select(*PROFILE_COLUMNS[:8]).select(
        "*",
        F.lit(None).cast(ORDERS_TYPE).alias("purchase_history"),
        F.lit(None).cast("map<string,double>").alias("category_preferences"),
        F.lit(None).cast("map<string,double>").alias("brand_preferences"),
    ), clicks, start, end, nested=False)


def lifetime_totals(
    previous: DataFrame,
    clicks: DataFrame,
    start,
    end,
    tiers: TierLimits = config.DAILY_TIERS,
    churn: ChurnLimits = config.DEFAULT_CHURN,
) -> DataFrame:
    """The labelled snapshot of ``end`` without order histories and preference maps.

    Equal to those columns of ``fold_profiles(previous, clicks, start, end)``,
    but it aggregates only activity and totals: one scan and no nested values.
    """
    s, e = as_date(start), as_date(end)
    joined = _joined_totals(previous, clicks, s, e)
    cols = _merged_scalars(F.col("prev"), F.col("days"))
    cols.update(label_columns(cols, F.lit(e), tiers, churn))
    return joined.select("user_id", *[cols[c].alias(c) for c in cols], F.lit(e).alias("update_day"))


def clicks_profile_schema():
    from shopfold.schemas import CLICK_PROFILE

    return CLICK_PROFILE


def advance_profiles(
    previous: DataFrame | None,
    clicks: DataFrame,
    day,
    tiers: TierLimits = config.DAILY_TIERS,
    churn: ChurnLimits = config.DEFAULT_CHURN,
) -> DataFrame:
    """One daily step: with no previous snapshot, the labelled first-day profile;
    otherwise the merge relabelled for every user."""
    if previous is None:
        return first_day_profiles(clicks, day, churn=churn)
    return fold_profiles(previous, clicks, day, day, tiers=tiers, churn=churn)


# ---------------------------------------------------------------- merge views


def merge_preferences(previous: DataFrame, clicks: DataFrame, day) -> DataFrame:
    """Rows (user_id, kind, pref_key, score) of the merged category and brand maps."""
    merged = merge_profiles(previous, clicks, day)
    return flatten_maps(merged)


def flatten_maps(profiles: DataFrame) -> DataFrame:
    """Rows (user_id, kind, pref_key, score) of both preference maps, in one pass."""

    def entries(kind: str) -> Column:
        return F.transform(
            F.map_entries(f"{kind}_preferences"),
            lambda e: F.struct(F.lit(kind).alias("kind"), e["key"].alias("pref_key"), e["value"].alias("score")),
        )

    both = F.flatten(F.array_compact(F.array(entries("category"), entries("brand"))))
    return profiles.select("user_id", F.inline(both))


def merge_purchase_history(previous: DataFrame, clicks: DataFrame, day) -> DataFrame:
    """Per user on either side: today's orders, then the stored ones, identical orders once."""
    return merge_profiles(previous, clicks, day).select("user_id", "purchase_history")


def tier_churn_summary(profiles: DataFrame) -> DataFrame:
    """Customers and their lifetime spend per value tier and churn band."""
    return profiles.groupBy("segments", "churn_risk").agg(
        F.count(F.lit(1)).alias("users"), F.sum("total_spend").alias("total_spend")
    )


def tier_churn_moves(
    previous: DataFrame,
    clicks: DataFrame,
    start,
    before,
    after,
    tiers: TierLimits = config.DAILY_TIERS,
    churn: ChurnLimits = config.DEFAULT_CHURN,
) -> DataFrame:
    """Customers per combination of labels on the days ``before`` and ``after``, with the
    spend they added in between.

    Customers who first appear after ``before`` have NULL labels there. Both snapshots
    come from one fold of the days from ``start`` on.
    """
    b, a = as_date(before), as_date(after)
    joined = _joined_totals(previous, clicks, as_date(start), a)
    earlier_days = F.filter("days", lambda d: d["event_date"] <= F.lit(b))
    seen = F.col("prev").isNotNull() | (F.size(earlier_days) > 0)
    then, now = _merged_scalars(F.col("prev"), earlier_days), _merged_scalars(F.col("prev"), F.col("days"))
    old, new = label_columns(then, F.lit(b), tiers, churn), label_columns(now, F.lit(a), tiers, churn)
    moves = joined.select(
        F.when(seen, old["segments"]).alias("tier_before"),
        F.when(seen, old["churn_risk"]).alias("churn_before"),
        new["segments"].alias("tier_after"),
        new["churn_risk"].alias("churn_after"),
        (now["total_spend"] - then["total_spend"]).alias("added"),
    )
    return moves.groupBy("tier_before", "churn_before", "tier_after", "churn_after").agg(
        F.count(F.lit(1)).alias("users"), F.sum("added").alias("spend_added")
    )


def restatement(users: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Totals and labels of ``users`` (user_id, late_clicks) in two versions of a snapshot."""
    both = users.select("user_id", "late_clicks")
    for name, snapshot in (("before", before), ("after", after)):
        figures = snapshot.select("user_id", *[F.col(column).alias(f"{key}_{name}") for key, column in RESTATED.items()])
        both = both.join(figures, "user_id", "left")
    return both.select("user_id", "late_clicks", *[f"{key}_{name}" for key in RESTATED for name in ("before", "after")])
