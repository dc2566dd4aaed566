"""Hand-worked profile cases and the equality of the one-pass backfill with daily steps."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopfold import tables
from shopfold.config import ChurnLimits
from shopfold.functions.labels import churn_risk_label
from shopfold.operators import daily, profiles
from shopfold.plans import profile_jobs, views
from shopfold.schemas import CLICKS
from tests.sqlcheck import norm


def ts(s):
    return dt.datetime.fromisoformat(f"2024-{s}")


# Two days of clicks; user 2's session crosses midnight, user 1 buys product 10 twice.
TWO_DAYS = [
    (1, ts("01-01 09:00"), "view", 10, 1, "phone", "acme", 100.40, 1, "s1"),
    (2, ts("01-01 09:05"), "cart", 10, 1, "phone", "acme", 100.40, 1, "s1"),
    (3, ts("01-01 09:10"), "purchase", 10, 1, "phone", "acme", 100.40, 1, "s1"),
    (4, ts("01-01 09:11"), "purchase", 10, 1, "phone", "acme", 100.40, 1, "s1"),
    (5, ts("01-01 12:00"), "purchase", 30, 3, "tv", "zen", 60000.00, 3, "s4"),
    (6, ts("01-01 23:59"), "view", 20, 2, None, None, 5.00, 2, "s2"),
    (7, ts("01-02 00:01"), "view", 20, 2, None, None, 5.00, 2, "s2"),
    (8, ts("01-02 10:00"), "view", 10, 1, "phone", "acme", 100.40, 1, "s3"),
]


@pytest.fixture()
def clicks(spark):
    return spark.createDataFrame(TWO_DAYS, CLICKS).withColumn("event_time", F.col("event_time").cast("timestamp_ntz"))


def rows(df):
    """Rows as sorted, comparable tuples (maps compare as sorted entries)."""
    return sorted((norm(tuple(r)) for r in df.collect()), key=repr)


def by_user(df):
    return {r["user_id"]: r for r in df.collect()}


def test_first_day_keeps_nulls_and_rounds_spend(clicks):
    first = by_user(profiles.first_day_profiles(clicks, "2024-01-01"))
    u1, u2, u3 = first[1], first[2], first[3]
    assert (u1.total_visits, u1.total_items_purchased, u1.total_spend) == (1, 2, 201.0)
    assert u1.purchase_history[0].total_amount == 200.0
    assert u1.purchase_history[0].items[0].quantity == 2
    assert u1.category_preferences == {"phone": 0.9}
    assert u1.segments == "Recent Active Buyers"
    assert (u2.total_items_purchased, u2.total_spend, u2.purchase_history) == (None, None, None)
    assert u2.category_preferences == {"unknow": 0.1}
    assert u2.segments == "General Audience"
    assert u3.last_active_date is None and u3.segments == "Recent Active Buyers"
    assert {r.churn_risk for r in first.values()} == {"Low"}


def test_second_day_merges(clicks):
    first = profiles.first_day_profiles(clicks, "2024-01-01")
    second = by_user(profiles.advance_profiles(first, clicks, "2024-01-02"))
    u1, u2, u3 = second[1], second[2], second[3]
    assert (u1.total_visits, u1.total_items_purchased, u1.total_spend) == (2, 2, 201.0)
    assert u1.category_preferences == {"phone": 0.5}
    assert (u2.total_visits, u2.total_items_purchased, u2.total_spend, u2.purchase_history) == (2, 0, 0.0, [])
    assert u3.segments == "High Value"
    assert all(r.update_day == dt.date(2024, 1, 2) for r in second.values())


def test_daily_spend_is_unrounded_while_profile_spend_is_rounded(clicks):
    from shopfold.operators import metrics

    row = metrics.daily_click_metrics(clicks).where("user_id = 1 AND date = '2024-01-01'").first()
    assert row.daily_total_spend == pytest.approx(200.8)


@pytest.mark.parametrize(
    "scores,expected",
    [([0.1, 0.2, 0.3], [0.1, 0.15, 0.23]), ([0.3, 0.2, 0.1], [0.3, 0.25, 0.18])],
)
def test_preference_fold_is_ordered(spark, scores, expected):
    rows = [
        (i, dt.datetime(2024, 1, d + 1, 10), kind, 1, 1, "c", "b", 1.0, 7, f"s{d}")
        for i, (d, kind) in enumerate(
            (d, {0.1: "view", 0.2: "cart", 0.3: "purchase"}[s]) for d, s in enumerate(scores)
        )
    ]
    clicks = spark.createDataFrame(rows, CLICKS).withColumn("event_time", F.col("event_time").cast("timestamp_ntz"))
    every = profiles.fold_profiles(None, clicks, "2024-01-01", "2024-01-03", every_day=True)
    got = [r.category_preferences["c"] for r in every.orderBy("update_day").collect()]
    assert got == expected


CHURN = [
    ("Very High", [(30, 30)]),
    ("High", [(30, 29), (20, 0), (0, 20), (None, 30), (30, None)]),
    ("Normal", [(10, 9), (19, 9)]),
    ("Low", [(9, 9), (19, 10), (None, 19), (15, None), (None, None)]),
]


def test_churn_truth_table(spark):
    as_of = dt.date(2024, 3, 1)

    def at(n):
        return None if n is None else dt.datetime.combine(as_of - dt.timedelta(days=n), dt.time(12))

    rows = [(expected, at(p), at(a)) for expected, cases in CHURN for p, a in cases]
    df = spark.createDataFrame(rows, "expected string, p timestamp_ntz, a timestamp_ntz")
    got = df.select("expected", churn_risk_label(F.col("p"), F.col("a"), as_of, ChurnLimits()).alias("got"))
    assert all(r.expected == r.got for r in got.collect())


def test_totals_fold_equals_the_full_fold(spark, tables_dir):
    clicks = tables.clicks(spark, tables_dir)
    prior = tables.prior_profiles(spark, tables_dir)
    cols = ["user_id", "first_visit_timestamp", "last_visit_timestamp", "last_purchase_date", "last_active_date",
            "total_visits", "total_items_purchased", "total_spend", "segments", "churn_risk", "update_day"]
    full = profiles.fold_profiles(prior, clicks, "2023-10-01", "2023-11-30").select(*cols)
    totals = profiles.lifetime_totals(prior, clicks, "2023-10-01", "2023-11-30").select(*cols)
    assert rows(full) == rows(totals)


def test_history_merge_equals_a_plain_python_merge(spark, clicks):
    """Today's orders first, then stored ones; only orders equal in every field collapse."""
    today = {r["user_id"]: [o.asDict(recursive=True) for o in r["purchase_history"]]
             for r in daily.purchase_history(clicks, "2024-01-01").collect()}
    bought = today[1][0]
    other_total = {**bought, "total_amount": bought["total_amount"] + 1}
    old = {"order_id": "1_old", "order_timestamp": ts("01-01 00:00") - dt.timedelta(days=3),
           "total_amount": 5.0, "items": [{"product_id": 99, "quantity": 1, "price": 5.0}]}
    untimed = {"order_id": "1_untimed", "order_timestamp": None, "total_amount": None,
               "items": [{"product_id": 98, "quantity": 1, "price": None}]}
    stored = {
        1: [bought, other_total, old, old, untimed, untimed],
        3: None,
        4: [untimed, old],
        5: [],
    }
    previous = spark.createDataFrame(
        [{"user_id": u, "purchase_history": h, "total_visits": 1, "segments": "General Audience",
          "churn_risk": "Low", "update_day": dt.date(2023, 12, 31)} for u, h in stored.items()],
        profiles.clicks_profile_schema(),
    )
    got = {r["user_id"]: [o.asDict(recursive=True) for o in r["purchase_history"]]
           for r in profiles.merge_purchase_history(previous, clicks, "2024-01-01").collect()}

    def merged(new, kept):
        out = []
        for order in (new or []) + (kept or []):
            if order not in out:
                out.append(order)
        return out

    expected = {u: merged(today.get(u), stored.get(u)) for u in {1, 2, 3, 4, 5}}
    assert got == expected


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_label_moves_equal_a_join_of_both_snapshots(spark, folder, request):
    root = request.getfixturevalue(folder)
    old, new = (
        {r["user_id"]: r for r in views.lifetime_profiles(spark, root, day).select("user_id", "segments", "churn_risk", "total_spend").collect()}
        for day in ("2023-10-31", "2023-11-30")
    )
    expected = {}
    for user, now in new.items():
        then = old.get(user)
        key = (then and then["segments"], then and then["churn_risk"], now["segments"], now["churn_risk"])
        users, added = expected.get(key, (0, 0.0))
        expected[key] = users + 1, added + (now["total_spend"] or 0) - ((then and then["total_spend"]) or 0)
    assert {tuple(r)[:4]: tuple(r)[4:] for r in views.tier_churn_moves(spark, root).collect()} == expected
    assert any(key[0] is None for key in expected)


def test_restating_without_late_clicks_changes_nothing(spark, tables_dir, tmp_path):
    clicks = tables.clicks(spark, tables_dir)
    assert profile_jobs.restate(clicks, clicks.limit(0), str(tmp_path), "2023-10-01", "2023-10-09").collect() == []
