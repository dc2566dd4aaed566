"""Clean clicks, open carts, baskets, support aftermath, erasure and the churn forecast on small made-up rows."""

import datetime as dt
from collections import Counter
from itertools import combinations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from shopfold import tables
from shopfold.operators import aftermath, baskets, carts, clean_events
from shopfold.plans import churn_forecast, erasure, views

CLICK = ("event_id bigint, event_time timestamp_ntz, event_type string, product_id bigint, category_id bigint, "
         "category_code string, brand string, price double, user_id bigint, user_session string")
NOON = dt.datetime(2023, 10, 20, 12)


def _click(id_, kind="view", time=NOON, product=1, price=5.0, user=7, brand=None):
    return (id_, time, kind, product, None, None, brand, price, user, "s")


def _clicks(spark, *rows):
    return spark.createDataFrame(list(rows), CLICK)


def test_clean_clicks_keeps_the_lowest_id_of_repeats(spark):
    nan = float("nan")
    rows = _clicks(
        spark,
        _click(3, "view"), _click(2, "\t VIEW "), _click(4, "view", brand=" Acme"),
        _click(6, "cart", price=nan), _click(5, "cart", price=nan),
        _click(7, None), _click(8, "wish"), _click(9, user=None), _click(10, "wish", time=None, product=None),
    )
    clean = clean_events.clean_clicks(rows)
    assert sorted((r.event_id, r.event_type, r.brand) for r in clean.collect()) == [
        (2, "view", None), (4, "view", " Acme"), (5, "cart", None)]
    assert clean_events.clean_clicks(clean).exceptAll(clean).isEmpty()
    assert {r.event_id: r.reason for r in clean_events.quarantined(rows).collect()} == {
        7: "unknown event_type", 8: "unknown event_type", 9: "no user_id",
        10: "no event_time, no product_id, unknown event_type"}


def test_a_cart_is_closed_by_a_later_or_simultaneous_purchase_or_removal(spark):
    later = NOON + dt.timedelta(hours=1)
    rows = _clicks(
        spark,
        _click(1, "cart", product=1, price=9.0), _click(2, "cart", product=1, price=8.0),
        _click(3, "purchase", product=1, time=NOON - dt.timedelta(hours=1)),
        _click(4, "cart", product=2), _click(5, "purchase", product=2),
        _click(6, "cart", product=3), _click(7, "remove_from_cart", product=3, time=later),
        _click(8, "cart", product=4, price=0.0), _click(9, "CART", product=5),
        _click(10, "view", product=1, price=6.0, time=later, user=None),
        _click(11, "view", product=1, price=float("inf"), time=later + dt.timedelta(1)),
    )
    assert sorted(tuple(r) for r in carts.open_carts(rows).collect()) == [
        (7, 1, NOON, 8.0, 6.0), (7, 4, NOON, None, None)]


def test_pairs_equal_counting_every_order(spark, tables_dir):
    profiles = views.lifetime_profiles(spark, tables_dir).select("purchase_history")
    orders = [{i.product_id for i in o["items"] or [] if i.product_id is not None}
              for r in profiles.collect() for o in r.purchase_history or []]
    orders = [o for o in orders if o]
    single = Counter(p for o in orders for p in o)
    both = Counter(pair for o in orders for pair in combinations(sorted(o), 2))
    assert both
    found = {tuple(r)[:5]: r.lift for r in baskets.bought_together(profiles).collect()}
    assert set(found) == {(a, b, n, single[a], single[b]) for (a, b), n in both.items()}
    for (a, b, n, in_a, in_b), lift in found.items():
        assert lift == pytest.approx(n * len(orders) / (in_a * in_b))


def test_no_orders_give_no_pairs(spark, tables_dir):
    none = tables.prior_profiles(spark, tables_dir).limit(0)
    assert baskets.bought_together(none).isEmpty()


def test_the_weeks_around_a_contact_include_their_start_only(spark):
    week = dt.timedelta(7)
    tick = dt.timedelta(microseconds=1)
    clicks = _clicks(
        spark,
        _click(1, "purchase", NOON - week - tick, price=1.0), _click(2, "purchase", NOON - week, price=2.0),
        _click(3, "purchase", NOON - tick, price=None), _click(4, "purchase", NOON, price=4.0),
        _click(5, "purchase", NOON + week - tick, price=8.0), _click(6, "purchase", NOON + week, price=16.0),
        _click(7, "view", NOON, price=32.0), _click(8, "purchase", NOON, price=64.0, user=8),
    )
    support = spark.createDataFrame(
        [(NOON, " 7 ", None, "open"), (NOON, "7", None, "open"), (NOON, "9", None, "open"), (NOON, "unknown", None, "open")],
        "event_time timestamp_ntz, user_id string, issue_category string, resolution_status string",
    )
    rows = aftermath.support_aftermath(support, clicks, "2023-10-20", "2023-10-20").collect()
    assert [tuple(r) for r in rows] == [("unknow", "open", 3, 2, 2, 4.0, 24.0)]


def test_erased_users_are_gone_and_all_other_rows_stay(spark, tmp_path):
    known = {
        "numbers": spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "b"), (None, "c")], "user_id bigint, x string"),
        "texts": spark.createDataFrame([(" 1\t",), ("unknown",), (None,), ("3",)], "user_id string"),
    }
    users = spark.createDataFrame([(1,), (1,), (3,), (None,)], "user_id bigint")
    report = erasure.erase_users(known, users, str(tmp_path / "first"))
    assert sorted(tuple(r) for r in report.collect()) == [("numbers", 5, 2, 3, 1), ("texts", 4, 2, 2, 2)]
    left = {name: spark.read.parquet(str(tmp_path / "first" / f"{name}.parquet")) for name in known}
    assert sorted(left["numbers"].collect(), key=str) == sorted([(2, "b"), (2, "b"), (None, "c")], key=str)
    again = erasure.erase_users(left, users, str(tmp_path / "second"))
    assert [r.rows_erased for r in again.collect()] == [0, 0]


def _forecast(spark, tables_dir, path, clicks=None, as_of="2023-11-15"):
    clicks = tables.clicks(spark, tables_dir) if clicks is None else clicks
    return churn_forecast.predict_churn(
        tables.prior_profiles(spark, tables_dir), clicks, tables.support(spark, tables_dir), "2023-10-01", as_of, path)


def test_the_forecast_ranks_leavers_better_than_the_last_visit_does(spark, tables_dir, tmp_path):
    clicks = tables.clicks(spark, tables_dir)
    chance = {r.user_id: r.churn_probability for r in _forecast(spark, tables_dir, str(tmp_path / "a")).collect()}
    assert all(0 <= p <= 1 for p in chance.values())
    assert PipelineModel.load(str(tmp_path / "a")).stages

    came = {r.user_id for r in clicks.where("event_time >= '2023-11-16' and event_time < '2023-12-01'").select("user_id").distinct().collect()}
    seen = {r.user_id: r.last_visit_timestamp or dt.datetime.min
            for r in views.lifetime_profiles(spark, tables_dir, "2023-11-15").select("user_id", "last_visit_timestamp").collect()}
    assert set(seen) == set(chance)
    left, stayed = [u for u in chance if u not in came], [u for u in chance if u in came]

    def ranked(before) -> float:
        return sum((before(a, b) > 0) + (before(a, b) == 0) / 2 for a in left for b in stayed) / (len(left) * len(stayed))

    assert ranked(lambda a, b: chance[a] - chance[b]) > ranked(lambda a, b: (seen[b] > seen[a]) - (seen[b] < seen[a]))
    assert abs(sum(chance.values()) / len(chance) - len(left) / len(chance)) < 0.15


def test_the_forecast_reads_nothing_of_the_future(spark, tables_dir, tmp_path):
    known = tables.clicks(spark, tables_dir).where(F.col("event_time") < "2023-11-16")
    full = {tuple(r)[:2]: r[2] for r in _forecast(spark, tables_dir, str(tmp_path / "a")).collect()}
    past = {tuple(r)[:2]: r[2] for r in _forecast(spark, tables_dir, str(tmp_path / "b"), known).collect()}
    assert full == pytest.approx(past, abs=1e-6)


def test_without_any_return_everyone_is_expected_to_leave(spark, tables_dir, tmp_path):
    none = tables.clicks(spark, tables_dir).limit(0)
    assert {r.churn_probability for r in _forecast(spark, tables_dir, str(tmp_path / "a"), none).collect()} == {1.0}


def test_forecast_works_after_the_session_observed_a_query(spark, tables_dir, tmp_path):
    rows = Observation()
    spark.range(3).observe(rows, F.count(F.lit(1)).alias("n")).collect()
    assert rows.get == {"n": 3}
    assert _forecast(spark, tables_dir, str(tmp_path / "model")).where("churn_probability between 0 and 1").count() > 0
