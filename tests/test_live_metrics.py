"""The metrics table that follows the message stream."""

import datetime as dt
import json

import pytest

from shopfold import tables
from shopfold.operators import metrics
from shopfold.schemas import MESSAGES
from shopfold.streaming import ingest, live_metrics


def click(time, user, session, kind="view", price=1.0):
    """A made-up click message."""
    body = {"event_time": time, "event_type": kind, "product_id": 1, "price": price, "user_id": user, "user_session": session}
    return "logs_data_10", json.dumps(body)


def contact(time, user, score):
    """A made-up support message."""
    return "customer_support_logs", json.dumps({"event_time": time, "user_id": user, "satisfaction_score": score})


@pytest.fixture
def feed(spark, tmp_path):
    folder, root = str(tmp_path / "topics"), str(tmp_path / "store")
    sent = []

    def send(*records):
        at = dt.datetime(2023, 10, 1)
        rows = [(b"k", value.encode(), topic, 0, len(sent) + k, at, 0) for k, (topic, value) in enumerate(records)]
        sent.extend(rows)
        spark.createDataFrame(rows, MESSAGES).write.mode("append").parquet(folder)
        table = live_metrics.update_from_stream(spark, ingest.FileSource(folder), root)
        return {(r["user_id"], str(r["date"])): r for r in table.collect()}

    send.root = root
    return send


def test_late_records_correct_their_own_date(feed):
    first = feed(click("2023-10-01 10:00:00", 1, "a"), click("2023-10-02 10:00:00", 1, "b"))
    assert first[1, "2023-10-01"]["daily_total_visits"] == 1
    later = feed(
        click("2023-10-01 11:00:00", 1, "a", "purchase", 2.5), contact("2023-10-01 12:00:00", "1", 4.0),
        click("no time", 1, "a"), click("2023-10-01 11:00:00", None, "a"), ("logs_data_10", "not an object"),
    )
    row = later[1, "2023-10-01"]
    assert (row["daily_total_event"], row["daily_total_visits"], row["daily_total_spend"]) == (2, 1, 2.5)
    assert (row["daily_total_interaction"], row["daily_average_satisfaction"]) == (1, 4.0)
    assert later[1, "2023-10-02"] == first[1, "2023-10-02"] and len(later) == 2


def test_only_dates_with_new_rows_are_computed_again(spark, feed):
    feed(click("2023-10-01 10:00:00", 1, "a"), contact("2023-10-02 12:00:00", "1", 4.0))
    folders = [f"{feed.root}/{name}" for name in ("clicks", "support", "daily_metrics", "metric_counts")]
    assert live_metrics.refresh_metrics(spark, *folders) == []
    ingest_again = spark.read.parquet(folders[2]).count()
    # As if the job had stopped after landing and before its counts were written.
    assert live_metrics.refresh_metrics(spark, *folders[:3], f"{feed.root}/other_counts") == [dt.date(2023, 10, 1), dt.date(2023, 10, 2)]
    assert spark.read.parquet(folders[2]).count() == ingest_again == 2


def test_a_stream_without_records_gives_an_empty_table(feed):
    assert feed() == {}
