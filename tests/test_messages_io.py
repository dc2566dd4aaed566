"""Message encoding and decoding, file sources and sinks, snapshots, lakes and the stream."""

import contextlib
import io
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from shopfold import tables
from shopfold.operators import metrics
from shopfold.schemas import DAILY_METRICS, MESSAGES, SERVED_FIELDS, SUPPORT, UNIFIED_PROFILE
from shopfold.sources import files, lake
from shopfold.streaming import ingest
from tests.sqlcheck import norm


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted((norm(tuple(r[c] for c in cols)) for r in df.collect()), key=repr)


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def message_frame(spark, records):
    data = [
        (f"k{i}".encode(), v.encode(), t, 0, i, dt.datetime(2024, 1, 1), 0) for i, (t, v) in enumerate(records)
    ]
    return spark.createDataFrame(data, MESSAGES)


# Payloads are made up for the test; two are deliberately broken JSON.
RECORDS = [
    ("logs_data_1", '{"event_time": "2024-01-02 10:00:00", "event_type": "view", "product_id": 5, '
                    '"category_id": 7, "category_code": null, "brand": " Acme ", "price": 1.5, '
                    '"user_id": 42, "user_session": "s"}'),
    ("logs_data_1", 'event_time= "stock": 1}'),
    ("customer_support_logs", '{"event_time": "2024-01-02 11:00:00", "user_id": 42, "interaction_type": "call", '
                              '"issue_category": null, "resolution_status": "unresolved", "satisfaction_score": NaN}'),
    ("customer_support_logs", '{"event_time": "2024-01-02 12:00:00", "user_id": "42", "interaction_type": "chat", '
                              '"issue_category": "other", "resolution_status": "resolved", "satisfaction_score": 4.0}'),
    ("customer_support_logs", '{"event_time": "2024-01-02 13:00:00", "user_id": "7", "interac'),
    ("inventory_updates", '{"sku": 1}'),
]


def test_lake_scans_prune_partitions(spark, tables_dir, tmp_path):
    root = str(tmp_path / "lake")
    lake.write_lake(tables.support(spark, tables_dir), root)
    period = lake.scan_period(spark, root, "2023-10-25", "2023-11-05")
    assert "PartitionFilters: [" in plan_text(period)
    want = tables.support(spark, tables_dir).where(
        F.to_date("event_time").between(dt.date(2023, 10, 25), dt.date(2023, 11, 5)))
    assert rows(period, SUPPORT.fieldNames()) == rows(want, SUPPORT.fieldNames())
    assert lake.scan_period(spark, root, "2024-02-01", "2024-02-03").count() == 0

    jan = str(tmp_path / "jan")
    clicks = tables.clicks(spark, tables_dir).where("event_time IS NOT NULL").limit(50).withColumn(
        "event_time", F.col("event_time") - F.expr("INTERVAL 275 DAYS"))
    lake.write_lake(clicks, jan)
    some_day = clicks.select(F.to_date("event_time").alias("d")).first().d
    assert lake.scan_day(spark, jan, some_day).count() == clicks.where(F.to_date("event_time") == some_day).count()


def test_csv_round_trip(spark, tables_dir, tmp_path):
    out = str(tmp_path / "metrics")
    rows_in = metrics.daily_user_metrics(tables.clicks(spark, tables_dir), tables.support(spark, tables_dir))
    files.export_csv(rows_in, out)
    files.export_csv(rows_in, out)
    back = files.read_csv(spark, out, DAILY_METRICS)
    assert rows(back) == rows(rows_in)


def test_support_csv_import_reads_nan_as_null(spark, tmp_path):
    path = tmp_path / "support.csv"
    # Made-up contacts; the second row has a NaN score and the third an empty one.
    path.write_text(
        "event_time,user_id,interaction_type,issue_category,resolution_status,satisfaction_score\n"
        "2024-01-01 10:00:00, 7 ,call,other,resolved,4.0\n"
        "2024-01-01 11:00:00,8,chat,,unresolved,NaN\n"
        "2024-01-01 12:00:00,unknown,ticket,other,unresolved,\n"
    )
    got = files.import_support_csv(spark, str(path)).orderBy("event_time").collect()
    assert got[0].user_id == " 7 " and got[0].satisfaction_score == 4.0
    assert got[1].satisfaction_score is None and got[1].issue_category is None
    assert got[2].satisfaction_score is None
    assert not any(isinstance(r.satisfaction_score, float) and math.isnan(r.satisfaction_score) for r in got)


def test_documents_round_trip(spark, tables_dir, tmp_path):
    from shopfold.plans import views

    target = str(tmp_path / "docs")
    unified = views.unified_profile(spark, tables_dir)
    files.publish_documents(unified, target)
    files.publish_documents(unified, target)
    back = files.read_documents(spark, target, UNIFIED_PROFILE)
    assert rows(back) == rows(unified)
    served = files.read_documents(spark, target, UNIFIED_PROFILE, SERVED_FIELDS)
    assert served.columns == SERVED_FIELDS


def test_stream_restart_lands_each_record_once(spark, tables_dir, tmp_path):
    folder, out, ck = str(tmp_path / "in"), str(tmp_path / "lake"), str(tmp_path / "ck")
    msgs = tables.messages(spark, tables_dir)
    cut = F.lit("2023-11-01 00:00:00").cast("timestamp")
    source = ingest.FileSource(folder, max_files_per_trigger=1)
    msgs.where(F.col("timestamp") < cut).repartition(3).write.mode("append").parquet(folder)
    ingest.ingest_one(spark, source, "support", out, ck)
    msgs.where(F.col("timestamp") >= cut).repartition(3).write.mode("append").parquet(folder)
    ingest.ingest_one(spark, source, "support", out, ck)
    ingest.ingest_one(spark, source, "support", out, ck)
    landed = spark.read.parquet(out)
    want = ingest.support_branch(msgs)
    assert landed.count() == want.count() == msgs.where("topic = 'customer_support_logs'").count()
    cols = [c for c in want.columns]
    assert rows(landed, cols) == rows(want, cols)
    late = landed.where("_corrupt_record IS NULL").select(
        (F.col("day") == F.dayofmonth("event_time")) & (F.col("month") == F.month("event_time"))).distinct()
    assert [r[0] for r in late.collect()] == [True]


def test_metrics_for_chosen_users(spark, tables_dir):
    m = metrics.daily_user_metrics(tables.clicks(spark, tables_dir), tables.support(spark, tables_dir))
    some = m.select("user_id").distinct().orderBy("user_id").limit(3)
    got = metrics.metrics_in_range(m, "2023-10-01", "2023-11-30", "2023-11-30", users=some)
    assert {r.user_id for r in got.collect()} <= {r.user_id for r in some.collect()}
    with pytest.raises(ValueError):
        metrics.metrics_in_range(m, "2023-10-02", None, "2023-11-30")
    with pytest.raises(ValueError):
        metrics.metrics_in_range(m, "2023-10-20", "2023-10-10", "2023-11-30")
    with pytest.raises(ValueError):
        metrics.metrics_in_range(m, "2023-10-10", "2023-12-20", "2023-11-30")


def test_run_ingest_lands_both_branches_from_one_subscription(spark, tables_dir, tmp_path):
    folder = str(tmp_path / "in")
    msgs = tables.messages(spark, tables_dir)
    msgs.repartition(4).write.parquet(folder)
    queries = ingest.run_ingest(spark, ingest.FileSource(folder, max_files_per_trigger=2), str(tmp_path / "clicks"),
                                str(tmp_path / "support"), str(tmp_path / "ck"))
    assert all(q.exception() is None for q in queries)
    clicks = spark.read.parquet(str(tmp_path / "clicks"))
    support = spark.read.parquet(str(tmp_path / "support"))
    assert clicks.count() == msgs.where(F.col("topic").isin("logs_data_10", "logs_data_11")).count()
    assert support.count() == msgs.where("topic = 'customer_support_logs'").count()
    assert set(clicks.columns) >= {"year", "month", "day", "_corrupt_record"}


def test_stray_quote_in_a_csv_file_keeps_every_line(spark, tmp_path):
    header = "event_time,user_id,interaction_type,issue_category,resolution_status,satisfaction_score"
    lines = [f'2023-10-01 00:00:0{k},{k},{quote}call,other,resolved,3' for k, quote in enumerate(["", '"', "", ""])]
    (tmp_path / "support.csv").write_text("\n".join([header, *lines]))
    assert files.import_support_csv(spark, str(tmp_path)).collect().__len__() == 4
