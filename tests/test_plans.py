"""Plan checks: filters reach the scans, no Python in the profile and segment plans,
and no window without a partition."""

import contextlib
import io
import re

from pyspark.sql import functions as F

from shopfold import tables
from shopfold.operators import metrics, profiles, segments, support
from shopfold.plans import views


def plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_daily_profile_pushes_the_day_and_prunes_columns(spark, tables_dir):
    text = plan(profiles.daily_profile(tables.clicks(spark, tables_dir), "2023-10-15"))
    assert "GreaterThanOrEqual(event_time,2023-10-15T00:00)" in text
    assert "LessThan(event_time,2023-10-16T00:00)" in text
    assert "category_id" not in text.split("ReadSchema")[1].split("\n")[0]


def test_profile_and_segment_plans_stay_in_the_jvm(spark, tables_dir):
    unified = views.unified_profile(spark, tables_dir)
    assigned = segments.assign_segments(unified, tables.segment_defs(spark, tables_dir),
                                        tables.segment_rules(spark, tables_dir), "2023-11-16 00:00:00")
    for df in (unified, assigned, metrics.daily_user_metrics(tables.clicks(spark, tables_dir),
                                                             tables.support(spark, tables_dir))):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_no_window_without_partition(spark, tables_dir):
    dfs = [
        support.top_issues(tables.support(spark, tables_dir)),
        views.page_profiles(spark, tables_dir),
        views.popular_products(spark, tables_dir),
    ]
    for df in dfs:
        text = plan(df)
        for line in text.splitlines():
            if line.strip().startswith("Arguments:") and "windowspecdefinition" in line:
                # A definition starts with its partition columns; an order or a frame there means it has none.
                assert not re.search(r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)", line)


def test_support_month_to_date_reaches_the_scan(spark, tables_dir):
    text = plan(support.support_profile(tables.support(spark, tables_dir), "2023-11-15"))
    assert "GreaterThanOrEqual(event_time,2023-11-01T00:00)" in text


def test_totals_fold_reads_no_nested_columns(spark, tables_dir):
    totals = profiles.lifetime_totals(tables.prior_profiles(spark, tables_dir), tables.clicks(spark, tables_dir),
                                      "2023-10-01", "2023-10-31")
    text = plan(totals.select("user_id", F.col("total_spend")))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert all("purchase_history" not in s and "category_code" not in s for s in schemas)


def test_profiles_from_a_lake_read_only_their_days(spark, tables_dir, tmp_path):
    from shopfold.sources import lake
    from tests.sqlcheck import norm

    root = str(tmp_path / "clicks")
    lake.write_lake(tables.clicks(spark, tables_dir), root)
    landed = lake.read_lake(spark, root)
    from_lake = profiles.daily_profile(landed, "2023-10-15")
    text = plan(from_lake)
    assert "PartitionFilters: [" in text and "make_date" in text
    flat = profiles.daily_profile(tables.clicks(spark, tables_dir), "2023-10-15")

    def key(df):
        return sorted((norm(tuple(r)) for r in df.collect()), key=repr)

    assert key(from_lake) == key(flat)
