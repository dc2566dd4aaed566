"""The daily batch: click profile, support profile, daily metrics and the published
unified profile of one day, all in one session.

Every output is replaced for that day only, so a rerun writes the same files
and appends nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from shopfold.operators import metrics as metrics_ops
from shopfold.operators import support as support_ops
from shopfold.operators.daily import as_date, rows_in_days
from shopfold.operators.unified import unified_profile
from shopfold.plans.profile_jobs import advance_day
from shopfold.schemas import DAILY_METRICS, UNIFIED_PROFILE
from shopfold.sources import files, snapshots
from shopfold.sources.snapshots import DAY_COLUMN


@dataclass(frozen=True)
class Lake:
    """Where the daily job keeps its outputs."""

    click_profiles: str
    support_profiles: str
    metrics: str
    published: str

    @classmethod
    def under(cls, root: str) -> Lake:
        r = root.rstrip("/")
        return cls(f"{r}/click_profiles", f"{r}/support_profiles", f"{r}/daily_metrics", f"{r}/unified")


def write_day_metrics(clicks: DataFrame, support: DataFrame, root: str, day) -> DataFrame:
    """Writes the metrics rows of ``day`` into a date-partitioned table, replacing that
    day's folder, also when no rows are left for it."""
    d = as_date(day)
    rows = metrics_ops.daily_user_metrics(rows_in_days(clicks, d, d), rows_in_days(support, d, d))
    snapshots.write_snapshot(rows, root, d, "date")
    return rows


def run_day(clicks: DataFrame, support: DataFrame, lake: Lake, day) -> DataFrame:
    """Builds and writes the day's outputs, then publishes the unified profile.

    Raises SnapshotMissing when the click snapshot of the day before is absent.
    """
    spark = clicks.sparkSession
    d = as_date(day)
    click_profile = advance_day(clicks, lake.click_profiles, d)
    support_profile = support_ops.support_profile(support, d)
    snapshots.write_snapshot(support_profile, lake.support_profiles, d)
    support_profile = snapshots.read_snapshot(spark, lake.support_profiles, d).drop(DAY_COLUMN)
    write_day_metrics(clicks, support, lake.metrics, d)
    unified = unified_profile(click_profile, support_profile, d)
    files.publish_documents(unified, lake.published)
    return files.read_documents(spark, lake.published, UNIFIED_PROFILE)


def read_metrics(spark, root: str) -> DataFrame:
    return spark.read.schema(DAILY_METRICS).parquet(root)
