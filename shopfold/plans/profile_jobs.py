"""Profile jobs: the daily step, the first run, the backfill of a run of days and
their correction after late clicks.

Each job reads the previous snapshot from a snapshot root, writes its own
day(s) there and returns what it wrote, read back, so downstream work starts
from files rather than from a long lineage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfold import config
from shopfold.config import ChurnLimits, TierLimits
from shopfold.operators import profiles
from shopfold.operators.daily import as_date, user_clicks
from shopfold.schemas import CLICK_PROFILE
from shopfold.session import stored
from shopfold.sources import snapshots


def first_run(clicks: DataFrame, snapshot_root: str, day) -> DataFrame:
    """Starts profiles from one day of clicks (no earlier snapshot) and writes that day."""
    spark = clicks.sparkSession
    snapshots.write_snapshot(profiles.first_day_profiles(clicks, day), snapshot_root, day)
    return snapshots.read_snapshot(spark, snapshot_root, day, CLICK_PROFILE)


def advance_day(
    clicks: DataFrame,
    snapshot_root: str,
    day,
    tiers: TierLimits = config.DAILY_TIERS,
    churn: ChurnLimits = config.DEFAULT_CHURN,
) -> DataFrame:
    """Daily job: merge ``day`` into the snapshot of the day before, relabel, write ``day``.

    A missing previous snapshot raises SnapshotMissing (no silent restart);
    an empty one merges normally. Rerunning a day rewrites the same snapshot.
    """
    spark = clicks.sparkSession
    d = as_date(day)
    previous = snapshots.read_snapshot(spark, snapshot_root, d - dt.timedelta(days=1), CLICK_PROFILE)
    today = profiles.advance_profiles(previous, clicks, d, tiers, churn)
    snapshots.write_snapshot(today, snapshot_root, d)
    return snapshots.read_snapshot(spark, snapshot_root, d, CLICK_PROFILE)


def backfill(
    clicks: DataFrame,
    snapshot_root: str,
    start,
    end,
    previous: DataFrame | None = None,
    from_root: bool = False,
) -> DataFrame:
    """Recomputes and writes the snapshots of ``start`` .. ``end`` in one job.

    The result equals running the daily job on each day in turn. The starting
    snapshot is ``previous``, or with ``from_root`` the stored snapshot of the
    day before ``start`` (so restating from any day after late events gives the
    same final snapshot). With neither, the first day is a first run. Returns
    the snapshot of ``end``.
    """
    spark = clicks.sparkSession
    s, e = as_date(start), as_date(end)
    if from_root:
        previous = snapshots.read_snapshot(spark, snapshot_root, s - dt.timedelta(days=1), CLICK_PROFILE)
    every = profiles.fold_profiles(previous, clicks, s, e, every_day=True)
    snapshots.write_days(every, snapshot_root, s, e)
    return snapshots.read_snapshot(spark, snapshot_root, e, CLICK_PROFILE)


def restate(clicks: DataFrame, late: DataFrame, snapshot_root: str, start, end) -> DataFrame:
    """Corrects the stored snapshots after the clicks ``late`` arrived, and reports what changed.

    ``clicks`` holds all clicks, the late ones included; ``late`` needs their user_id and
    event_time. Only users with late clicks from ``start`` to ``end`` are folded again,
    from the snapshot before their first late day on. All other users' rows are copied
    as stored. Snapshots before the first late day are left alone; running the job again
    gives the same snapshots. Raises SnapshotMissing if one of the days was never written.

    Returns one row per user with late clicks: their number and the user's totals and
    labels in the snapshot of ``end``, before and after (NULL where it lacked the user).
    """
    spark = clicks.sparkSession
    found = user_clicks(late, start, end).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("late_clicks"), F.min(F.to_date("event_time")).alias("first_late")
    )
    users = stored(found, "late-users")
    first, last = users.agg(F.min("first_late")).first()[0], as_date(end)
    if first is None:
        return profiles.restatement(users, *[spark.createDataFrame([], CLICK_PROFILE)] * 2)
    days = [first + dt.timedelta(days=k) for k in range((last - first).days + 1)]
    versions = [snapshots.read_snapshot(spark, snapshot_root, day, CLICK_PROFILE) for day in days]
    figures = versions[-1].join(users, "user_id", "left_semi").select("user_id", *profiles.RESTATED.values())
    before = stored(figures, "before-restatement")

    previous = snapshots.read_snapshot(spark, snapshot_root, first - dt.timedelta(days=1), CLICK_PROFILE)
    own = [rows.join(users, "user_id", "left_semi") for rows in (previous, user_clicks(clicks, first, last))]
    corrected = profiles.fold_profiles(*own, first, last, every_day=True)
    others = snapshots.read_days(spark, snapshot_root, first, last, CLICK_PROFILE).join(users, "user_id", "left_anti")
    snapshots.write_days(corrected.unionByName(others), snapshot_root, first, last)
    after = snapshots.read_snapshot(spark, snapshot_root, last, CLICK_PROFILE)
    return profiles.restatement(users, before, after)


def profiles_as_of(clicks: DataFrame, previous: DataFrame, start, as_of, history: bool = True) -> DataFrame:
    """The lifetime snapshot of ``as_of`` without writing the days in between; without
    ``history`` its order histories are left empty."""
    return profiles.fold_profiles(previous, clicks, start, as_of, history=history)
