"""Daily metrics kept current from the message stream.

The stream lands first, each record exactly once, in the folder of its event date.
A refresh then computes anew the dates whose landed rows are more than those that
the stored metrics were computed from, so a late record corrects its own date,
however old. A refresh that was cut short is simply done again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfold.operators.metrics import daily_user_metrics
from shopfold.schemas import CLICK_FIELDS, DAILY_METRICS, SUPPORT
from shopfold.sources.lake import PARTITIONS, read_lake
from shopfold.streaming.ingest import run_ingest

_COUNTS = "clicks long, contacts long, date date"


def _replace_dates(rows: DataFrame, root: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(root)


def refresh_metrics(spark: SparkSession, click_root: str, support_root: str, metrics_root: str,
                    counts_root: str) -> list[dt.date]:
    """Brings the metrics of all dates with newly landed rows up to date; returns these dates.

    ``counts_root`` holds, per date, the numbers of landed rows that the stored
    metrics cover. It is written last. Rows without a time belong to no date.
    """
    date = F.make_date(*PARTITIONS)
    clicks = read_lake(spark, click_root, CLICK_FIELDS).where(date.isNotNull())
    support = read_lake(spark, support_root, SUPPORT).where(date.isNotNull())
    is_click = F.col("click")
    landed = (
        clicks.select(date.alias("date"), F.lit(True).alias("click"))
        .union(support.select(date, F.lit(False)))
        .groupBy("date")
        .agg(F.count_if(is_click).alias("clicks"), F.count_if(~is_click).alias("contacts"))
    )
    nothing = spark.createDataFrame([], _COUNTS)
    nothing.write.mode("append").partitionBy("date").parquet(counts_root)  # so that the folder exists
    covered = spark.read.schema(_COUNTS).parquet(counts_root)
    # One row per calendar date at most.
    behind = landed.join(covered, ["date", "clicks", "contacts"], "left_anti").select("clicks", "contacts", "date").collect()
    dates = sorted(row["date"] for row in behind)
    _replace_dates(daily_user_metrics(*(log.where(date.isin(dates)) for log in (clicks, support))), metrics_root)
    _replace_dates(spark.createDataFrame(behind, _COUNTS), counts_root)
    return dates


def update_from_stream(spark: SparkSession, source, root: str) -> DataFrame:
    """Lands everything that ``source`` has to offer below ``root`` and returns the
    refreshed metrics table. Meant to run again and again on the same ``root``."""
    click_root, support_root, metrics_root = (f"{root}/{name}" for name in ("clicks", "support", "daily_metrics"))
    run_ingest(spark, source, click_root, support_root, f"{root}/checkpoints")
    refresh_metrics(spark, click_root, support_root, metrics_root, f"{root}/metric_counts")
    return spark.read.schema(DAILY_METRICS).parquet(metrics_root).select(*DAILY_METRICS.fieldNames())
