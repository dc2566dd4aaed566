"""Date-partitioned event lakes (year / month / day as integer partition columns).

Integer partition values compare as numbers, so January reads like October.
Reads of a day or a run of days filter the partition columns, which prunes
folders before any file is opened; a day without a folder is simply empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfold.operators.daily import as_date

PARTITIONS = ["year", "month", "day"]


def with_date_parts(log: DataFrame, ts: str = "event_time") -> DataFrame:
    """Adds integer year, month and day of the event time (NULL when the time is NULL)."""
    c = F.col(ts)
    return log.withColumns(
        {
            "year": F.year(c).cast("int"),
            "month": F.month(c).cast("int"),
            "day": F.dayofmonth(c).cast("int"),
        }
    )


def write_lake(log: DataFrame, root: str, mode: str = "append") -> None:
    """Writes a log partitioned by event date.

    ``mode="overwrite"`` replaces only the dates present in ``log``.
    """
    (
        with_date_parts(log)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITIONS)
        .parquet(root)
    )


def _lake_schema(schema: T.StructType | None) -> T.StructType | None:
    if schema is None:
        return None
    fields = [f for f in schema.fields if f.name not in PARTITIONS]
    return T.StructType(fields + [T.StructField(p, T.IntegerType()) for p in PARTITIONS])


def read_lake(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(_lake_schema(schema))
    return reader.parquet(root)


def scan_day(spark: SparkSession, root: str, day, schema: T.StructType | None = None) -> DataFrame:
    """Rows of one day, reading only that day's partition."""
    d = as_date(day)
    lake = read_lake(spark, root, schema)
    return lake.where((F.col("year") == d.year) & (F.col("month") == d.month) & (F.col("day") == d.day))


def scan_period(spark: SparkSession, root: str, start, end, schema: T.StructType | None = None) -> DataFrame:
    """Rows of an inclusive run of days, which may cross months; missing days are empty.

    The predicate reads partition columns only, so other days are pruned at planning time.
    """
    s, e = as_date(start), as_date(end)
    if e < s:
        raise ValueError(f"end {e} is before start {s}")
    lake = read_lake(spark, root, schema)
    day = F.make_date("year", "month", "day")
    return lake.where(day.between(F.lit(s), F.lit(e)))
