"""Rows in order with their places, stored once so that any page of them is read directly.

The rows are sorted in ranges. Each row keeps its range and its place in it as one
growing number, and a second small table counts the rows before each range. So no task
sees all rows, and a page is a stretch of one or two ranges that Parquet's statistics find.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfold.session import work_dir

#: monotonically_increasing_id counts a partition's rows in the lower 33 bits.
_ROW_BITS = 33


def _write_rows(rows: DataFrame, path: str, *order: Column | str) -> tuple[DataFrame, list[tuple[int, int, int]]]:
    """The rows as written in order, and for each range its number, the rows before it and its own."""
    spark = rows.sparkSession
    numbered = rows.orderBy(*order).select(F.monotonically_increasing_id().alias("_row"), "*")
    numbered.write.parquet(path)
    stored = spark.read.schema(numbered.schema).parquet(path)
    counts = stored.groupBy(F.shiftright("_row", _ROW_BITS).alias("part")).count()
    ranges, before = [], 0
    for part, count in sorted(tuple(row) for row in counts.collect()):
        ranges.append((part, before, count))
        before += count
    return stored, ranges


def store_order(rows: DataFrame, path: str, *order: Column | str) -> None:
    """Writes ``rows`` in the order of ``order`` to ``path``, to be read by ``read_places``."""
    _, ranges = _write_rows(rows, f"{path}/rows", *order)
    rows.sparkSession.createDataFrame(ranges, "part bigint, before bigint, n bigint").coalesce(1).write.parquet(f"{path}/ranges")


def _stored(spark: SparkSession, path: str) -> tuple[DataFrame, list[tuple[int, int, int]]]:
    ranges = spark.read.schema("part bigint, before bigint, n bigint").parquet(f"{path}/ranges")
    return spark.read.parquet(f"{path}/rows"), sorted(tuple(row) for row in ranges.collect())


def _placed(rows: DataFrame, ranges: list[tuple[int, int, int]], name: str) -> DataFrame:
    """Turns the stored number of each row into its place in the whole order, from 0."""
    shifts = {part: before - (part << _ROW_BITS) for part, before, _ in ranges}
    shift = F.element_at(
        F.array(F.lit(0).cast("bigint"), *[F.lit(shifts.get(k, 0)).cast("bigint") for k in range(max(shifts, default=0) + 1)]),
        (F.shiftright("_row", _ROW_BITS) + 2).cast("int"),
    )
    return rows.withColumn(name, F.col("_row") + shift).drop("_row")


def read_places(spark: SparkSession, path: str, skip: int, size: int, name: str = "position") -> DataFrame:
    """The ``size`` stored rows after the first ``skip``, with their place from 0."""
    rows, ranges = _stored(spark, path)
    wanted, touched = F.lit(False), []
    for part, before, n in ranges:
        low, high = max(skip - before, 0), min(skip + size - before, n)
        if low < high:
            touched.append((part, before, n))
            wanted = wanted | F.col("_row").between((part << _ROW_BITS) + low, (part << _ROW_BITS) + high - 1)
    return _placed(rows.where(wanted), touched, name)


def number_rows(rows: DataFrame, *order: Column | str, name: str = "position") -> DataFrame:
    """``rows`` with their place, from 0, in the order of ``order``; written once to the shared folder."""
    return _placed(*_write_rows(rows, work_dir(rows.sparkSession, "numbered"), *order), name)
