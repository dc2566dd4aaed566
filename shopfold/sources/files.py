"""File sources and sinks: CSV import and export, published documents and SQL tables.

Readers always take a declared schema (no inference), and writers keep times
to the microsecond.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfold.functions.cleaning import without_nan
from shopfold.schemas import CLICKS, SUPPORT

TIME_TEXT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
_TIME_OPTIONS = {"timestampFormat": TIME_TEXT, "timestampNTZFormat": TIME_TEXT}


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """CSV files with a header row, read with ``schema``. Fields that do not parse as
    their type read as NULL and the line is kept; text is not trimmed.

    Each line is a row, so that large files are split and a stray quote spoils its own
    line only. ``multi_line`` reads files whose quoted text holds line breaks, each
    in one task."""
    return (
        spark.read.schema(schema)
        .options(**_TIME_OPTIONS)
        .option("header", "true")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("multiLine", multi_line)
        .csv(path)
    )


def import_click_csv(spark: SparkSession, path: str) -> DataFrame:
    """Click CSV files into the typed click table, keeping the source row id."""
    return read_csv(spark, path, CLICKS)


def import_support_csv(spark: SparkSession, path: str) -> DataFrame:
    """Support CSV into the typed support table; empty and NaN scores read as NULL."""
    df = read_csv(spark, path, SUPPORT)
    return df.withColumn("satisfaction_score", without_nan(F.col("satisfaction_score")))


def export_csv(df: DataFrame, path: str) -> None:
    """Writes CSV files with a header line each, replacing the folder's earlier export.
    NULL is an empty field; files are written in parallel, one per partition."""
    (
        df.write.mode("overwrite")
        .options(**_TIME_OPTIONS)
        .option("header", "true")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def publish_documents(df: DataFrame, target: str, fmt: str = "json") -> None:
    """Replaces a collection with one nested document per row.

    ``fmt`` is any writer format; JSON lines here, a document store's own
    format where its connector is installed.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "json":
        writer = writer.options(**_TIME_OPTIONS).option("ignoreNullFields", "false")
    writer.save(target)


def read_documents(spark: SparkSession, target: str, schema: T.StructType, fields=None,
                   fmt: str = "json") -> DataFrame:
    """Published documents read with a declared schema, projected to ``fields``."""
    reader = spark.read.format(fmt).schema(schema)
    if fmt == "json":
        reader = reader.options(**_TIME_OPTIONS)
    df = reader.load(target)
    return df.select(*fields) if fields else df


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Appends rows to a SQL table. Not idempotent: a rerun appends the rows again."""
    df.write.mode("append").jdbc(url, table, properties=properties or {})


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    where: str | None = None,
    properties: dict | None = None,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int = 1,
) -> DataFrame:
    """A SQL table, with an optional filter sent to the store and parallel range reads."""
    query = f"(SELECT * FROM {table} WHERE {where}) AS t" if where else table
    props = dict(properties or {})
    if partition_column and bounds:
        return spark.read.jdbc(
            url, query, column=partition_column, lowerBound=bounds[0], upperBound=bounds[1],
            numPartitions=partitions, properties=props,
        )
    return spark.read.jdbc(url, query, properties=props)
