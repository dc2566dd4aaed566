"""A published collection of documents that is kept current by writing only what changed.

The collection is a log: every publication adds a folder (``version=N``) with the
documents that are new or changed, and a note for those that are gone. A digest beside
each document tells the next publication what has changed, without reading documents.
The current state of a key is its latest entry.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INSERT, UPDATE, DELETE = "insert", "update", "delete"


def _comparable(column: Column, kind: T.DataType) -> Column:
    """The value with the entries of a map in order of their keys."""
    return F.array_sort(F.map_entries(column)) if isinstance(kind, T.MapType) else column


def digest(schema: T.StructType, ignore: tuple[str, ...]) -> Column:
    """SHA-256 of all columns but ``ignore``; NULL differs from every value."""
    values = [_comparable(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields if f.name not in ignore]
    return F.sha2(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}), 256)


def _log(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """All entries so far; none if nothing was ever published."""
    fields = [T.StructField("_change", T.StringType()), T.StructField("_digest", T.StringType()), *schema.fields]
    entries = T.StructType([*fields, T.StructField("version", T.LongType())])
    try:
        return spark.read.schema(entries).parquet(target)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], entries)


def publish_changes(documents: DataFrame, target: str, key: str = "user_id", ignore: tuple[str, ...] = ("update_day",)) -> DataFrame:
    """Brings the collection at ``target`` to the state ``documents`` and returns what was written.

    Returns ``key``, change (insert, update or delete) and the other columns, which are
    NULL for deletions. Documents that differ at most in the columns ``ignore`` are not
    written again; the order of map entries doesn't count. Publishing the same state
    twice writes nothing the second time. ``key`` is unique and never NULL.
    """
    spark, schema = documents.sparkSession, documents.schema
    log = _log(spark, target, schema)
    last = log.groupBy(key).agg(F.max_by(F.struct("_change", "_digest"), "version").alias("last"))
    known = last.where(F.col("last._change") != DELETE).select(key, F.col("last._digest").alias("_known"))
    new = documents.withColumn("_digest", digest(schema, (key, *ignore)))
    change = (
        F.when(F.col("_known").isNull(), INSERT).when(F.col("_digest").isNull(), DELETE)
        .when(F.col("_known") != F.col("_digest"), UPDATE)
    )
    changed = new.join(known, key, "full").withColumn("_change", change).where(F.col("_change").isNotNull())
    # Later than all before; the clock keeps it apart from folders without rows or of failed runs.
    version = max((log.agg(F.max("version")).first()[0] or 0) + 1, time.time_ns())
    folder = f"{target.rstrip('/')}/version={version}"
    changed.select("_change", "_digest", *schema.names).write.parquet(folder)
    written = spark.read.schema(changed.select("_change", *schema.names).schema).parquet(folder)
    return written.select(key, F.col("_change").alias("change"), *[name for name in schema.names if name != key])


def read_publication(spark: SparkSession, target: str, schema: T.StructType, key: str = "user_id") -> DataFrame:
    """The current documents of a collection."""
    log = _log(spark, target, schema)
    latest = log.groupBy(key).agg(F.max("version").alias("version"))
    return log.join(latest, [key, "version"], "left_semi").where(F.col("_change") != DELETE).select(*schema.names)
