"""Erasing customers who asked for it from every table that knows them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfold.functions.cleaning import parse_user_id

REPORT = "table_name string, rows_before bigint, rows_erased bigint, rows_kept bigint, users_erased bigint"


def erase_users(tables: dict[str, DataFrame], users: DataFrame, target: str) -> DataFrame:
    """Stores each of ``tables`` below ``target`` without the rows of ``users`` and reports the losses.

    A table keeps its columns and all rows without a readable user. Ids kept as text are
    read as numbers, so white space around one hides nobody. Each stored table is read
    again: a row of these users in it, or a row too few, fails the job.
    """
    spark = users.sparkSession
    gone = users.select(F.col("user_id").alias("_gone")).dropna().distinct()
    report = []
    for name, rows in tables.items():
        user = F.col("user_id")
        if rows.schema["user_id"].dataType.typeName() == "string":
            user = parse_user_id(user)
        path = f"{target}/{name}.parquet"
        rows.join(gone, user == F.col("_gone"), "left_anti").write.parquet(path)
        kept = spark.read.schema(rows.schema).parquet(path)
        if not kept.join(gone, user == F.col("_gone"), "left_semi").isEmpty():
            raise RuntimeError(f"{path} still holds rows of erased users")
        lost = rows.join(gone, user == F.col("_gone"), "left_semi").groupBy(user.alias("user")).count()
        users_erased, erased = lost.agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0))).first()
        before, left = rows.count(), kept.count()
        if before != erased + left:
            raise RuntimeError(f"{path} holds {left} rows where {before - erased} should be left")
        report.append((name, before, erased, left, users_erased))
    return spark.createDataFrame(report, REPORT).coalesce(1)
