"""Cleaning expressions: ids, NaN and dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def parse_user_id(user_id: Column) -> Column:
    """A support user id read as an integer after trimming; NULL for text such as ``unknown``."""
    return F.trim(user_id).try_cast("bigint")


def without_nan(value: Column) -> Column:
    """NULL in place of NaN."""
    return F.when(F.isnan(value), F.lit(None).cast("double")).otherwise(value)


def finite_or_null(value: Column) -> Column:
    """NULL in place of NaN and of positive or negative infinity."""
    return F.when(
        F.isnan(value) | (value == float("inf")) | (value == float("-inf")),
        F.lit(None).cast(T.DoubleType()),
    ).otherwise(value)


def scrub_non_finite(df: DataFrame) -> DataFrame:
    """Turns NaN and infinities into NULL in every top-level float or double column."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(finite_or_null(F.col(field.name)).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def money(value: Column) -> Column:
    """A two-decimal amount as an exact decimal, so that sums and rounding are exact."""
    return value.cast("decimal(20,2)")


def hundredths(value: Column) -> Column:
    """A two-decimal score as an integer number of hundredths."""
    return (value.cast("decimal(20,2)") * 100).cast("bigint")
