"""Readers for the input tables of a warehouse folder.

A warehouse folder holds one Parquet dataset per table (``<name>.parquet``).
Reading a table also applies the session settings that the operators assume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfold.session import configure

CLICK_LOG = "click_log"
SUPPORT_LOG = "support_log"
TOPIC_MESSAGES = "topic_messages"
PRIOR_PROFILES = "prior_profiles"
SEGMENT_DEFS = "segment_defs"
SEGMENT_RULES = "segment_rules"
MEMBERSHIPS = "memberships"


def path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(path(root, name))


def clicks(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, CLICK_LOG)


def support(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, SUPPORT_LOG)


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, TOPIC_MESSAGES)


def prior_profiles(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, PRIOR_PROFILES)


def segment_defs(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, SEGMENT_DEFS)


def segment_rules(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, SEGMENT_RULES)


def memberships(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, MEMBERSHIPS)
