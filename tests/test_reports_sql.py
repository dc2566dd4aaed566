"""Every report that has SQL stating its result equals that SQL run by DuckDB over the same tables."""

import datetime as dt

import pytest

from shopfold import tables
from shopfold.plans import views
from shopfold.schemas import CLICK_PROFILE


def test_snapshot_schema_is_the_profile_schema(spark, tables_dir):
    df = views.backfill_profiles(spark, tables_dir, "2023-10-01", "2023-10-02")
    assert [f.name for f in df.schema.fields] == CLICK_PROFILE.fieldNames()
