"""The daily batch: every output is written for the day, a rerun changes nothing, and a
missing previous snapshot stops the job."""

import datetime as dt

import pytest

from shopfold import tables
from tests.sqlcheck import norm


def rows(df):
    return sorted((norm(tuple(r)) for r in df.collect()), key=repr)


def test_a_day_without_rows_replaces_its_metrics(spark, tables_dir, tmp_path):
    from shopfold import tables
    from shopfold.plans.daily_job import read_metrics, write_day_metrics

    clicks, support = tables.clicks(spark, tables_dir), tables.support(spark, tables_dir)
    for day in ("2023-10-05", "2023-10-06"):
        write_day_metrics(clicks, support, str(tmp_path), day)
    before = {str(r.date) for r in read_metrics(spark, str(tmp_path)).select("date").distinct().collect()}
    write_day_metrics(clicks.limit(0), support.limit(0), str(tmp_path), "2023-10-05")
    after = {str(r.date) for r in read_metrics(spark, str(tmp_path)).select("date").distinct().collect()}
    assert (before, after) == ({"2023-10-05", "2023-10-06"}, {"2023-10-06"})
