import pytest

from shopfold.plans import views
from shopfold.sources import keyed
from tests.sqlcheck import diff, spark_rows


def _rows_read(df) -> int:
    """Rows that the scan of ``df`` gave to the filter above it."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()


@pytest.fixture(scope="module")
def path(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("keyed") / "even")
    keyed.write_keyed(spark.range(0, 400_000, 2, 8).selectExpr("id AS user_id", "id % 7 AS x"), out, "user_id")
    return out


def test_a_lookup_reads_few_rows(spark, path):
    wanted = spark.createDataFrame([(10,), (10,), (12,), (None,)], "user_id bigint")
    found = keyed.read_keys(wanted, path, "user_id")
    assert sorted(tuple(r) for r in found.collect()) == [(10, 3), (12, 5)]
    assert 2 <= _rows_read(found) < 60_000


def test_an_unknown_key_within_the_range_reads_nothing(spark, path):
    found = keyed.read_keys(spark.createDataFrame([(100_001,)], "user_id bigint"), path, "user_id")
    assert found.count() == 0
    assert _rows_read(found) == 0


def test_many_keys_and_none(spark, path):
    many = spark.range(3 * keyed.STATED_KEYS).withColumnRenamed("id", "user_id")
    assert keyed.read_keys(many, path, "user_id").count() == 3 * keyed.STATED_KEYS // 2
    assert keyed.read_keys(many.limit(0), path, "user_id").isEmpty()


def test_stored_profiles_serve_what_the_logs_give(spark, tables_dir):
    served, computed = views.serve_profiles(spark, tables_dir), views.lookup_profiles(spark, tables_dir)
    assert served.columns == computed.columns
    assert not diff(spark_rows(served, served.columns), spark_rows(computed, served.columns))
