"""Tests for versioned tables: atomic writes, idempotent replays, upserts and compaction."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pricecast.sources import tables
from pricecast.sources.tables import KeyedTable, Table
from tests.support import assert_rows_equal, create_df

SCHEMA = "key string, value bigint"


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, SCHEMA, list(values))


def test_unwritten_table_is_empty(spark, tmp_path):
    table = Table(spark, str(tmp_path / "new"), SCHEMA)
    assert table.read().dtypes == [("key", "string"), ("value", "bigint")]
    assert table.read().isEmpty()


def test_append_replace_and_time_travel(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA, partition_by=["key"])
    table.append(rows(("007", 1), (None, 2)))
    table.append(rows())
    table.append(rows(("007", 1)))
    assert_rows_equal(table.read(), [("007", 1), ("007", 1), (None, 2)])
    table.replace(rows(("b", 3)))
    assert_rows_equal(table.read(), [("b", 3)])
    assert_rows_equal(table.read(before=1), [("007", 1), (None, 2)])
    assert len(table.folders()) == 1


def test_replayed_version_is_skipped(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA)
    for version, value in ((0, 1), (3, 2), (3, 99), (0, 99)):
        table.append(rows(("a", value)), version)
    assert_rows_equal(table.read(), [("a", 1), ("a", 2)])


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.replace(rows(("a", 1)))
    failing_df = spark.range(8).selectExpr(
        "'b' AS key", "if(id < 7, id, raise_error('lost')) AS value"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert_rows_equal(table.read(), [("a", 1)])
    table.replace(rows(("b", 2)))
    assert_rows_equal(table.read(), [("b", 2)])


def test_read_ignores_files_without_commit_marker(spark, tmp_path, rows, monkeypatch):
    table = Table(spark, str(tmp_path), SCHEMA)
    with monkeypatch.context() as patch:
        patch.setattr(tables, "create_marker", lambda *_: None)
        table.append(rows(("a", 1)), 0)
    table.append(rows(("a", 1)), 0)
    assert_rows_equal(table.read(), [("a", 1)])


def test_upsert_keeps_latest_value_per_key_including_null(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(rows(("a", 1), ("b", 2), ("c", 3)))
    table.upsert(rows(("a", None), ("b", 0), ("d", 4)))
    assert_rows_equal(table.read(), [("a", None), ("b", 0), ("c", 3), ("d", 4)])
    assert_rows_equal(table.lookup(rows(("b", 9), ("x", 9)).select("key")), [("b", 0)])


@pytest.mark.parametrize("summed", [False, True])
def test_compaction_preserves_rows_and_limits_read_amplification(
    spark, tmp_path, rows, monkeypatch, summed
):
    monkeypatch.setattr(tables, "FOLD_WRITES", 2)
    merge_exprs = [F.sum("value").alias("value")] if summed else None
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], merge_exprs)
    versions = [0, 1, 2, 4, 5, 6, 7, 7, 8]
    for version in versions:
        table.upsert(rows(("all", version), (str(version), 1)), version)
    per_version_rows = [(str(version), 1) for version in set(versions)]
    assert_rows_equal(
        table.read(), [("all", sum(set(versions)) if summed else 8), *per_version_rows]
    )
    assert len(table.folders()) == 2
