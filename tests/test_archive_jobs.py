"""Tests that table maintenance jobs tolerate reruns, out-of-order loads and interruptions."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pricecast.jobs import archive
from pricecast.jobs.forecasting import forecast_into_index
from pricecast.plans import forecasts_sql, landing_sql
from pricecast.plans.shared_sql import SYMBOL_WINDOW, PRICES_CTE, trailing_means_sql
from pricecast.sources import tables
from pricecast.sources.candle_csv import MALFORMED_KINDS
from pricecast.sources.datasets import read_table
from pricecast.sources.topics import ParquetTopicStore
from pricecast.streaming.predictions import PredictionIndexJob
from tests.odd_data import LINES_BY_KIND
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    to_sorted_rows,
    run_sql,
)


@pytest.fixture
def odd(spark, odd_dir):
    return lambda table_name: read_table(spark, odd_dir, table_name)


def test_candle_merge_is_atomic_and_idempotent(
    spark, tmp_path, odd, odd_dir, monkeypatch
):
    store = archive.CandleStore(spark, str(tmp_path))
    store.rebuild(odd("candles"))
    before_merge = store.candles.read().toArrow()

    def fail_before_candles_commit(session, marker: str):
        if "/candles/" in marker:
            raise OSError("Stopped.")
        create_marker(session, marker)

    create_marker = tables.create_marker
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(tables, "create_marker", fail_before_candles_commit)
        store.merge(odd("candle_lines"))
    assert_tables_equal(store.candles.read(), before_merge)

    expected = run_sql(landing_sql.CANDLE_STORE_MERGE, odd_dir)
    assert set(expected["action"].to_pylist()) == {
        "inserted",
        "updated",
        "unchanged",
        "kept",
    }
    assert_tables_equal(store.merge(odd("candle_lines")), expected)
    rerun_df = store.merge(odd("candle_lines"))
    assert_tables_equal(rerun_df.drop("action"), expected.drop("action"))
    assert_rows_equal(rerun_df.select("action").distinct(), [("kept",), ("unchanged",)])
    assert store.quarantine.read().count() == sum(
        len(LINES_BY_KIND[kind]) for kind in MALFORMED_KINDS
    )


def test_feature_refresh_preserves_earlier_rows_and_is_idempotent(
    spark, tmp_path, odd, odd_dir
):
    store = archive.FeatureStore(spark, str(tmp_path))
    store.rebuild(odd("candles"))
    baseline_sql = f"""WITH {PRICES_CTE} SELECT symbol, row_number() OVER ({SYMBOL_WINDOW}) AS row_no, time, price,
        {trailing_means_sql(SYMBOL_WINDOW)} FROM prices"""
    changed_df = store.refresh(odd("candle_lines")).drop("added")
    expected = {
        row[:2]: row
        for row in to_sorted_rows(run_sql(baseline_sql, odd_dir))
        + to_sorted_rows(changed_df)
    }
    assert_rows_equal(store.features.read(), list(expected.values()))
    assert store.refresh(odd("candle_lines")).isEmpty()
    assert_rows_equal(store.features.read(), list(expected.values()))


def test_forecast_loads_are_order_independent_and_idempotent(
    spark, tmp_path, odd, odd_dir
):
    store = archive.CurrentForecasts(spark, str(tmp_path))
    for predicate in ("run_id >= 30", "run_id < 40", "run_id < 40", "step = 2"):
        store.load(odd("past_forecasts").filter(predicate))
    assert_tables_equal(
        store.read(), run_sql(forecasts_sql.LATEST_FORECAST_UPSERT, odd_dir)
    )


def test_training_rows_with_equal_timestamps_share_a_file(tmp_path, odd):
    archive.store_training_set(odd("candles"), str(tmp_path), files=3)
    files = list(Path(tmp_path).rglob("*.parquet"))
    times_per_file = [
        {row[0] for row in pq.read_table(file)["features"].to_pylist()}
        for file in files
    ]
    assert len(files) == 3
    assert sum(map(len, times_per_file)) == len(set.union(*times_per_file))


def test_consumer_restart_does_not_duplicate_forecasts(spark, tmp_path, odd):
    topics = ParquetTopicStore(str(tmp_path / "topics"))
    index_dir = str(tmp_path / "index")
    before_restart = forecast_into_index(
        odd("candle_lines"), odd("tree_nodes"), topics, index_dir
    ).toArrow()
    assert before_restart.num_rows == topics.read(spark, "prediction").count() > 0
    after_restart = PredictionIndexJob(spark, index_dir).catch_up(
        topics.subscribe(spark, "prediction")
    )
    assert_tables_equal(after_restart, before_restart)
