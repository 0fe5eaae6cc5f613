"""Pre-aggregated and distributed training of long series produce the same trees as single-task training."""

import pickle
import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricecast import settings
from pricecast.models import boosting, distributed, training
from pricecast.models.boosting import (
    DEEP,
    LOTS,
    SHALLOW,
    Booster,
    BoostSettings,
    Cells,
    TrainingStats,
)
from pricecast.models.cells import (
    unpack_cells,
    pack_cells,
    aggregate_cells,
    compute_training_stats,
)
from pricecast.models.scoring import score_with_own_models
from pricecast.models.training import WHOLE_TABLE, train
from pricecast.operators.features import build_tick_features, filter_trainable_rows
from pricecast.schemas import FEATURES
from pricecast.sources.datasets import read_table
from pricecast.sources.scratch import materialize
from tests.support import assert_tables_equal, data_dir, spark_settings
from tests.test_models import BY_SYMBOL, FEW_TREES, make_samples_df

FEW_DEEP_TREES = BoostSettings(max_depth=5, trees=4, row_share=0.8, feature_share=0.8)

MERGED_FIT_CONF = {settings.BLOCK_ROWS_KEY: 100}
DISTRIBUTED_FIT_CONF = {settings.BLOCK_ROWS_KEY: 600, settings.FIT_ROWS_KEY: 800}


def predictions(df, models: dict, conf: dict) -> pa.Table:
    with spark_settings(df.sparkSession, conf):
        nodes_df = materialize(train(df, BY_SYMBOL, models))
    scored_df = score_with_own_models(df, nodes_df, ["symbol"])
    return scored_df.select("symbol", "row_no", "model_name", "prediction").toArrow()


def count_jobs(spark, action: Callable[[], object]) -> int:
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, "counted")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(group_id))


@pytest.fixture
def levels(monkeypatch) -> list[int]:
    """Record the task count for each tree level built during distributed training."""

    def spy_next_level(state, *args):
        task_counts.append(state.getNumPartitions())
        return original_next_level(state, *args)

    task_counts = []
    original_next_level = distributed._next_level
    monkeypatch.setattr(distributed, "_next_level", spy_next_level)
    return task_counts


def test_size_limits_do_not_change_the_models(spark, monkeypatch, levels):
    df = make_samples_df(
        spark, {"long": 900, "longer": 1_500, "middle": 700, "short": 30}
    )
    df = df.repartition(3)
    models = {"shallow": SHALLOW, "deep": DEEP}
    monkeypatch.setattr(boosting, "EDGE_ROWS", 500)
    single_task_predictions = predictions(df, models, {})
    assert_tables_equal(
        predictions(df, models, MERGED_FIT_CONF), single_task_predictions
    )
    assert not levels
    assert_tables_equal(
        predictions(df, models, DISTRIBUTED_FIT_CONF), single_task_predictions
    )
    assert min(levels) >= 3 and len(levels) <= DEEP.trees * DEEP.max_depth + 1


def test_distributed_training_handles_low_cardinality_null_keys_and_shuffle_joins(
    spark, monkeypatch, levels
):
    df = make_samples_df(spark, {None: 4_000, "few cells": 650}, levels=5)
    df = df.union(df.where("row_no < 50"))
    models = {"m": FEW_DEEP_TREES, "n": FEW_TREES}
    monkeypatch.setattr(distributed, "DIRECT_SUMS", 0)
    no_broadcast_conf = {**DISTRIBUTED_FIT_CONF, settings.BROADCAST_BYTES_KEY: 0}
    assert_tables_equal(
        predictions(df, models, no_broadcast_conf), predictions(df, models, {})
    )
    assert levels


def test_distributed_training_supports_ungrouped_table(spark, levels):
    df = make_samples_df(spark, {"A": 1_000}).repartition(2)
    single_task_nodes = train(df, BY_SYMBOL, {"m": FEW_TREES}).drop("symbol").toArrow()
    assert_tables_equal(train(df, WHOLE_TABLE, {"m": FEW_TREES}), single_task_nodes)
    with spark_settings(spark, DISTRIBUTED_FIT_CONF):
        assert_tables_equal(train(df, WHOLE_TABLE, {"m": FEW_TREES}), single_task_nodes)
    assert levels


def test_distributed_training_recovers_from_cache_eviction(spark, monkeypatch):
    def next_level_with_eviction(state, pending_updates, boosters):
        if len(pending_updates) == 1:
            block_manager_master = (
                spark._jvm.org.apache.spark.SparkEnv.get().blockManager().master()
            )
            block_manager_master.removeRdd(state.id(), True)
        return original_next_level(state, pending_updates, boosters)

    df = make_samples_df(spark, {"A": 1_000})
    models = {"m": FEW_DEEP_TREES}
    original_next_level = distributed._next_level
    monkeypatch.setattr(distributed, "_next_level", next_level_with_eviction)
    monkeypatch.setattr(distributed, "STATES_PER_CHECKPOINT", 2)
    assert_tables_equal(
        predictions(df, models, DISTRIBUTED_FIT_CONF), predictions(df, models, {})
    )


@pytest.mark.parametrize(
    "limits",
    [MERGED_FIT_CONF, {**MERGED_FIT_CONF, settings.FIT_ROWS_KEY: 100}],
    ids=["merged", "spread"],
)
def test_job_count_does_not_grow_with_number_of_long_series(spark, limits):
    def count_training_jobs(num_symbols: int) -> int:
        df = make_samples_df(spark, {str(i): 110 for i in range(num_symbols)})
        return count_jobs(
            spark, lambda: train(df, BY_SYMBOL, {"m": BoostSettings(1, 2)}).collect()
        )

    with spark_settings(spark, {**limits, "spark.sql.adaptive.enabled": "false"}):
        assert count_training_jobs(40) <= count_training_jobs(2)


def test_index_ticks_are_preaggregated_without_python_udfs(spark, monkeypatch):
    df = materialize(
        filter_trainable_rows(
            build_tick_features(read_table(spark, data_dir("sf0.1"), "index_ticks"))
        )
    )
    hashed_df = df.withColumn("draw", F.xxhash64(*FEATURES, "price"))
    cells_df = aggregate_cells(
        hashed_df, compute_training_stats(hashed_df, ()), SHALLOW.lots
    )
    plan = cells_df._jdf.queryExecution().sparkPlan().toString()
    assert "partial_sum" in plan and "Python" not in plan and "Arrow" not in plan
    n_cells, n_rows = cells_df.agg(F.count("*"), F.sum("counts")).first()
    assert df.count() == n_rows > 10 * n_cells
    monkeypatch.setattr(training, "_fit_short", None)
    assert (
        train(df, WHOLE_TABLE, {"m": SHALLOW}).select("tree_no").distinct().count()
        == 100
    )


def test_pack_cells_includes_each_cell_once_and_keeps_series_separate(spark):
    series_no = F.when(F.col("id") == 7, 2**40).otherwise(
        F.least(F.col("id") % 5, F.lit(2))
    )
    fields = {
        "keys": F.col("id"),
        "counts": F.col("id") + 2**33,
        "excess": F.col("id") / -3,
    }
    cells_df = (
        spark.range(0, 3_000, 1, 3)
        .withColumns({"series_no": series_no, **fields})
        .drop("id")
    )
    with spark_settings(
        spark,
        {**DISTRIBUTED_FIT_CONF, "spark.sql.execution.arrow.maxRecordsPerBatch": 333},
    ):
        packed = pack_cells(cells_df).toArrow()
        assert pack_cells(cells_df.where("keys < 0")).isEmpty()
    sizes = packed["n_cells"].to_numpy()
    assert (
        sizes.sum() == 3_000
        and sizes.max() <= DISTRIBUTED_FIT_CONF[settings.FIT_ROWS_KEY] / 16
        and len(sizes) < 200
    )
    for series_id, expected in cells_df.toPandas().groupby("series_no"):
        actual = unpack_cells(
            packed.filter(packed["series_no"].to_numpy() == series_id)
        )
        assert all(
            (expected[name] == values).all()
            for name, values in actual._asdict().items()
        )


def test_skewed_series_is_balanced_across_tasks(spark, monkeypatch):
    def spy_first_state(*args):
        state = original_first_state(*args)
        row_counts_rdd = state.values().map(
            lambda booster: pickle.loads(booster).histogram()[0, 0, 0].sum()
        )
        rows_per_task.extend(row_counts_rdd.glom().map(sum).collect())
        return state

    rows_per_task = []
    original_first_state = distributed._first_state
    monkeypatch.setattr(distributed, "_first_state", spy_first_state)
    df = make_samples_df(
        spark, {"hot": 4_000, "crowded": 900, "long": 700, "short": 30}
    )
    models = {"m": BoostSettings(max_depth=1, trees=1)}
    assert_tables_equal(
        predictions(df, models, DISTRIBUTED_FIT_CONF), predictions(df, models, {})
    )
    assert (
        sum(rows_per_task) == 4_900
        and max(rows_per_task) <= DISTRIBUTED_FIT_CONF[settings.FIT_ROWS_KEY]
    )


@pytest.mark.parametrize("share", [0.8, 0.33])
def test_each_tree_subsamples_rows_independently_at_configured_rate(share):
    keys = np.arange(250 * LOTS)
    cells = Cells(keys, np.ones(len(keys)), 2.0 ** (keys % LOTS))
    stats = TrainingStats(0.0, 1.0, np.append(np.arange(255.0), np.inf)[None])
    sample_masks = []
    for seed in range(400):
        booster = Booster(cells, stats, BoostSettings(1, row_share=share, seed=seed))
        bucket_bitmasks = booster.histogram()[1, 0, 0, :250].astype(int)
        sample_masks.append((bucket_bitmasks[:, None] >> np.arange(LOTS) & 1).ravel())
    assert np.abs(np.mean(sample_masks, axis=1) - share).max() < 0.05
    assert np.abs(np.mean(sample_masks, axis=0) - share).max() < 0.11
    assert len({tuple(mask) for mask in sample_masks}) == len(sample_masks)
