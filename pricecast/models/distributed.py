"""Distributed boosting for series with too many cells for a single task.

Each partition holds one `Booster` per model with its subset of the cells, their residuals and
their leaf assignments. This state is cached between tree levels. At each level, histograms are
summed by series and model on the cluster, splits are selected there, and only the splits are sent
back to the partitions. All series and models are trained in the same Spark jobs.

The state is an RDD because it is mutated in place by code that has no DataFrame equivalent.
"""

import math
import pickle
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from operator import add

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row

from pricecast import settings
from pricecast.models.boosting import NODE_FIELDS, Booster, BoostSettings, best_splits
from pricecast.models.cells import TRAINING_STATS_BYTES, unpack_cells, to_training_stats
from pricecast.operators.series import SeriesLookup
from pricecast.schemas import columns_to_ddl
from pricecast.sources.scratch import materialize

# Refresh the cached state after this many levels. In between, tasks replay the pending splits,
# which is cheaper than caching again.
LEVELS_PER_STATE = 6

# Checkpoint interval, in cache refreshes. Lost partitions are recomputed from the last checkpoint.
STATES_PER_CHECKPOINT = 8

# Up to this many partial histograms are summed on the driver, which avoids one shuffle per level.
DIRECT_SUMS = 16

FitKey = tuple[int, str]
LevelSplits = Mapping[FitKey, tuple]


def fit_distributed(
    packs: DataFrame,
    count: int,
    outlines: DataFrame,
    models: Mapping[str, BoostSettings],
) -> DataFrame:
    """Fit each model to each series, returning `series_no`, `model_name` and the node columns.

    `count` is the total number of cells in `packs`, and `outlines` holds the training statistics.
    """
    spark = packs.sparkSession
    state = _persist_state(_first_state(packs, count, outlines, models), durable=True)
    n_boosters = state.count()
    pending_splits: tuple[LevelSplits, ...] = ()
    previous_state, n_refreshes = None, 0
    while level_splits := _next_level(state, pending_splits, n_boosters):
        if previous_state is not None:
            previous_state.unpersist()
        pending_splits = (*pending_splits, level_splits)
        previous_state = None
        if len(pending_splits) == LEVELS_PER_STATE:
            n_refreshes += 1
            updated_state = state.mapPartitions(
                partial(_grow_boosters, pending_splits)
            ).mapValues(cloudpickle.dumps)
            previous_state = state
            state = _persist_state(
                updated_state, n_refreshes % STATES_PER_CHECKPOINT == 0
            )
            pending_splits = ()

    trees = state.mapPartitions(partial(_grow_boosters, pending_splits)).mapValues(
        lambda booster: booster.nodes()
    )
    node_rows = trees.reduceByKey(lambda first, _: first).flatMap(_to_node_rows)
    schema = (
        f"series_no bigint, model_name string, {columns_to_ddl(NODE_FIELDS, 'double')}"
    )
    nodes_df = materialize(spark.createDataFrame(node_rows, schema))
    for cached_rdd in filter(None, (state, previous_state)):
        cached_rdd.unpersist()
    return nodes_df


def _first_state(
    packs: DataFrame,
    count: int,
    outlines: DataFrame,
    models: Mapping[str, BoostSettings],
) -> RDD:
    """Range-partition the packs evenly and build the initial RDD of pickled boosters.

    A partition rarely contains more than one series.
    """

    def create_boosters(block: Row) -> Iterator[tuple[FitKey, bytes]]:
        cells = pickle.loads(block.cells)
        stats = to_training_stats(block.asDict())
        for name, model_settings in models.items():
            yield (block.series_no, name), cloudpickle.dumps(
                Booster(cells, stats, model_settings)
            )

    spark = packs.sparkSession
    min_partitions = math.ceil(count / settings.get_max_fit_rows(spark))
    parallelism = spark.sparkContext.defaultParallelism
    max_useful_partitions = math.ceil(count / settings.block_rows(spark))
    partitioned_df = packs.repartitionByRange(
        max(min_partitions, min(parallelism, max_useful_partitions)),
        "series_no",
        "first_key",
    )
    blocks_df = partitioned_df.mapInArrow(
        _merge_packs, "series_no bigint, cells binary"
    )
    stats_lookup = SeriesLookup(outlines, ["series_no"], TRAINING_STATS_BYTES)
    return stats_lookup.attach(blocks_df).rdd.flatMap(create_boosters)


def _merge_packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a partition's packs into one row per series, so its statistics are joined only once."""
    if batches := list(batches):
        table = pa.Table.from_batches(batches)
        for series_no in pc.unique(table["series_no"]):
            cells = unpack_cells(table.filter(pc.equal(table["series_no"], series_no)))
            columns = [pa.repeat(series_no, 1), pa.array([cloudpickle.dumps(cells)])]
            yield pa.record_batch(columns, ["series_no", "cells"])


def _grow_boosters(
    levels: Sequence[LevelSplits], part: Iterable[tuple[FitKey, bytes]]
) -> Iterator[tuple]:
    for fit_key, pickled in part:
        booster = pickle.loads(pickled)
        for level_splits in levels:
            if fit_key in level_splits:
                booster.grow(level_splits[fit_key])
        yield fit_key, booster


def _next_level(state: RDD, newer: Sequence[LevelSplits], boosters: int) -> LevelSplits:
    """Compute the next level's splits for every unfinished model."""
    active_boosters = state.mapPartitions(partial(_grow_boosters, newer)).filter(
        lambda pair: not pair[1].is_done
    )
    histograms = active_boosters.mapValues(lambda booster: booster.histogram())
    if boosters > DIRECT_SUMS:
        return histograms.reduceByKey(add).mapValues(best_splits).collectAsMap()
    return {
        fit_key: best_splits(total)
        for fit_key, total in histograms.reduceByKeyLocally(add).items()
    }


def _persist_state(state: RDD, durable: bool) -> RDD:
    state.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    if durable:
        state.checkpoint()
    return state


def _to_node_rows(model: tuple[FitKey, dict]) -> Iterator[tuple]:
    fit_key, columns = model
    return (
        (*fit_key, *node)
        for node in zip(*(column.tolist() for column in columns.values()))
    )
