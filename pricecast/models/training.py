"""Train one boosted-tree model per series, or one for a whole table.

All paths use the same algorithm, binning and row sampling. The size of a series only determines
the execution strategy and does not affect the resulting trees:

* Short series are binned and fitted in parallel, one per task.
* The rows of a long series, or of a whole table, are never collected into a single task. Spark
  bins them within their partitions and aggregates them into cells, from which each series' trees
  are fitted on the executors.
* If a series has too many cells for one task, its cells stay distributed across tasks.

The number of Spark jobs does not depend on the number of series of any kind.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricecast import settings as limits
from pricecast.models.boosting import BoostSettings, TrainingRows, fit_cells, fit_trees
from pricecast.models.cells import (
    unpack_cells,
    to_training_stats,
    pack_cells,
    aggregate_cells,
    compute_training_stats,
)
from pricecast.models.distributed import fit_distributed
from pricecast.operators.frames import spread
from pricecast.operators.groups import ColumnBatch, map_groups, to_matrix
from pricecast.operators.series import Series, SeriesLookup, split_by_length
from pricecast.schemas import FEATURES, LABEL_COLUMN, NODE_SCHEMA
from pricecast.sources.scratch import materialize

TRAINED_NODE = f"{NODE_SCHEMA}, gain double"

# Pass as `series` to train a single model on all rows of a table, regardless of their series.
WHOLE_TABLE = Series(by=())

ModelConfigs = Mapping[str, BoostSettings]


class EmptyTrainingSetError(ValueError):
    """Raised when no input row has a price and all features."""

    def __init__(self):
        super().__init__(
            "Nothing to train on: no row has a time, a price and all three means."
        )


def require_non_empty(rows: DataFrame) -> DataFrame:
    """Return `rows` unchanged, or raise EmptyTrainingSetError if it is empty."""
    if rows.isEmpty():
        raise EmptyTrainingSetError()
    return rows


def train(rows: DataFrame, series: Series, models: ModelConfigs) -> DataFrame:
    """Train one model per series and config in `models` to predict the price from FEATURES.

    `rows` must have no null features or prices. It is read more than once, so it should be
    materialized. Returns a node table with the series keys, `model_name` and TRAINED_NODE columns.
    """
    by = series.by
    training_df = rows.select(
        *by, *FEATURES, LABEL_COLUMN, F.xxhash64(*FEATURES, LABEL_COLUMN).alias("draw")
    )
    return split_by_length(training_df, series).union(
        lambda short_df: _fit_short(short_df, by, models),
        lambda long_df: _fit_large_series(long_df, by, models),
    )


def feature_importance(nodes: DataFrame) -> DataFrame:
    """Return each feature's split count and share of the total gain for one trained model."""
    is_split = F.col("feature_no") >= 0

    def build_importance_struct(feature_no: int, name: str) -> Column:
        uses_feature = F.col("feature_no") == feature_no
        gain_share = F.try_divide(
            F.sum(F.when(uses_feature, F.col("gain"))), F.sum("gain")
        )
        return F.struct(
            F.lit(feature_no).alias("feature_no"),
            F.lit(name).alias("feature_name"),
            F.count_if(uses_feature).alias("split_count"),
            F.coalesce(gain_share, F.lit(0.0)).alias("importance"),
        )

    importances = F.array(
        *(
            build_importance_struct(feature_no, name)
            for feature_no, name in enumerate(FEATURES)
        )
    )
    return (
        nodes.filter(is_split)
        .agg(importances.alias("usages"))
        .select(F.inline("usages"))
    )


def _fit_short(
    training_df: DataFrame, by: Sequence[str], models: ModelConfigs
) -> DataFrame:
    def fit(group: pa.Table) -> Iterator[ColumnBatch]:
        # Sort to fix the summation order, so that reruns give bit-identical results.
        group = group.take(np.argsort(group["draw"].to_numpy()))
        values = to_matrix(group[name] for name in (*FEATURES, LABEL_COLUMN))
        rows = TrainingRows(values[:, :-1], values[:, -1], group["draw"].to_numpy())
        yield fit_trees(rows, models[group["model_name"][0].as_py()])

    return map_groups(
        _replicate_per_model(training_df, by, models),
        [*by, "model_name"],
        fit,
        TRAINED_NODE,
    )


def _fit_large_series(
    training_df: DataFrame, by: Sequence[str], models: ModelConfigs
) -> DataFrame:
    stats = compute_training_stats(training_df, by)
    cells_df = aggregate_cells(
        training_df, stats, max(config.lots for config in models.values())
    )
    nodes = _fit_by_series_size(pack_cells(cells_df), stats.facts.drop(*by), models)
    if by:
        nodes = nodes.join(stats.facts.select(*by, "series_no"), "series_no")
    node_columns = (
        F.col(field.name).cast(field.dataType)
        for field in StructType.fromDDL(TRAINED_NODE)
    )
    return nodes.select(*by, "model_name", *node_columns)


def _fit_by_series_size(
    packed_df: DataFrame, stats_df: DataFrame, models: ModelConfigs
) -> DataFrame:
    """Fit each series in a single task, or across tasks if its cell count exceeds the limit."""
    max_fit_rows = limits.get_max_fit_rows(packed_df.sparkSession)
    if stats_df.filter(F.col("rows") > max_fit_rows).isEmpty():
        return _fit_per_series(packed_df, stats_df, models)
    packed_df = materialize(packed_df)
    is_oversized = F.col("all_cells") > max_fit_rows
    cell_counts_df = packed_df.groupBy("series_no").agg(
        F.sum("n_cells").alias("all_cells")
    )
    oversized_cell_count = (
        cell_counts_df.filter(is_oversized).agg(F.sum("all_cells")).first()[0]
    )
    if not oversized_cell_count:
        return _fit_per_series(packed_df, stats_df, models)
    sized_df = SeriesLookup(cell_counts_df, ["series_no"]).attach(packed_df)
    distributed_nodes = fit_distributed(
        sized_df.filter(is_oversized), oversized_cell_count, stats_df, models
    )
    return _fit_per_series(
        sized_df.filter(~is_oversized), stats_df, models
    ).unionByName(distributed_nodes)


def _fit_per_series(
    packed_df: DataFrame, stats_df: DataFrame, models: ModelConfigs
) -> DataFrame:
    def fit(packed_cells: pa.Table, series_stats: pa.Table) -> Iterator[ColumnBatch]:
        if packed_cells.num_rows:
            (stats_row,) = series_stats.to_pylist()
            yield fit_cells(
                unpack_cells(packed_cells),
                to_training_stats(stats_row),
                models[stats_row["model_name"]],
            )

    packed_df, stats_df = (
        _replicate_per_model(df, ["series_no"], models) for df in (packed_df, stats_df)
    )
    return map_groups(
        packed_df, ["series_no", "model_name"], fit, TRAINED_NODE, stats_df
    )


def _replicate_per_model(
    rows: DataFrame, by: Sequence[str], models: ModelConfigs
) -> DataFrame:
    replicated_df = rows.withColumn("model_name", F.explode(F.lit(list(models))))
    return spread(replicated_df, [*by, "model_name"])
