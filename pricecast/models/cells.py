"""Pre-aggregation of long series into training cells, using a single Spark aggregation.

Time and trailing means change slowly, so a series occupies only a small part of the bin grid. The
cell count barely grows with the row count, and map-side aggregation combines most rows before the
shuffle. Binning and aggregation run in the JVM; only the bounded sample for the bin edges goes to
Python. Cells are then serialized into binary packs, which are cheap to store, count and shuffle.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast import settings
from pricecast.models import boosting
from pricecast.models.boosting import (
    LOTS,
    MAX_BINS,
    Cells,
    TrainingStats,
    compute_bin_edges,
)
from pricecast.operators.groups import ColumnBatch, map_groups, to_matrix
from pricecast.operators.series import FACT_BYTES, SeriesLookup
from pricecast.schemas import FEATURES, LABEL_COLUMN

_TRAINING_STATS_SCHEMA = (
    "rows bigint, start double, largest double, edges array<double>"
)
TRAINING_STATS_BYTES = FACT_BYTES + 8 * MAX_BINS * len(FEATURES)

# The distinct count is approximate, so oversample by this factor to reach the target sample size.
_OVERSAMPLING_FACTOR = 1.5

_CELL_DTYPE = np.dtype(list(zip(Cells._fields, ("<i8", "<i8", "<f8"))))

# Keep packs small relative to a task, so that balancing pack counts also balances the load.
_PACK_CELLS, _PACKS_PER_TASK = 512, 32


def compute_training_stats(
    points_df: DataFrame, series_keys: Sequence[str]
) -> SeriesLookup:
    """Compute a `series_no`, the row count `rows` and the `TrainingStats` fields for each series.

    `points_df` must contain the series keys, FEATURES, the label and the row hash `draw`.
    """
    totals = F.struct(
        F.count("*").alias("rows"),
        F.avg(LABEL_COLUMN).alias("start"),
        F.max(F.abs(LABEL_COLUMN)).alias("largest"),
        F.approx_count_distinct("draw").alias("distinct_rows"),
    )
    with_totals_df = SeriesLookup(
        points_df.groupBy(*series_keys).agg(totals.alias("totals")), series_keys
    ).attach(points_df)
    approx_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("totals.distinct_rows")
    sample_df = with_totals_df.filter(
        approx_rank <= _OVERSAMPLING_FACTOR * boosting.EDGE_ROWS
    )
    sample_df = sample_df.select(*series_keys, *FEATURES, "draw", "totals.*").distinct()

    def compute_series_stats(table: pa.Table) -> Iterator[ColumnBatch]:
        edges = compute_bin_edges(
            to_matrix(table[name] for name in FEATURES), table["draw"].to_numpy()
        )
        series_totals = {name: table[name][:1] for name in ("rows", "start", "largest")}
        yield {**series_totals, "edges": pa.array([edges.ravel()])}

    stats_df = map_groups(
        sample_df, series_keys, compute_series_stats, _TRAINING_STATS_SCHEMA
    )
    numbered_df = stats_df.withColumn("series_no", F.monotonically_increasing_id())
    return SeriesLookup(numbered_df, series_keys, TRAINING_STATS_BYTES)


def aggregate_cells(
    points_df: DataFrame, stats_lookup: SeriesLookup, n_buckets: int
) -> DataFrame:
    """Return `series_no` and the `Cells` fields for each non-empty cell and sampling bucket."""
    bin_columns = [f"_bin_{name}" for name in FEATURES]
    binned_df = stats_lookup.attach(points_df).withColumns(
        dict.fromkeys(bin_columns, F.lit(0))
    )
    # Unroll the binary search so that it is code-generated together with the aggregation.
    step = MAX_BINS
    while step := step // 2:
        bin_updates = {}
        for feature_no, (name, feature) in enumerate(zip(bin_columns, FEATURES)):
            edge = f"edges[{name} | {feature_no * MAX_BINS + step - 1}]"
            bin_updates[name] = F.expr(f"{name} | if({edge} < {feature}, {step}, 0)")
        binned_df = binned_df.withColumns(bin_updates)

    digits = (
        F.col(name).cast("long") * MAX_BINS**power
        for power, name in enumerate(bin_columns[::-1])
    )
    cell_key = sum(digits) * LOTS + F.pmod("draw", F.lit(n_buckets))
    return binned_df.groupBy("series_no", cell_key.alias("keys")).agg(
        F.count("*").alias("counts"),
        F.sum(F.col(LABEL_COLUMN) - F.col("start")).alias("excess"),
    )


def pack_cells(cells_df: DataFrame) -> DataFrame:
    """Serialize `aggregate_cells` output into rows of `series_no`, `first_key`, `n_cells`, `pack`."""
    pack_size = min(
        settings.get_max_fit_rows(cells_df.sparkSession) // _PACKS_PER_TASK + 1,
        _PACK_CELLS,
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            series_no = batch["series_no"].to_numpy()
            records = np.rec.fromarrays(
                [batch[name].to_numpy() for name in _CELL_DTYPE.names], _CELL_DTYPE
            )
            index_in_series = np.arange(len(batch)) - np.searchsorted(
                series_no, series_no
            )
            starts = np.flatnonzero(index_in_series % pack_size == 0)
            chunks = np.split(np.asarray(records), starts[1:])
            yield pa.record_batch(
                {
                    "series_no": series_no[starts],
                    "first_key": records["keys"][starts],
                    "n_cells": [len(chunk) for chunk in chunks],
                    "pack": [chunk.tobytes() for chunk in chunks],
                }
            )

    schema = "series_no bigint, first_key bigint, n_cells bigint, pack binary"
    return cells_df.sortWithinPartitions("series_no").mapInArrow(pack_batches, schema)


def unpack_cells(packs: pa.Table) -> Cells:
    """Deserialize `pack_cells` rows, sorting by key so the result is independent of input order."""
    records = np.frombuffer(b"".join(packs["pack"].to_pylist()), _CELL_DTYPE)
    order = np.argsort(records["keys"])
    return Cells(*(records[name][order] for name in _CELL_DTYPE.names))


def to_training_stats(row: dict) -> TrainingStats:
    """Convert a row of `compute_training_stats` output to `TrainingStats`."""
    edges = np.reshape(row["edges"], (len(FEATURES), MAX_BINS))
    return TrainingStats(row["start"], row["largest"], edges)
