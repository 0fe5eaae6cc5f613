"""Skew-safe ordered computations over series of any length.

A Spark window processes a whole series in one task, which fails for a series that holds a large
share of the table. The operators here first count rows per series. Series that fit in a task use a
plain window. Longer ones are split into consecutive slices, and only small per-slice aggregates
are shared across slice boundaries:

* If the series defines a period, such as a day, each period is a slice. This needs one shuffle.
* Otherwise, or if a period has too many rows for one task, slices are range partitions of the
  full sort key. This needs a second shuffle, but also splits rows that share a timestamp.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricecast import settings
from pricecast.operators.frames import join_null_safe, quoted, get_shuffle_partitions
from pricecast.sources.scratch import materialize

ROW_NO = "row_no"
BLOCK = "_block"
OWN = "_own"
_SLICE = "_slice"

# Conservative size estimate for one row of a small lookup table.
FACT_BYTES = 128

# Maximum number of long-series keys to filter on. Above this, all series are treated as long.
MAX_LISTED = 10_000

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Series:
    """A series spec: partition keys `by` (empty for a single series) and sort keys `order`.

    `order` must be unique within a series, so it usually ends with an id. `period` is a bucket
    width on the first sort key (in seconds for a timestamp) that usually spans far fewer rows than
    a block. It is only a hint for slicing long series and never affects results.
    """

    by: tuple[str, ...]
    order: tuple[str, ...] = ()
    period: int | None = None
    long_keys: tuple[int, ...] | None = None

    def sized_by(self, source_df: DataFrame, counts: str | None = None) -> "Series":
        """Precompute the long-series keys from `source_df` so later operators can skip the count.

        `source_df` must have at least as many rows per series as the DataFrames processed later.
        If it is pre-aggregated, `counts` names the column that holds the original row counts.
        """
        if not self.by:
            return self
        grouped = source_df.groupBy(F.xxhash64(*self.by).alias("key"))
        counts_df = (
            grouped.agg(F.sum(counts).alias("count")) if counts else grouped.count()
        )
        long_series_df = counts_df.filter(
            f"count > {settings.block_rows(source_df.sparkSession)}"
        )
        return replace(
            self, long_keys=tuple(r.key for r in long_series_df.take(MAX_LISTED + 1))
        )

    def window(self, *extra_keys: str) -> WindowSpec:
        """Return an ordered window partitioned by the series keys and any `extra_keys`."""
        return Window.partitionBy(*self.by, *extra_keys).orderBy(*self.order)

    def window_sql(self, *extra_keys: str) -> str:
        """Return `window` as SQL text, to which a frame clause can be appended."""
        return f"PARTITION BY {quoted([*self.by, *extra_keys])} ORDER BY {quoted(self.order)}"


@dataclass(frozen=True)
class LengthSplit:
    """A DataFrame split into short series, which fit one task, and long ones. Either may be None."""

    short: DataFrame | None
    long: DataFrame | None
    few_long: bool = True

    def union(self, short: Transform, long: Transform) -> DataFrame:
        """Apply the matching transform to each part and union the results."""
        if self.long is None:
            return short(self.short)
        if self.short is None:
            return long(self.long)
        return short(self.short).unionByName(long(self.long))


def split_by_length(rows: DataFrame, series: Series) -> LengthSplit:
    """Separate out the series longer than a block. Input without series keys is treated as long."""
    if not series.by:
        return LengthSplit(None, rows)
    long_keys = (
        series.sized_by(rows) if series.long_keys is None else series
    ).long_keys
    if not long_keys:
        return LengthSplit(rows, None)
    if len(long_keys) > MAX_LISTED:
        return LengthSplit(None, rows, few_long=False)
    is_long = F.xxhash64(*series.by).isin(*long_keys)
    return LengthSplit(rows.filter(~is_long), rows.filter(is_long))


def split_into_overlapping_blocks(
    rows: DataFrame, series: Series, before: int, after: int = 0
) -> DataFrame:
    """Split series into blocks padded with copies of `before` preceding and `after` following rows.

    A window or grouped function over (series, BLOCK) that stays within this overlap is exact for
    the rows flagged OWN. Every row also gets a `row_no`, which costs nothing if it is unused.
    """
    split = split_by_length(rows, series)
    block_size = settings.block_rows(rows.sparkSession)

    def assign_single_block(short: DataFrame) -> DataFrame:
        return short.selectExpr(
            "*", "0L AS _earlier", f"0L AS {BLOCK}", f"true AS {OWN}"
        )

    def explode_into_blocks(long: DataFrame) -> DataFrame:
        start = "greatest(_reached, 0)"
        end = f"(_earlier + _rows - 1 + {before})"
        block_expr = f"explode(sequence({start} div {block_size}, {end} div {block_size})) AS {BLOCK}"
        return (
            _with_chunk_metadata(long, series, split.few_long, after)
            .selectExpr(
                *(quoted([name]) for name in long.columns), "_earlier", block_expr
            )
            .selectExpr("*", f"{BLOCK} = _earlier div {block_size} AS {OWN}")
        )

    over_clause = f"OVER ({series.window_sql(BLOCK)} ROWS UNBOUNDED PRECEDING)"
    row_no = F.expr(f"min(_earlier) {over_clause} + row_number() {over_clause}")
    return (
        split.union(assign_single_block, explode_into_blocks)
        .withColumn(ROW_NO, row_no)
        .drop("_earlier")
    )


def with_previous_values(
    rows: DataFrame, series: Series, sources: Mapping[str, str]
) -> DataFrame:
    """Add columns lagged by one row. `sources` maps each new column name to its source column."""
    lag_columns = {
        name: F.lag(source).over(series.window(BLOCK))
        for name, source in sources.items()
    }
    blocks_df = split_into_overlapping_blocks(rows, series, before=1)
    return blocks_df.withColumns(lag_columns).filter(OWN).drop(ROW_NO, BLOCK, OWN)


def with_preceding_max(
    rows: DataFrame, series: Series, name: str, value: Column
) -> DataFrame:
    """Add column `name` with the maximum `value` over all preceding rows of the series."""
    split = split_by_length(rows, series)

    def preceding_max(*extra_keys: str) -> Column:
        return F.max(value).over(
            series.window(*extra_keys).rowsBetween(Window.unboundedPreceding, -1)
        )

    def with_max_across_slices(long: DataFrame) -> DataFrame:
        slice_max = F.max(value).alias("_peak")
        slices = _slice_by_period(long, series, slice_max) or _slice_by_range(
            long, series, split.few_long, slice_max
        )
        prefix_max_df = slices.summary.withColumn(
            "_peak", F.max("_peak").over(_preceding_slices_window(series))
        )
        combined_max = F.greatest("_peak", preceding_max(_SLICE))
        return slices.join(prefix_max_df).select(
            *long.columns, combined_max.alias(name)
        )

    return split.union(
        lambda short: short.withColumn(name, preceding_max()), with_max_across_slices
    )


def get_latest_rows(rows: DataFrame, series: Series, count: int) -> DataFrame:
    """Return the latest `count` rows of each series, ranked by `recency` (1 is the latest)."""

    def recency_rank(*extra_keys: Column) -> Column:
        newest_first = [F.desc(name) for name in series.order]
        return F.row_number().over(
            Window.partitionBy(*series.by, *extra_keys).orderBy(*newest_first)
        )

    def prefilter_candidates(long: DataFrame) -> DataFrame:
        if series.period is None:
            max_length = long.count()
        else:
            long, max_length = _prune_to_latest_periods(long, series, count)
        if max_length <= settings.block_rows(long.sparkSession):
            return long
        # Two-stage top-N: the latest rows overall are also among the latest in their salt bucket.
        # This number of buckets balances the group sizes of the two stages.
        salt = F.pmod(
            F.xxhash64(*series.order), F.lit(max(math.isqrt(max_length // count), 2))
        )
        return (
            long.withColumn("_rank", recency_rank(salt))
            .filter(F.col("_rank") <= count)
            .drop("_rank")
        )

    rows = split_by_length(rows, series).union(
        lambda short: short, prefilter_candidates
    )
    return rows.withColumn("recency", recency_rank()).filter(F.col("recency") <= count)


class SeriesLookup:
    """A lookup table with at most one row per series, each about `row_bytes` in size.

    The table is materialized and counted once. It is broadcast if it fits the broadcast limit.
    Otherwise it uses a shuffle join, with skewed keys salted. Without series keys it must have
    exactly one row.
    """

    def __init__(
        self, lookup_df: DataFrame, by: Sequence[str], row_bytes: int = FACT_BYTES
    ):
        self.facts = materialize(lookup_df)
        self.by = tuple(by)
        broadcast_limit = settings.broadcast_bytes(lookup_df.sparkSession)
        self.is_small = not by or self.facts.count() * row_bytes <= broadcast_limit

    def attach(self, rows: DataFrame) -> DataFrame:
        """Inner-join the lookup columns onto `rows`, dropping series that have no lookup row."""
        if not self.by:
            return rows.withColumns(
                {n: self.facts.select(n).scalar() for n in self.facts.columns}
            )
        if self.is_small:
            return join_null_safe(rows, F.broadcast(self.facts), self.by)
        return self._attach_salted(rows)

    def _attach_salted(self, rows: DataFrame) -> DataFrame:
        """Run a salted join, with one salt per shuffle partition that a series would fill.

        This salts fewer series than there are partitions, and replicates their lookup rows no more
        than needed. Counting the rows per series takes an extra scan of `rows`.
        """
        counts_df = materialize(rows.groupBy(*self.by).count())
        partition_share = (
            F.col("count")
            * get_shuffle_partitions(rows)
            / counts_df.select(F.sum("count")).scalar()
        )
        hot_keys_df = counts_df.select(
            *self.by, F.ceil(partition_share).alias("_salts")
        ).filter("_salts > 1")
        num_salts = F.coalesce("_salts", F.lit(1))

        def with_salt(df: DataFrame, salt: Column) -> DataFrame:
            joined_df = join_null_safe(df, F.broadcast(hot_keys_df), self.by, "left")
            return joined_df.select(*df.columns, salt.alias("_salt"))

        salted_df = with_salt(rows, F.pmod(F.xxhash64(*rows.columns), num_salts))
        replicated_df = with_salt(
            self.facts, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return join_null_safe(salted_df, replicated_df, [*self.by, "_salt"]).drop(
            "_salt"
        )


@dataclass(frozen=True)
class _Slices:
    """Long series split into consecutive slices, with a summary of per-slice counts in `_rows`."""

    rows: DataFrame
    summary: DataFrame
    keys: tuple[str, ...]
    few: bool

    def join(self, stats_df: DataFrame) -> DataFrame:
        """Join `stats_df`, a per-slice table derived from the summary, onto the rows."""
        return join_null_safe(
            self.rows, F.broadcast(stats_df) if self.few else stats_df, self.keys
        )


def _slice_by_period(
    rows: DataFrame, series: Series, *agg_exprs: Column
) -> _Slices | None:
    """Slice by period, without sorting. Return None if the period is unset or overflows a task."""
    if series.period is None:
        return None
    slice_keys = (*series.by, _SLICE)
    sliced_df = rows.withColumn(_SLICE, _period_index(series))
    summary_df = materialize(
        sliced_df.groupBy(*slice_keys).agg(F.count("*").alias("_rows"), *agg_exprs)
    )
    num_slices, max_slice_rows = summary_df.selectExpr(
        "count(*)", "nvl(max(_rows), 0)"
    ).first()
    if max_slice_rows > settings.block_rows(rows.sparkSession):
        return None
    can_broadcast = num_slices * FACT_BYTES <= settings.broadcast_bytes(
        rows.sparkSession
    )
    return _Slices(sliced_df, summary_df, slice_keys, can_broadcast)


def _slice_by_range(
    rows: DataFrame, series: Series, can_broadcast: bool, *agg_exprs: Column
) -> _Slices:
    """Slice into sorted range partitions, materialized because Spark samples their boundaries.

    The summary has at most one row per partition plus one per series.
    """
    sort_key = (*series.by, *series.order)
    slice_keys = (*series.by, _SLICE)
    sorted_df = rows.repartitionByRange(*sort_key).sortWithinPartitions(*sort_key)
    position_columns = {
        _SLICE: F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sliced_df = materialize(sorted_df.withColumns(position_columns))
    summary_df = sliced_df.groupBy(*slice_keys).agg(
        F.count("*").alias("_rows"), *agg_exprs
    )
    return _Slices(sliced_df, summary_df, slice_keys, can_broadcast)


def _period_index(series: Series) -> Column:
    """Return a non-decreasing period index. Nulls sort first, so they get the minimum value."""
    return F.expr(
        f"nvl(bigint({quoted(series.order[:1])}) div {series.period}, {-(2**63)}L)"
    )


def _preceding_slices_window(series: Series) -> WindowSpec:
    window = Window.partitionBy(*series.by).orderBy(_SLICE)
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _preceding_row_count(series: Series) -> Column:
    return F.coalesce(F.sum("_rows").over(_preceding_slices_window(series)), F.lit(0))


def _with_chunk_metadata(
    rows: DataFrame, series: Series, can_broadcast: bool, lookback: int
) -> DataFrame:
    """Add the size and offsets of each row's chunk: its period, or else the row itself.

    A chunk is assigned to blocks as a unit. `_rows` is its row count, `_earlier` is its row offset
    in the series, and `_reached` is the offset of the chunk `lookback` chunks before it.
    """
    period_slices = _slice_by_period(rows, series)
    if period_slices is not None:
        lag_offset = F.lag("_earlier", lookback, 0).over(
            Window.partitionBy(*series.by).orderBy(_SLICE)
        )
        offsets_df = period_slices.summary.withColumn(
            "_earlier", _preceding_row_count(series)
        )
        return period_slices.join(
            offsets_df.withColumn(
                "_reached", lag_offset if lookback else F.col("_earlier")
            )
        )

    range_slices = _slice_by_range(
        rows, series, can_broadcast, F.min("_serial").alias("_first")
    )
    shift = _preceding_row_count(series) - F.col("_first")
    return range_slices.join(
        range_slices.summary.select(*range_slices.keys, shift.alias("_shift"))
    ).selectExpr(
        "*",
        "1 AS _rows",
        "_serial + _shift AS _earlier",
        f"_serial + _shift - {lookback} AS _reached",
    )


def _prune_to_latest_periods(
    rows: DataFrame, series: Series, count: int
) -> tuple[DataFrame, int]:
    """Keep only the periods that contain the latest `count` rows of each series.

    Return the remaining rows and the largest remaining row count of any series. Only per-period
    counts are shuffled to find the cutoffs, so older history is filtered out as it is read.
    """
    newest_first = Window.partitionBy(*series.by).orderBy(F.desc(_SLICE))
    cutoffs = SeriesLookup(
        rows.groupBy(*series.by, _period_index(series).alias(_SLICE))
        .count()
        .withColumn("_kept", F.sum("count").over(newest_first))
        .filter(F.col("_kept") - F.col("count") < count)
        .groupBy(*series.by)
        .agg(F.min(_SLICE).alias("_since"), F.max("_kept").alias("_kept")),
        series.by,
    )
    pruned_df = cutoffs.attach(rows).filter(_period_index(series) >= F.col("_since"))
    return (
        pruned_df.select(*rows.columns),
        cutoffs.facts.agg(F.max("_kept")).first()[0] or 0,
    )
