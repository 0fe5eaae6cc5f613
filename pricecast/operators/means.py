"""Trailing means whose per-row cost is independent of the window size.

Spark recomputes a sliding window frame for every row, which takes 11,100 additions per row for the
three standard window sizes. This module computes each frame's sum as the difference of two running
sums instead. Each addition's rounding error is recovered exactly and accumulated separately
(Knuth's two-sum), so an extreme outlier does not affect the means after it leaves the frame.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.functions.times import MINUTE
from pricecast.operators.frames import join_null_safe, quoted
from pricecast.operators.series import (
    BLOCK,
    OWN,
    Series,
    split_into_overlapping_blocks,
    split_by_length,
)
from pricecast.schemas import WINDOW_SIZES, mean_column_name

# Time block length as a multiple of the largest frame, so few rows are duplicated across blocks.
FRAMES_PER_BLOCK = 4


def with_trailing_means(
    rows: DataFrame,
    series: Series,
    widths: Sequence[int] = WINDOW_SIZES,
    include_current: bool = True,
) -> DataFrame:
    """Add `row_no` and the trailing mean of non-null prices for each window size in `widths`.

    Frames are row-based and partial at the start of a series. Null prices count toward the frame
    size. If `include_current` is false, frames end at the previous row, so a price never leaks
    into its own means.
    """
    return (
        compute_block_means(rows, series, widths, include_current)
        .filter(OWN)
        .drop(BLOCK, OWN)
    )


def compute_block_means(
    rows: DataFrame,
    series: Series,
    widths: Sequence[int] = WINDOW_SIZES,
    include_current: bool = True,
) -> DataFrame:
    """Like `with_trailing_means`, but keep the overlapping blocks so later windows avoid a shuffle."""
    if not widths or min(widths) < 1:
        raise ValueError(f"Frame widths must be positive, not {list(widths)}.")
    end_offset = 0 if include_current else 1
    blocks = split_into_overlapping_blocks(
        rows, series, before=max(widths) - 1 + end_offset
    )
    start_offsets = {mean_column_name(width): end_offset + width for width in widths}
    return _with_frame_means(
        blocks, series.window_sql(BLOCK), "ROWS", start_offsets, end_offset
    )


def with_time_window_means(
    rows: DataFrame, series: Series, minutes: Sequence[int] = WINDOW_SIZES
) -> DataFrame:
    """Add the trailing mean of non-null prices for each time window duration in `minutes`.

    Frames are range-based and end at the row's timestamp, including all rows with that timestamp.
    """
    start_offsets = {
        f"avg_of_last_{duration}_minutes": MINUTE * duration for duration in minutes
    }
    max_lookback = max(start_offsets.values())
    window_spec = Series(series.by, ("time",)).window_sql(BLOCK)

    def compute_single_block(short_df: DataFrame) -> DataFrame:
        return _with_frame_means(
            short_df.withColumn(BLOCK, F.lit(0)), window_spec, "RANGE", start_offsets
        )

    def get_block_id(offset: int) -> Column:
        return F.floor((F.col("time") + offset) / (FRAMES_PER_BLOCK * max_lookback))

    def compute_preaggregated(long_df: DataFrame) -> DataFrame:
        # Pre-aggregate to one row per second so a block's row count is bounded by its duration.
        per_second_df = long_df.groupBy(*series.by, "time").agg(
            F.sum("price").alias("price"), F.count("price").alias("_prices")
        )
        blocks = per_second_df.withColumn(
            BLOCK, F.explode(F.sequence(get_block_id(0), get_block_id(max_lookback)))
        )
        means_df = _with_frame_means(
            blocks, window_spec, "RANGE", start_offsets, count="sum(_prices)"
        )
        deduplicated_df = means_df.filter(F.col(BLOCK) == get_block_id(0)).drop(
            "price", "_prices"
        )
        return join_null_safe(long_df, deduplicated_df, [*series.by, "time"])

    return (
        split_by_length(rows, series)
        .union(compute_single_block, compute_preaggregated)
        .drop(BLOCK)
    )


def _with_frame_means(
    rows: DataFrame,
    window_spec: str,
    frame_type: str,
    start_offsets: Mapping[str, int],
    end_offset: int = 0,
    count: str = "count(price)",
) -> DataFrame:
    """Add the mean price of each frame, from its start offset (exclusive) to `end_offset` (inclusive).

    Offsets count back from the current row, in ROWS or in the RANGE of the window's ordering column.
    """

    def build_over_clause(offset: int, frame_type: str = frame_type) -> str:
        return f"OVER ({window_spec} {frame_type} BETWEEN UNBOUNDED PRECEDING AND {offset} PRECEDING)"

    rounded_addend = "(_before + price - _before)"
    rounding_error = (
        f"(_before - (_before + price - {rounded_addend})) + (price - {rounded_addend})"
    )
    aggregates = {"sum": "sum(price)", "lost": f"sum({rounding_error})", "count": count}
    running_total_exprs = (
        f"nvl({agg_expr} {build_over_clause(offset)}, 0) AS _{agg_name}_{offset}"
        for offset in sorted({end_offset, *start_offsets.values()})
        for agg_name, agg_expr in aggregates.items()
    )
    mean_exprs = (
        f"try_divide((_sum_{end_offset} - _sum_{start_offset}) + (_lost_{end_offset} - _lost_{start_offset}), "
        f"_count_{end_offset} - _count_{start_offset}) AS {name}"
        for name, start_offset in start_offsets.items()
    )
    return (
        rows.selectExpr("*", f"sum(price) {build_over_clause(1, 'ROWS')} AS _before")
        .selectExpr("*", *running_total_exprs)
        .selectExpr(*(quoted([name]) for name in rows.columns), *mean_exprs)
    )
