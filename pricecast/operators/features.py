"""Feature engineering: build model input series from candles, ticks or trades."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.functions.numbers import mid_price
from pricecast.functions.times import DAY, MINUTE, epoch_seconds
from pricecast.operators.means import compute_block_means, with_trailing_means
from pricecast.operators.series import (
    BLOCK,
    OWN,
    ROW_NO,
    Series,
    SeriesLookup,
    get_latest_rows,
    with_previous_values,
)
from pricecast.schemas import (
    FEATURES,
    LABEL_COLUMN,
    MOVING_AVG_COLUMNS,
    WINDOW_SIZES,
    mean_column_name,
)
from pricecast.sources.scratch import materialize

# Rows with duplicate timestamps are retained and ordered by arrival.
CANDLE_SERIES = Series(by=("symbol",), order=("time", "candle_id"), period=DAY)
LINE_SERIES = Series(by=("symbol",), order=("time", "line_id"), period=DAY)
TICK_SERIES = Series(by=(), order=("tick_time", "tick_id"), period=MINUTE)
MINUTE_SERIES = Series(by=("symbol",), order=("time",), period=DAY)


def get_candle_prices(candles: DataFrame, id_column: str = "candle_id") -> DataFrame:
    """Return the ID, symbol, epoch time and mid price of each candle with a non-null open time."""
    return candles.filter(F.col("open_time").isNotNull()).select(
        id_column,
        "symbol",
        epoch_seconds("open_time").alias("time"),
        mid_price().alias("price"),
    )


def get_tick_prices(ticks: DataFrame) -> DataFrame:
    """Return ticks with a non-null timestamp, adding `time` in epoch seconds."""
    return ticks.filter(F.col("tick_time").isNotNull()).select(
        "tick_id", "tick_time", epoch_seconds("tick_time").alias("time"), "price"
    )


def build_candle_features(
    candles: DataFrame, include_current: bool = True
) -> DataFrame:
    """Compute each candle's mid price and trailing means, partitioned by symbol."""
    prices = get_candle_prices(candles)
    return with_trailing_means(prices, CANDLE_SERIES, include_current=include_current)


def build_tick_features(ticks: DataFrame, include_current: bool = True) -> DataFrame:
    """Return each tick's price and trailing means, treating all ticks as one ordered series."""
    return with_trailing_means(
        get_tick_prices(ticks), TICK_SERIES, include_current=include_current
    )


def filter_scorable_rows(features: DataFrame) -> DataFrame:
    """Drop rows with any missing feature."""
    return features.dropna(subset=list(FEATURES))


def filter_trainable_rows(features: DataFrame) -> DataFrame:
    """Drop rows with any missing feature or a missing label."""
    return features.dropna(subset=[*FEATURES, LABEL_COLUMN])


def with_feature_array(features: DataFrame) -> DataFrame:
    """Add a `features` array column containing the model inputs in FEATURES order."""
    return features.withColumn(
        "features", F.array(*(F.col(n).cast("double") for n in FEATURES))
    )


def compute_tail_means(
    prices: DataFrame, series: Series, widths: Sequence[int] = WINDOW_SIZES
) -> DataFrame:
    """Compute the latest timestamp and latest trailing means of each series in a single pass."""
    mean_exprs = (
        F.avg(F.when(F.col("recency") <= width, F.col("price"))).alias(
            mean_column_name(width)
        )
        for width in widths
    )
    latest_df = get_latest_rows(prices, series, max(widths))
    return (
        latest_df.groupBy(*series.by)
        .agg(F.max("time").alias("time"), *mean_exprs)
        .dropna(subset=["time"])
    )


def build_next_features(
    prices: DataFrame, series: Series, interval: int = MINUTE
) -> DataFrame:
    """Build the next model input per series: `compute_tail_means` with `time` advanced by `interval`."""
    return compute_tail_means(prices, series).withColumn(
        "time", F.col("time") + interval
    )


def build_latest_features(
    prices: DataFrame, series: Series, count: int, widths: Sequence[int] = WINDOW_SIZES
) -> DataFrame:
    """Compute the last `count` feature rows of each series, using only the required lookback."""
    latest_df = get_latest_rows(prices, series, count + max(widths) - 1)
    return (
        with_trailing_means(latest_df, series, widths)
        .filter(F.col("recency") <= count)
        .drop(ROW_NO)
    )


def find_crossovers(
    prices: DataFrame,
    series: Series,
    fast: int = 100,
    slow: int = 1_000,
    band: float = 0.0001,
) -> DataFrame:
    """Return the rows where the fast moving average crosses the slow one.

    Rows where the averages differ by at most `band` times the slow average are ignored, so noise
    does not trigger false crossovers.
    """
    mean_diff = F.col(mean_column_name(fast)) - F.col(mean_column_name(slow))
    threshold = band * F.abs(mean_column_name(slow))
    direction = F.when(mean_diff > threshold, "up").when(-mean_diff > threshold, "down")
    directions_df = (
        compute_block_means(prices, series, (fast, slow))
        .withColumn("direction", direction)
        .filter(F.col(OWN) & F.col("direction").isNotNull())
    )
    # Keep only each block's first row and direction changes, leaving few rows to compare across blocks.
    is_unchanged = (
        F.lag("direction").over(series.window(BLOCK)).eqNullSafe(F.col("direction"))
    )
    candidates_df = directions_df.withColumn("_repeat", is_unchanged).filter(
        ~F.col("_repeat")
    )
    candidates_df = materialize(candidates_df.drop("_repeat", ROW_NO, BLOCK, OWN))
    return (
        with_previous_values(candidates_df, series, {"_from": "direction"})
        .filter(F.col("direction") != F.col("_from"))
        .drop("_from")
    )


def compute_incremental_features(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Compute the feature rows to upsert when `incoming_df` is added to the feature table `existing_df`.

    `incoming_df` has one (symbol, time, price) row per symbol and time; existing keys are ignored.
    The result contains each symbol's rows from its earliest new timestamp onward, renumbered and
    with an `added` flag. Earlier rows are reprocessed only if they fall within the lookback window.
    """
    existing_keys = existing_df.select("symbol", "time").distinct()
    new_df = materialize(
        incoming_df.join(existing_keys, ["symbol", "time"], "left_anti")
    )
    earliest_new_times = SeriesLookup(
        new_df.groupBy("symbol").agg(F.min("time").alias("_since")), ["symbol"]
    )
    unchanged_counts = (
        earliest_new_times.attach(existing_df)
        .filter(F.col("time") < F.col("_since"))
        .groupBy("symbol")
        .agg(F.max(ROW_NO).alias("_untouched"))
    )
    lookback_bounds = earliest_new_times.facts.join(
        unchanged_counts, "symbol", "left"
    ).select(
        "symbol",
        "_since",
        F.greatest(F.col("_untouched") - (max(WINDOW_SIZES) - 1), F.lit(0)).alias(
            "_skipped"
        ),
    )
    existing_prices = existing_df.select(
        "symbol", "time", "price", F.col(ROW_NO).alias("_old_no")
    )
    combined_df = existing_prices.unionByName(
        new_df.select("symbol", "time", "price"), allowMissingColumns=True
    )
    is_new = F.col("_old_no").isNull()
    is_required = is_new | (F.col("_old_no") > F.col("_skipped"))
    required_df = (
        SeriesLookup(lookback_bounds, ["symbol"])
        .attach(combined_df)
        .filter(is_required)
    )
    series = Series(("symbol",), ("time", "_old_no"), DAY).sized_by(combined_df)
    return (
        with_trailing_means(required_df, series)
        .filter(F.col("time") >= F.col("_since"))
        .withColumns({ROW_NO: F.col(ROW_NO) + F.col("_skipped"), "added": is_new})
        .select("symbol", ROW_NO, "time", "added", "price", *MOVING_AVG_COLUMNS)
    )


def compute_feature_percentiles(
    features: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate percentiles 1 to 99 of each feature, with a relative rank error of `1 / accuracy`."""
    probabilities = [percent / 100 for percent in range(1, 100)]
    percentile_exprs = (
        F.percentile_approx(F.col(n).cast("double"), probabilities, accuracy)
        for n in FEATURES
    )
    summary = features.agg(
        F.count("*").alias("row_count"), F.array(*percentile_exprs).alias("sketches")
    )
    return (
        summary.select(
            "row_count", F.posexplode("sketches").alias("feature_no", "estimates")
        )
        .select(
            "feature_no",
            "row_count",
            F.posexplode("estimates").alias("index", "estimate"),
        )
        .select(
            "feature_no", (F.col("index") + 1).alias("percent"), "row_count", "estimate"
        )
    )
