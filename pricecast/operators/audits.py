"""Data quality checks to run on the candle archive before training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.functions.numbers import mid_price
from pricecast.functions.times import CANDLE_MICROS, MINUTE, minute_start
from pricecast.operators.candles import (
    MINUTE_KEY,
    get_latest_per_minute,
    build_minute_candles,
    filter_by_open_time_range,
)
from pricecast.operators.features import MINUTE_SERIES
from pricecast.operators.means import with_trailing_means
from pricecast.operators.series import ROW_NO, Series, with_previous_values
from pricecast.schemas import OHLC, mean_column_name


def build_quality_report(candles: DataFrame) -> DataFrame:
    """Count rule violations per symbol. A comparison that evaluates to null is not a violation."""
    high = F.col("high_price")
    low = F.col("low_price")
    volume = F.col("volume")
    open_micros = F.unix_micros("open_time")
    close_micros = F.unix_micros("close_time")
    body_columns = ("open_price", "close_price")
    violations = {
        "no_time": open_micros.isNull(),
        "no_price": high.isNull() | low.isNull(),
        "bad_range": (high < low)
        | (F.greatest(*body_columns) > high)
        | (F.least(*body_columns) < low),
        "not_positive": F.least(*OHLC) <= 0,
        # In the export, taker_buy_quote_volume actually holds the taker buy base volume.
        "bad_volume": (volume < 0) | (volume < F.col("taker_buy_quote_volume")),
        "off_grid": F.pmod(open_micros, F.lit(MINUTE * 1_000_000)) != 0,
        "bad_close_time": close_micros - open_micros != CANDLE_MICROS,
    }
    duplicate_count = F.count("open_time") - F.count_distinct(minute_start("open_time"))
    return candles.groupBy("symbol").agg(
        F.count("*").alias("candle_count"),
        *(F.count_if(condition).alias(name) for name, condition in violations.items()),
        duplicate_count.alias("repeated_minutes"),
    )


def find_gaps(candles: DataFrame) -> DataFrame:
    """Return each range of missing minutes between consecutive candles of a symbol."""
    timestamped_df = candles.filter(F.col("open_time").isNotNull())
    minutes_df = timestamped_df.select(
        "symbol", minute_start("open_time").alias("time")
    ).distinct()
    lagged_df = with_previous_values(
        minutes_df, MINUTE_SERIES.sized_by(timestamped_df), {"before": "time"}
    )
    missing_minutes = ((F.col("time") - F.col("before")) / MINUTE).cast("long") - 1
    return lagged_df.filter(missing_minutes > 0).select(
        "symbol",
        (F.col("before") + MINUTE).alias("gap_start"),
        (F.col("time") - MINUTE).alias("gap_end"),
        missing_minutes.alias("missing_minutes"),
    )


def find_previous_price_mismatches(candles: DataFrame) -> DataFrame:
    """Return candles whose stored previous close or open differs from the prior minute's candle."""
    column_renames = {
        "privious_close_price": "stored_close",
        "privious_open_price": "stored_open",
    }
    minutes_df = get_latest_per_minute(
        candles, columns=["open_price", "close_price", *column_renames]
    )
    lagged_df = with_previous_values(
        minutes_df.withColumnsRenamed(column_renames),
        MINUTE_SERIES.sized_by(candles),
        {"before": "time", "actual_close": "close_price", "actual_open": "open_price"},
    )
    closes_differ = F.col("stored_close") != F.col("actual_close")
    opens_differ = F.col("stored_open") != F.col("actual_open")
    is_consecutive = F.col("before") == F.col("time") - MINUTE
    return lagged_df.filter(is_consecutive & (closes_differ | opens_differ)).select(
        "candle_id",
        *MINUTE_KEY,
        "stored_close",
        "actual_close",
        "stored_open",
        "actual_open",
    )


def reconcile_with_trades(candles: DataFrame, trades: DataFrame) -> DataFrame:
    """Report whether each traded minute's prices fall within the archived candle's range."""
    traded_df = build_minute_candles(trades).select(
        *MINUTE_KEY,
        "trade_count",
        F.col("low_price").alias("trade_low"),
        F.col("high_price").alias("trade_high"),
    )
    trade_minute = minute_start("trade_time")
    in_range_df = filter_by_open_time_range(
        candles, trades, trade_minute, trade_minute + (MINUTE - 1)
    )
    archived_df = get_latest_per_minute(
        in_range_df, columns=["low_price", "high_price"]
    )
    low = F.col("low_price")
    high = F.col("high_price")
    status = (
        F.when(F.col("candle_id").isNull(), "no_candle")
        .when(low.isNull() | high.isNull(), "no_range")
        .when((F.col("trade_low") < low) | (F.col("trade_high") > high), "outside")
        .otherwise("inside")
    )
    return traded_df.join(archived_df, list(MINUTE_KEY), "left").withColumn(
        "status", status
    )


def find_price_spikes(
    prices: DataFrame, series: Series, window_size: int = 100, threshold: float = 0.1
) -> DataFrame:
    """Return prices whose relative deviation from the trailing mean exceeds `threshold`.

    The mean covers the preceding `window_size` rows, excluding the current one.
    """
    trailing_mean = F.col(mean_column_name(window_size))
    means_df = with_trailing_means(
        prices, series, [window_size], include_current=False
    ).drop(ROW_NO)
    deviation = F.try_divide(F.col("price") - trailing_mean, F.abs(trailing_mean))
    return means_df.withColumn("deviation", deviation).filter(
        F.abs("deviation") > threshold
    )


def compute_price_distribution(candles: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute the min, max and 1%, 50% and 99% quantiles of the mid price per symbol.

    The quantiles are approximate, with a relative rank error of at most `1 / accuracy`.
    """
    prices = candles.select("symbol", mid_price().alias("price")).dropna(
        subset=["price"]
    )
    quantiles = F.percentile_approx("price", [0.01, 0.5, 0.99], accuracy)
    return prices.groupBy("symbol").agg(
        F.count("*").alias("price_count"),
        F.min("price").alias("min_price"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(("p01", "p50", "p99"))
        ),
        F.max("price").alias("max_price"),
    )
