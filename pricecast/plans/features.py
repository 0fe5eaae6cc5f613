"""Feature queries: mid prices, trailing means and other model inputs."""

from pyspark.sql import DataFrame, SparkSession

from pricecast.functions.numbers import mid_price
from pricecast.jobs.archive import FeatureStore, store_training_set
from pricecast.operators import features
from pricecast.operators.candles import get_latest_prices, build_minute_candles
from pricecast.operators.features import CANDLE_SERIES, MINUTE_SERIES, TICK_SERIES
from pricecast.operators.forecasts import HISTORY_ROWS
from pricecast.operators.frames import print_preview, get_shuffle_partitions
from pricecast.operators.means import with_time_window_means, with_trailing_means
from pricecast.operators.series import ROW_NO, Series, get_latest_rows
from pricecast.schemas import MOVING_AVG_COLUMNS
from pricecast.sources.datasets import read_candle_lines, read_table
from pricecast.sources.scratch import materialize, new_scratch_path


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candle's mid price and 100, 1,000 and 10,000-row trailing means, per symbol."""
    return features.build_candle_features(read_table(spark, data_dir, "candles")).drop(
        ROW_NO
    )


def leak_free_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing means that exclude the current row, to avoid target leakage."""
    candles_df = read_table(spark, data_dir, "candles")
    return features.build_candle_features(candles_df, include_current=False).drop(
        ROW_NO
    )


def same_time_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing means per symbol and time, which differ from the price only for duplicates."""
    symbol_time_series = Series(by=("symbol", "time"), order=("candle_id",))
    return with_trailing_means(_prices(spark, data_dir), symbol_time_series).drop(
        ROW_NO
    )


def clock_window_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute means over the last 100, 1,000 and 10,000 minutes, which do not span long gaps."""
    return with_time_window_means(_prices(spark, data_dir), CANDLE_SERIES)


def single_series_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three trailing means over the market index, one long, globally ordered series."""
    ticks_df = read_table(spark, data_dir, "index_ticks")
    return features.build_tick_features(ticks_df).drop("tick_time", ROW_NO)


def trades_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each traded minute's mid price and trailing means directly from the trade feed."""
    trades_df = read_table(spark, data_dir, "trades")
    prices_df = build_minute_candles(trades_df).select(
        "symbol", "time", mid_price().alias("price")
    )
    return with_trailing_means(prices_df, MINUTE_SERIES.sized_by(trades_df)).drop(
        ROW_NO
    )


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the training set: a feature array and a price label per usable candle."""
    candles_df = read_table(spark, data_dir, "candles")
    path = new_scratch_path(spark, "training-set")
    return store_training_set(
        candles_df, path, files=get_shuffle_partitions(candles_df)
    )


def latest_candle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's newest candle, which anchors its forecast, and how stale it is."""
    latest_df = get_latest_prices(_prices(spark, data_dir), CANDLE_SERIES)
    return latest_df.select("symbol", "candle_id", "time", "price", "seconds_behind")


def latest_prices_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest 10,000 prices, which is all the history a forecast needs."""
    history_df = get_latest_rows(_prices(spark, data_dir), CANDLE_SERIES, HISTORY_ROWS)
    return history_df.select("symbol", "recency", "candle_id", "time", "price")


def next_feature_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each symbol's next model input: the next minute and the means of its latest prices."""
    return features.build_next_features(_prices(spark, data_dir), CANDLE_SERIES)


def series_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest feature rows of the market index, and print them newest first."""
    prices_df = features.get_tick_prices(read_table(spark, data_dir, "index_ticks"))
    latest_df = features.build_latest_features(prices_df, TICK_SERIES, 10)
    preview_df = materialize(
        latest_df.select("recency", "tick_id", "time", "price", *MOVING_AVG_COLUMNS)
    )
    print_preview(preview_df, 10, "recency")
    return preview_df


def incremental_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored feature rows that change when landed files append or backfill minutes."""
    store = FeatureStore(spark, new_scratch_path(spark, "features"))
    store.rebuild(read_table(spark, data_dir, "candles"))
    return store.refresh(read_candle_lines(spark, data_dir))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's trend reversals, where its 100-row mean crosses its 1,000-row mean."""
    crossovers_df = features.find_crossovers(_prices(spark, data_dir), CANDLE_SERIES)
    return crossovers_df.select(
        "candle_id", "symbol", "time", "direction", *MOVING_AVG_COLUMNS[:2]
    )


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each training feature of the market index."""
    features_df = features.build_tick_features(
        read_table(spark, data_dir, "index_ticks")
    )
    return features.compute_feature_percentiles(
        features.filter_trainable_rows(features_df)
    )


def _prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.get_candle_prices(read_table(spark, data_dir, "candles"))
