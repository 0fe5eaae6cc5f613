"""Queries that build candles from trades, and clean and audit the candle archive."""

from pyspark.sql import DataFrame, SparkSession

from pricecast.functions.numbers import price_change
from pricecast.jobs.archive import export_candles, store_deduplicated
from pricecast.jobs.repair import ArchiveRepair
from pricecast.operators import audits, candles
from pricecast.operators.features import CANDLE_SERIES, MINUTE_SERIES, get_candle_prices
from pricecast.schemas import OHLC, OHLCV
from pricecast.sources.datasets import read_table, stream_table
from pricecast.sources.scratch import new_scratch_path
from pricecast.streaming.candles import TradeCandleJob


def ohlcv_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw trade feed into one-minute prices, volumes and trade counts."""
    candles_df = candles.build_minute_candles(read_table(spark, data_dir, "trades"))
    return candles.with_candle_times(candles_df).select(
        "symbol", "open_time", "close_time", *OHLC, *candles.TRADE_TOTAL_COLUMNS
    )


def ohlcv_candles_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gap-free minute candles, forward-filling the last close for minutes without trades."""
    trades_df = read_table(spark, data_dir, "trades")
    filled_df = candles.fill_missing_minutes(
        candles.build_minute_candles(trades_df), MINUTE_SERIES.sized_by(trades_df)
    )
    return filled_df.select("symbol", "time", *OHLCV, "trade_count")


def previous_prices_and_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each traded minute's open, close and change, plus the previous open and close."""
    trades_df = read_table(spark, data_dir, "trades")
    candles_df = candles.build_minute_candles(trades_df).select(
        "symbol", "time", "open_price", "close_price"
    )
    lagged_df = candles.with_previous_prices(
        candles_df, MINUTE_SERIES.sized_by(trades_df)
    )
    return lagged_df.drop("previous_time").withColumn("price_change", price_change())


def candle_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the forecast jobs' input files from raw trades and read them back."""
    return export_candles(
        read_table(spark, data_dir, "trades"), new_scratch_path(spark, "export")
    )


def ohlcv_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update one-minute candles from the trade stream."""
    job = TradeCandleJob(spark, new_scratch_path(spark, "trade-candles"))
    return job.catch_up(stream_table(spark, data_dir, "trades"))


def candle_dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive to one candle per minute to avoid double counting, and store it."""
    archive_df = read_table(spark, data_dir, "candles")
    return store_deduplicated(archive_df, new_scratch_path(spark, "clean-candles"))


def archive_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive with one valid candle per minute, backfilling gaps from the trade feed."""
    job = ArchiveRepair(spark, new_scratch_path(spark, "repair"))
    return job.run(
        read_table(spark, data_dir, "candles"), read_table(spark, data_dir, "trades")
    )


def candle_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up to hourly and daily candles, for forecasts at longer intervals."""
    return candles.roll_up(
        candles.get_latest_per_minute(read_table(spark, data_dir, "candles"))
    )


def candle_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archived candles that fail each data quality check, per symbol."""
    return audits.build_quality_report(read_table(spark, data_dir, "candles"))


def candle_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing minutes, which row-based moving averages silently span."""
    return audits.find_gaps(read_table(spark, data_dir, "candles"))


def previous_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candles whose stored previous prices do not match the preceding minute's candle."""
    return audits.find_previous_price_mismatches(read_table(spark, data_dir, "candles"))


def trade_candle_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each archived high and low (the mid price inputs) bound that minute's trades."""
    archive_df = read_table(spark, data_dir, "candles")
    return audits.reconcile_with_trades(
        archive_df, read_table(spark, data_dir, "trades")
    )


def price_spike_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mid prices more than 10% off the mean of the previous 100, which distort model fit."""
    return audits.find_price_spikes(
        get_candle_prices(read_table(spark, data_dir, "candles")), CANDLE_SERIES
    )


def price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's price distribution, showing spikes and the range a model can predict."""
    return audits.compute_price_distribution(read_table(spark, data_dir, "candles"))
