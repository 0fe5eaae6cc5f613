"""Accuracy queries for logged and published forecasts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.functions.times import epoch_seconds
from pricecast.operators import accuracy, trading
from pricecast.operators.candles import get_actual_prices, filter_by_open_time_range
from pricecast.operators.messages import decode
from pricecast.sources.datasets import read_table, stream_table, open_topic_log
from pricecast.sources.scratch import materialize, new_scratch_path
from pricecast.sources.topics import PREDICTION_TOPIC
from pricecast.streaming.predictions import PredictionErrorJob


def forecast_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of logged forecasts against actual prices, per symbol and model."""
    return accuracy.compute_error_by_symbol(
        *_read_log_and_actuals(spark, data_dir, F.col("target_time"))
    )


def forecast_error_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's error per horizon step with a naive last-price baseline."""
    return accuracy.compute_error_by_step(
        *_read_log_and_actuals(spark, data_dir, since=None)
    )


def forecast_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical and worst-case relative error for each model and step."""
    return accuracy.compute_error_quantiles(
        *_read_log_and_actuals(spark, data_dir, F.col("target_time"))
    )


def forecast_direction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the directional hit rate and the base rate of price rises, per model and step."""
    return accuracy.compute_direction_accuracy(
        *_read_log_and_actuals(spark, data_dir, since=None)
    )


def forecast_trading_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest trading on every run: daily return, cumulative return and drawdown per model."""
    trades_df = trading.simulate_trades(
        *_read_log_and_actuals(spark, data_dir, epoch_seconds("issued_at"))
    )
    return trading.compute_daily_returns(trades_df)


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much successive runs revise the same minute's forecast, per symbol and model."""
    return accuracy.compute_revisions(_read_forecast_log(spark, data_dir))


def forecast_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit runs for early termination, missing or duplicate steps, and doubled time increments."""
    return accuracy.audit_runs(_read_forecast_log(spark, data_dir))


def published_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of the predictions delivered to the topic, per symbol and day."""
    documents_df = decode(open_topic_log(data_dir).read(spark, PREDICTION_TOPIC))
    published_df = materialize(
        documents_df.select("symbol", "time", "prediction").dropna()
    )
    time = F.col("time")
    candles_df = filter_by_open_time_range(
        read_table(spark, data_dir, "candles"), published_df, time, time
    )
    return accuracy.compute_published_error(published_df, get_actual_prices(candles_df))


def forecast_error_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each published prediction's error by joining the prediction and candle streams."""
    records_df = open_topic_log(data_dir).subscribe(spark, PREDICTION_TOPIC)
    job = PredictionErrorJob(spark, new_scratch_path(spark, "prediction-errors"))
    return job.catch_up(records_df, stream_table(spark, data_dir, "candles"))


def _read_forecast_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "past_forecasts")


def _read_log_and_actuals(
    spark: SparkSession, data_dir: str, since: Column | None
) -> tuple[DataFrame, DataFrame]:
    """Read the forecast log and the actual prices needed to evaluate it.

    Pass `since=None` when the last known price is needed, as it may be arbitrarily old.
    """
    log_df = _read_forecast_log(spark, data_dir)
    until = F.greatest("anchor_time", "target_time")
    candles_df = filter_by_open_time_range(
        read_table(spark, data_dir, "candles"), log_df, since, until
    )
    return log_df, get_actual_prices(candles_df)
