"""Scoring and forecasting with stored models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.jobs.archive import CurrentForecasts
from pricecast.jobs.forecasting import forecast_into_index
from pricecast.models.scoring import (
    compute_staged_errors,
    load_model,
    load_models,
    score,
)
from pricecast.operators import forecasts
from pricecast.operators.accuracy import with_prediction_intervals
from pricecast.operators.candles import get_actual_prices
from pricecast.operators.features import (
    CANDLE_SERIES,
    build_candle_features,
    get_candle_prices,
    filter_scorable_rows,
    filter_trainable_rows,
)
from pricecast.operators.forecasts import Horizon
from pricecast.schemas import MOVING_AVG_COLUMNS
from pricecast.sources.datasets import (
    read_candle_lines,
    read_table,
    stream_table,
    table_path,
)
from pricecast.sources.landing import EXPORT_FORMAT
from pricecast.sources.scratch import new_scratch_path
from pricecast.sources.topics import ParquetTopicStore
from pricecast.streaming.forecasts import LiveFeatureJob, LiveForecastJob


def score_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the archive's feature rows with every stored model."""
    models = load_models(read_table(spark, data_dir, "tree_nodes"))
    features_df = filter_scorable_rows(
        build_candle_features(read_table(spark, data_dir, "candles"))
    )
    return score(features_df, models).select(
        "model_name", "candle_id", "symbol", "time", "price", "prediction"
    )


def stored_model_rmse_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's RMSE on the archive per boosting round, to tune the tree count."""
    models = load_models(read_table(spark, data_dir, "tree_nodes"))
    return compute_staged_errors(
        filter_trainable_rows(
            build_candle_features(read_table(spark, data_dir, "candles"))
        ),
        models,
    )


def recursive_forecast(
    spark: SparkSession, data_dir: str, steps: int = 20, interval: int = 60
) -> DataFrame:
    """Forecast each symbol with each stored model, feeding every prediction back as a price."""
    models = load_models(read_table(spark, data_dir, "tree_nodes"))
    prices_df = get_candle_prices(read_table(spark, data_dir, "candles"))
    forecast_df = forecasts.forecast(
        prices_df, CANDLE_SERIES, models, Horizon(steps, interval)
    )
    return forecast_df.select(
        "model_name", "symbol", "step", "time", *MOVING_AVG_COLUMNS, "prediction"
    )


def mean_forecast(
    spark: SparkSession,
    data_dir: str,
    steps: int = 20,
    interval: int = 60,
    stride: int = 120,
) -> DataFrame:
    """Compute a baseline forecast in which each new price is the mean of the latest 100."""
    prices_df = get_candle_prices(read_table(spark, data_dir, "candles"))
    return forecasts.forecast_moving_average(
        prices_df, CANDLE_SERIES, Horizon(steps, interval, stride)
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the 20-step forecast from every hour of history and join the actual prices."""
    model = load_model(read_table(spark, data_dir, "tree_nodes"), "shallow")
    candles_df = read_table(spark, data_dir, "candles")
    backtest_df = forecasts.run_backtest(
        get_candle_prices(candles_df), CANDLE_SERIES, model, Horizon()
    )
    return backtest_df.join(
        get_actual_prices(candles_df), ["symbol", "time"], "left"
    ).select("symbol", "origin_time", "step", "time", "prediction", "actual")


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's forecast with 90% prediction intervals derived from its backtest."""
    model = load_model(read_table(spark, data_dir, "tree_nodes"), "shallow")
    prices_df = get_candle_prices(read_table(spark, data_dir, "candles"))
    forecast_df = forecasts.forecast(
        prices_df, CANDLE_SERIES, {"shallow": model}, Horizon()
    )
    predictions_df = forecast_df.select("symbol", "step", "time", "prediction")
    return with_prediction_intervals(
        predictions_df, forecast_backtest(spark, data_dir), CANDLE_SERIES.by
    )


def append_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the price history with the logged forecasts; `step` distinguishes the two."""
    history_df = get_candle_prices(read_table(spark, data_dir, "candles")).drop(
        "candle_id"
    )
    past_forecasts_df = read_table(spark, data_dir, "past_forecasts").select(
        "symbol", F.col("target_time").alias("time"), "prediction", "step", "run_id"
    )
    return forecasts.append_forecasts(history_df, past_forecasts_df)


def latest_forecast_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert logged forecasts into a table that keeps the latest run per symbol and minute."""
    current_forecasts = CurrentForecasts(
        spark, new_scratch_path(spark, "current-forecasts")
    )
    current_forecasts.backfill(read_table(spark, data_dir, "past_forecasts"))
    return current_forecasts.read()


def forecast_to_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast from landed files with the stored model, then publish and index the results."""
    scratch_dir = new_scratch_path(spark, "forecast-to-index")
    indexed_df = forecast_into_index(
        read_candle_lines(spark, data_dir),
        read_table(spark, data_dir, "tree_nodes"),
        ParquetTopicStore(f"{scratch_dir}/topics"),
        f"{scratch_dir}/index",
        csv_format=EXPORT_FORMAT,
    )
    return indexed_df.select("symbol", "time", "prediction", "date", "malformed")


def feature_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for each streamed candle, excluding late and duplicate candles."""
    job = LiveFeatureJob(spark, new_scratch_path(spark, "live-features"))
    return job.replay(table_path(data_dir, "candles"))


def forecast_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each symbol's four-minute forecast from a stream, using the stored deep model."""
    model = load_model(read_table(spark, data_dir, "tree_nodes"), "deep")
    job = LiveForecastJob(
        spark, new_scratch_path(spark, "live-forecasts"), model, Horizon(steps=4)
    )
    return job.catch_up(stream_table(spark, data_dir, "candles"))
