"""Model training and evaluation, and end-to-end jobs that train and then forecast."""

from pyspark.sql import DataFrame, SparkSession

from pricecast.jobs import forecasting
from pricecast.jobs.refresh import ModelRefresh
from pricecast.models import evaluation, mllib, training
from pricecast.models.boosting import DEEP, SHALLOW, BoostSettings
from pricecast.models.scoring import load_model, load_models, with_prediction
from pricecast.models.store import ModelStore
from pricecast.models.training import WHOLE_TABLE
from pricecast.operators.features import (
    CANDLE_SERIES,
    TICK_SERIES,
    build_candle_features,
    get_candle_prices,
    build_tick_features,
    get_tick_prices,
    filter_trainable_rows,
)
from pricecast.schemas import NODE_COLUMNS
from pricecast.sources.datasets import read_candle_lines, read_table, stream_table
from pricecast.sources.landing import EXPORT_FORMAT
from pricecast.sources.scratch import materialize, new_scratch_path
from pricecast.sources.topics import ParquetTopicStore
from pricecast.streaming.forecasts import OnlineForecastJob


def forecast_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a shallow model per symbol from raw files and publish its 20-minute forecast."""
    lines = read_candle_lines(spark, data_dir)
    topic_store = ParquetTopicStore(new_scratch_path(spark, "topics"))
    return forecasting.publish_symbol_forecasts(
        lines, topic_store, csv_format=EXPORT_FORMAT
    )


def forecast_extend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a deep model per symbol from raw files and extend each history by four minutes."""
    return forecasting.extend_history(
        read_candle_lines(spark, data_dir), csv_format=EXPORT_FORMAT
    )


def single_series_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a shallow model on the market index and publish its 20-minute forecast."""
    ticks = read_table(spark, data_dir, "index_ticks")
    return forecasting.publish_index_forecast(
        ticks, ParquetTopicStore(new_scratch_path(spark, "topics"))
    )


def hourly_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the archive to hours, train a shallow model per symbol and forecast 24 hours."""
    return forecasting.forecast_rolled_up(read_table(spark, data_dir, "candles"))


def nightly_model_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge raw files into the stored archive and retrain only where prices changed."""
    job = ModelRefresh(spark, new_scratch_path(spark, "refresh"))
    job.rebuild(read_table(spark, data_dir, "candles"))
    return job.refresh(read_candle_lines(spark, data_dir))


def online_retrain_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain models on a stream of candles and return the published forecasts."""
    work_dir = new_scratch_path(spark, "online")
    job = OnlineForecastJob(spark, work_dir, ParquetTopicStore(f"{work_dir}/topics"))
    return job.catch_up(stream_table(spark, data_dir, "candles"))


def train_gbt_shallow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and score the market index with 100 trees of depth 2."""
    return _fit_and_score_index(spark, data_dir, SHALLOW)


def train_gbt_stochastic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and score the market index with 100 trees of depth 6, subsampling rows and features."""
    return _fit_and_score_index(spark, data_dir, DEEP)


def train_gbt_mllib(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a shallow model on the market index with MLlib and export its tree nodes."""
    train_df = training.require_non_empty(_load_index_training_set(spark, data_dir))
    return mllib.pipeline_to_nodes(spark, mllib.fit_pipeline(train_df, SHALLOW)).select(
        *NODE_COLUMNS
    )


def train_pooled_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one deep model across all symbols, save and reload it, then score the archive."""
    train_df = training.require_non_empty(_load_archive_training_set(spark, data_dir))
    store = ModelStore(spark, new_scratch_path(spark, "models"))
    store.save(training.train(train_df, WHOLE_TABLE, {"pooled": DEEP}))
    scored = with_prediction(train_df, load_model(store.nodes(), "pooled"))
    return scored.select("candle_id", "symbol", "time", "price", "prediction")


def train_symbol_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a shallow model per symbol, save them in a single table and return their nodes."""
    store = ModelStore(spark, new_scratch_path(spark, "models"), ["symbol"])
    store.save(
        training.train(
            _load_archive_training_set(spark, data_dir),
            CANDLE_SERIES,
            {"shallow": SHALLOW},
        )
    )
    return store.nodes().select("symbol", *NODE_COLUMNS)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the importance of raw time and each moving average in the shallow index model."""
    nodes = training.train(
        _load_index_training_set(spark, data_dir), WHOLE_TABLE, {"shallow": SHALLOW}
    )
    return training.feature_importance(nodes)


def holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions and RMSE for each symbol, holding out its latest 20% of rows."""
    prices = get_candle_prices(read_table(spark, data_dir, "candles"))
    predictions = evaluation.predict_holdout(prices, CANDLE_SERIES, SHALLOW)
    return predictions.select(
        "candle_id", "symbol", "time", "price", "prediction", "rmse"
    )


def price_range_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the prices in each symbol's latest 20% of rows that are outside the training range."""
    prices = get_candle_prices(read_table(spark, data_dir, "candles"))
    return evaluation.measure_range_drift(prices, CANDLE_SERIES)


def walk_forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four-fold walk-forward validation of the shallow model on the market index."""
    return evaluation.evaluate_walk_forward(
        _load_index_prices(spark, data_dir), TICK_SERIES, SHALLOW
    )


def model_settings_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search depth, tree count and subsampling rate by holdout error on the market index."""
    return evaluation.grid_search_settings(
        _load_index_prices(spark, data_dir), TICK_SERIES
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a new deep model with stored models on the latest index rows and pick one to serve."""
    incumbents = load_models(read_table(spark, data_dir, "tree_nodes"))
    store = ModelStore(spark, new_scratch_path(spark, "models"))
    prices = _load_index_prices(spark, data_dir)
    return evaluation.run_champion_challenger(
        prices, TICK_SERIES, incumbents, store, DEEP
    )


def _load_archive_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        filter_trainable_rows(
            build_candle_features(read_table(spark, data_dir, "candles"))
        )
    )


def _load_index_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    features = build_tick_features(read_table(spark, data_dir, "index_ticks"))
    return materialize(filter_trainable_rows(features).drop("tick_time"))


def _load_index_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_tick_prices(read_table(spark, data_dir, "index_ticks"))


def _fit_and_score_index(
    spark: SparkSession, data_dir: str, settings: BoostSettings
) -> DataFrame:
    train_df = _load_index_training_set(spark, data_dir)
    scored = with_prediction(train_df, forecasting.train_model(train_df, settings))
    return scored.select("tick_id", "time", "price", "prediction")
