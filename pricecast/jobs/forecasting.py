"""Jobs that train models on candle files or ticks, generate forecasts and publish them."""

import logging
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.functions.numbers import mid_price
from pricecast.functions.times import HOUR
from pricecast.models.boosting import DEEP, SHALLOW, BoostSettings
from pricecast.models.scoring import load_model, load_models
from pricecast.models.training import WHOLE_TABLE, require_non_empty, train
from pricecast.models.trees import Ensemble
from pricecast.operators.candles import get_latest_per_minute, roll_up
from pricecast.operators.features import (
    LINE_SERIES,
    TICK_SERIES,
    build_tick_features,
    filter_trainable_rows,
)
from pricecast.operators.forecasts import (
    HISTORY_ROWS,
    Horizon,
    append_forecasts,
    forecast,
    forecast_with_own_models,
)
from pricecast.operators.frames import cached, print_preview
from pricecast.operators.means import with_trailing_means
from pricecast.operators.messages import COMPACT_PAYLOAD_FIELDS, with_json_message
from pricecast.operators.series import ROW_NO, Series
from pricecast.schemas import MOVING_AVG_COLUMNS
from pricecast.sources.landing import CsvFormat, LandingZone
from pricecast.sources.scratch import materialize
from pricecast.sources.topics import PREDICTION_TOPIC, TopicStore
from pricecast.streaming.predictions import PredictionIndexJob

log = logging.getLogger(__name__)


def publish_symbol_forecasts(
    lines: DataFrame,
    topics: TopicStore,
    topic: str = PREDICTION_TOPIC,
    steps: int = 20,
    interval: int = 60,
    settings: BoostSettings = SHALLOW,
    stride: int | None = None,
    csv_format: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Train a model per symbol on CSV lines, forecast, and publish every step as a JSON message."""
    features, series = build_features_from_csv(lines, csv_format)
    forecasts = _forecast_per_symbol(
        features, series, settings, Horizon(steps, interval, stride)
    )
    return publish(forecasts, COMPACT_PAYLOAD_FIELDS, topics, topic)


def extend_history(
    lines: DataFrame,
    steps: int = 4,
    interval: int = 60,
    settings: BoostSettings = DEEP,
    stride: int | None = None,
    csv_format: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Train a model per symbol on CSV lines, and return each feature series with its forecast.

    Prints the first 4 feature rows and the last 10 result rows of the first symbol.
    """
    features, series = build_features_from_csv(lines, csv_format)
    print_preview(features, 4, "symbol", ROW_NO)
    horizon = Horizon(steps, interval, stride)
    forecasts = _forecast_per_symbol(features, series, settings, horizon, numbered=True)
    extended = _append_forecasts(features, forecasts)
    print_preview(extended, 10, "symbol", F.desc(ROW_NO))
    return extended


def extend_with_stored_model(
    lines: DataFrame,
    stored_nodes: DataFrame,
    model_name: str = "deep",
    steps: int = 4,
    interval: int = 60,
    stride: int | None = None,
    csv_format: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Like `extend_history`, but forecast all symbols with one pretrained model from `stored_nodes`."""
    models = {model_name: load_model(stored_nodes, model_name)}
    features, series = build_features_from_csv(lines, csv_format)
    horizon = Horizon(steps, interval, stride)
    return _append_forecasts(
        features, forecast(features, series, models, horizon, numbered=True)
    )


def forecast_rolled_up(
    candles: DataFrame,
    interval: int = HOUR,
    steps: int = 24,
    settings: BoostSettings = SHALLOW,
) -> DataFrame:
    """Resample candles to `interval` seconds, train a model per symbol, and forecast."""
    resampled = roll_up(get_latest_per_minute(candles), {"interval": interval})
    prices = materialize(resampled.select("symbol", "time", mid_price().alias("price")))
    series = Series(("symbol",), ("time",), period=1_000 * interval).sized_by(prices)
    features = materialize(with_trailing_means(prices, series))
    return _forecast_per_symbol(features, series, settings, Horizon(steps, interval))


def publish_index_forecast(
    ticks: DataFrame,
    topics: TopicStore,
    topic: str = PREDICTION_TOPIC,
    steps: int = 20,
    interval: int = 60,
    settings: BoostSettings = SHALLOW,
) -> DataFrame:
    """Train one model on a single series of ticks, forecast, and publish every step."""
    features = materialize(build_tick_features(ticks))
    model = train_model(filter_trainable_rows(features), settings)
    max_row_no = features.select(F.max(ROW_NO)).scalar()
    recent_features = features.filter(F.col(ROW_NO) > max_row_no - HISTORY_ROWS)
    forecasts = forecast(
        recent_features, TICK_SERIES, {"index": model}, Horizon(steps, interval)
    )
    return publish(forecasts.drop("model_name"), ("time", "prediction"), topics, topic)


def forecast_into_index(
    lines: DataFrame,
    stored_nodes: DataFrame,
    topics: TopicStore,
    index_folder: str,
    topic: str = PREDICTION_TOPIC,
    model_name: str = "shallow",
    steps: int = 20,
    interval: int = 60,
    csv_format: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Forecast from CSV lines with a stored model, publish, and consume the topic into the index."""
    spark = lines.sparkSession
    models = {model_name: load_model(stored_nodes, model_name)}
    landing = LandingZone(lines, csv_format)
    prices = materialize(landing.prices)
    landing.report()
    forecasts = forecast(prices, LINE_SERIES, models, Horizon(steps, interval))
    publish(forecasts, COMPACT_PAYLOAD_FIELDS, topics, topic)
    return PredictionIndexJob(spark, index_folder).catch_up(
        topics.subscribe(spark, topic)
    )


def train_model(rows: DataFrame, settings: BoostSettings) -> Ensemble:
    """Train a single model on all `rows` and load it for scoring. Raises if `rows` is empty."""
    (model,) = load_models(
        train(require_non_empty(rows), WHOLE_TABLE, {"model": settings})
    ).values()
    return model


def build_features_from_csv(
    lines: DataFrame, csv_format: CsvFormat
) -> tuple[DataFrame, Series]:
    """Build the feature series from CSV lines, skipping malformed lines and logging their count.

    Each line is parsed once, and only the features are materialized. A long series needs daily row
    counts before it is split into blocks, so the prices are cached temporarily if there is one.
    """
    landing = LandingZone(lines, csv_format)
    series = landing.series()
    with cached(landing.prices) if series.long_keys else nullcontext():
        features = materialize(
            with_trailing_means(landing.prices, series).drop("line_id")
        )
    landing.report()
    return features, replace(series, order=("time", ROW_NO))


def publish(
    rows: DataFrame, fields: Sequence[str], topics: TopicStore, topic: str
) -> DataFrame:
    """Publish `fields` of each row as a JSON message, and return the rows with their messages."""
    messages = materialize(with_json_message(rows, fields))
    topics.publish(messages, topic)
    log.info("Published to topic %r.", topic)
    return messages


def _append_forecasts(features: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Append numbered forecast rows to each history. A series with a null symbol is not extended."""
    extended = append_forecasts(
        features, materialize(forecasts.filter(F.isnotnull("symbol")))
    )
    return extended.select(
        "symbol", ROW_NO, "step", "time", "price", *MOVING_AVG_COLUMNS
    )


def _forecast_per_symbol(
    features: DataFrame,
    series: Series,
    settings: BoostSettings,
    horizon: Horizon,
    numbered: bool = False,
) -> DataFrame:
    nodes = train(
        require_non_empty(filter_trainable_rows(features)), series, {"symbol": settings}
    )
    return forecast_with_own_models(features, series, nodes, horizon, numbered).drop(
        "model_name"
    )
