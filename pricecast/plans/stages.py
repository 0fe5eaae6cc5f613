"""Individual stages of the forecast pipeline, in order, for isolated inspection or benchmarking."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.functions import numbers, times
from pricecast.models.mllib import build_assembler
from pricecast.models.scoring import load_model, with_prediction
from pricecast.operators import candles, features, forecasts, frames, messages
from pricecast.operators.features import CANDLE_SERIES, MINUTE_SERIES, TICK_SERIES
from pricecast.operators.means import with_trailing_means
from pricecast.operators.series import Series, get_latest_rows
from pricecast.schemas import MOVING_AVG_COLUMNS, mean_column_name
from pricecast.sources.datasets import read_candle_lines, read_table, open_topic_log
from pricecast.sources.scratch import materialize, new_scratch_path
from pricecast.sources.topics import PREDICTION_TOPIC
from pricecast.streaming.job import start_query
from pricecast.streaming.predictions import PredictionIndexJob

_POSITION_COLUMNS = ("partition_no", "msg_offset")


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the first field of each landed line as a timestamp, or null if invalid."""
    first_field = F.btrim(F.substring_index("line_text", ",", 1), F.lit(" \r"))
    open_time_col = times.parse_time(first_field).alias("open_time")
    return read_candle_lines(spark, data_dir).select("line_id", open_time_col)


def epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each candle's open time to whole seconds since the epoch."""
    time_col = times.epoch_seconds("open_time").alias("time")
    return read_table(spark, data_dir, "candles").select("candle_id", time_col)


def mid_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the midpoint of each candle's high and low, which is the forecast target."""
    price_col = numbers.mid_price().alias("price")
    return read_table(spark, data_dir, "candles").select("candle_id", price_col)


def price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candle's close price minus its open price."""
    change_col = numbers.price_change().alias("price_change")
    return read_table(spark, data_dir, "candles").select("candle_id", change_col)


def previous_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each archived minute's previous close and open, ignoring the stored values."""
    candles_df = read_table(spark, data_dir, "candles")
    deduped_df = candles.get_latest_per_minute(
        candles_df, columns=["open_price", "close_price"]
    )
    lagged_df = candles.with_previous_prices(
        deduped_df, MINUTE_SERIES.sized_by(candles_df)
    )
    return lagged_df.select(
        "symbol", "time", "previous_close_price", "previous_open_price"
    )


def moving_avg_100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market index's 100-row moving average."""
    return _compute_index_mean(spark, data_dir, 100)


def moving_avg_1000(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market index's 1,000-row moving average."""
    return _compute_index_mean(spark, data_dir, 1_000)


def moving_avg_10000(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market index's 10,000-row moving average."""
    return _compute_index_mean(spark, data_dir, 10_000)


def moving_avg_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market index's three moving averages, partitioned by second."""
    per_second_series = Series(by=("time",), order=TICK_SERIES.order)
    moving_avg_df = with_trailing_means(
        _load_index_prices(spark, data_dir), per_second_series
    )
    return moving_avg_df.select("tick_id", "time", "price", *MOVING_AVG_COLUMNS)


def feature_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the symbol, time, price and moving averages from the candle features."""
    return _load_candle_features(spark, data_dir).select(
        "symbol", "time", "price", *MOVING_AVG_COLUMNS
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print and return the five earliest prices in the archive."""
    sort_columns = ("time", "candle_id")
    preview_df = materialize(_prices(spark, data_dir).orderBy(*sort_columns).limit(5))
    frames.print_preview(preview_df, 5, *sort_columns)
    return preview_df


def repartition_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the archive's prices so that rows with the same time share a partition."""
    return frames.spread(_prices(spark, data_dir), ["time"])


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MLlib feature vector, as an array, for each candle with no missing features."""
    assembled_df = build_assembler().transform(
        features.filter_scorable_rows(_load_candle_features(spark, data_dir))
    )
    return assembled_df.select(
        "candle_id", vector_to_array("features").alias("features")
    )


def training_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select only the training inputs, the feature array and label, for each tick with a price."""
    training_df = features.filter_trainable_rows(
        features.build_tick_features(read_table(spark, data_dir, "index_ticks"))
    )
    return features.with_feature_array(training_df).select("features", "price")


def score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each tick with the stored shallow model; a missing moving average yields null."""
    return _score_index_ticks(spark, data_dir).select("tick_id", "price", "prediction")


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the root mean squared error of the stored shallow model's tick predictions."""
    error_col = F.col("prediction") - F.col("price")
    return _score_index_ticks(spark, data_dir).agg(
        F.count(error_col).alias("row_count"),
        numbers.root_mean_square(error_col).alias("rmse"),
    )


def latest_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market index's latest tick, whose time is the forecast origin."""
    latest_df = get_latest_rows(_load_index_prices(spark, data_dir), TICK_SERIES, 1)
    return latest_df.select("tick_id", "time", "price")


def latest_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market index's latest ticks, limited to the forecast's lookback window."""
    latest_df = get_latest_rows(
        _load_index_prices(spark, data_dir), TICK_SERIES, forecasts.HISTORY_ROWS
    )
    return latest_df.select("recency", "tick_id", "time", "price")


def tail_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market index's latest time and the means of its last 100, 1,000 and 10,000 prices."""
    return features.compute_tail_means(_load_index_prices(spark, data_dir), TICK_SERIES)


def horizon_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the target times in each symbol's 20-minute forecast horizon."""
    return forecasts.generate_future_times(
        _prices(spark, data_dir), CANDLE_SERIES, forecasts.Horizon()
    )


def attach_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each symbol's next feature row with the stored shallow model's prediction as its price."""
    model = load_model(read_table(spark, data_dir, "tree_nodes"), "shallow")
    next_features_df = features.build_next_features(
        _prices(spark, data_dir), CANDLE_SERIES
    )
    return with_prediction(next_features_df, model, "price").select(
        "symbol", "time", "price", *MOVING_AVG_COLUMNS
    )


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each row of the forecast log as a compact JSON payload."""
    past_forecasts_df = read_table(spark, data_dir, "past_forecasts").withColumnRenamed(
        "target_time", "time"
    )
    encoded_df = messages.with_json_message(
        past_forecasts_df, messages.COMPACT_PAYLOAD_FIELDS
    )
    return encoded_df.select("run_id", "step", "msg_value")


def message_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each logged record's key and value to the strings that a producer sends."""
    return messages.to_text_messages(read_table(spark, data_dir, "topic_records"))


def topic_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that a new subscriber to the prediction topic receives."""
    return _drain_stream(open_topic_log(data_dir).subscribe(spark, PREDICTION_TOPIC))


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction topic payload decoded as UTF-8, with its partition and offset."""
    value_col = messages.decode_utf8("msg_value").alias("value")
    return _read_prediction_topic(spark, data_dir).select(*_POSITION_COLUMNS, value_col)


def json_topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the prediction topic and decode its payloads into documents."""
    documents_df = messages.decode(
        open_topic_log(data_dir).subscribe(spark, PREDICTION_TOPIC)
    )
    return _drain_stream(
        documents_df.select(*_POSITION_COLUMNS, *messages.DOCUMENT_FIELDS, "malformed")
    )


def json_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that were nested as a JSON string inside another message."""
    wrapped_df = messages.decode(_read_prediction_topic(spark, data_dir)).filter(
        "wrapped"
    )
    return wrapped_df.select(*_POSITION_COLUMNS, *messages.DOCUMENT_FIELDS)


def coerce_floats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each payload's price and moving averages from JSON numbers or strings to doubles."""
    return messages.decode(_read_prediction_topic(spark, data_dir)).select(
        *_POSITION_COLUMNS, "price", *MOVING_AVG_COLUMNS
    )


def index_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the prediction topic into the index and count the records per date partition."""
    index_df = _run_index_job(spark, data_dir).result()
    return index_df.groupBy("date").agg(F.count("*").alias("record_count"))


def stream_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each record's occurrences in the index and the debug sink; both should be one."""
    job = _run_index_job(spark, data_dir)
    index_df = job.index.read().selectExpr(
        *_POSITION_COLUMNS, "1 AS in_index", "0 AS in_debug"
    )
    debug_df = job.debug.read().selectExpr(
        *_POSITION_COLUMNS, "0 AS in_index", "1 AS in_debug"
    )
    count_exprs = (F.sum(name).alias(name) for name in ("in_index", "in_debug"))
    return index_df.unionByName(debug_df).groupBy(*_POSITION_COLUMNS).agg(*count_exprs)


def _prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.get_candle_prices(read_table(spark, data_dir, "candles"))


def _load_candle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_candle_features(read_table(spark, data_dir, "candles"))


def _load_index_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.get_tick_prices(read_table(spark, data_dir, "index_ticks"))


def _compute_index_mean(
    spark: SparkSession, data_dir: str, window_size: int
) -> DataFrame:
    moving_avg_df = with_trailing_means(
        _load_index_prices(spark, data_dir), TICK_SERIES, [window_size]
    )
    return moving_avg_df.select("tick_id", mean_column_name(window_size))


def _score_index_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    model = load_model(read_table(spark, data_dir, "tree_nodes"), "shallow")
    ticks_df = read_table(spark, data_dir, "index_ticks")
    return with_prediction(features.build_tick_features(ticks_df), model)


def _read_prediction_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_topic_log(data_dir).read(spark, PREDICTION_TOPIC)


def _run_index_job(spark: SparkSession, data_dir: str) -> PredictionIndexJob:
    job = PredictionIndexJob(spark, new_scratch_path(spark, "index"))
    job.start(
        open_topic_log(data_dir).subscribe(spark, PREDICTION_TOPIC)
    ).awaitTermination()
    return job


def _drain_stream(stream_df: DataFrame) -> DataFrame:
    """Process all available data in a stream and return it as a batch DataFrame."""
    spark = stream_df.sparkSession
    scratch_dir = new_scratch_path(spark, "drained")
    writer = stream_df.writeStream.format("parquet").option(
        "path", f"{scratch_dir}/rows"
    )
    start_query(spark, writer, scratch_dir).awaitTermination()
    return spark.read.schema(stream_df.schema).parquet(f"{scratch_dir}/rows")
