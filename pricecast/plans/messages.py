"""Publishing to topics, consuming them, and reporting on their messages."""

from pyspark.sql import DataFrame, SparkSession

from pricecast.jobs.forecasting import publish
from pricecast.jobs.index_upkeep import compact
from pricecast.operators import messages, topic_reports
from pricecast.operators.accuracy import deduplicate_predictions
from pricecast.operators.features import build_candle_features
from pricecast.operators.messages import COMPACT_PAYLOAD_FIELDS, FULL_PAYLOAD_FIELDS
from pricecast.sources.datasets import read_table, open_topic_log
from pricecast.sources.outputs import IDENTITY_COLUMNS, OutputSink
from pricecast.sources.scratch import new_scratch_path
from pricecast.sources.topics import PREDICTION_TOPIC, ParquetTopicStore, TopicStore
from pricecast.streaming import predictions


def forecast_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the logged forecasts as compact JSON messages without a key."""
    deduped_df = deduplicate_predictions(read_table(spark, data_dir, "past_forecasts"))
    payload_df = deduped_df.select("run_id", "step", *COMPACT_PAYLOAD_FIELDS)
    published_df = publish(
        payload_df, COMPACT_PAYLOAD_FIELDS, _create_topics(spark), PREDICTION_TOPIC
    )
    return published_df.select(
        "run_id", "step", "msg_key", "msg_value", *COMPACT_PAYLOAD_FIELDS
    )


def feature_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feature rows as JSON messages with the price and the three moving averages."""
    features_df = build_candle_features(read_table(spark, data_dir, "candles"))
    payload_df = features_df.select("candle_id", *FULL_PAYLOAD_FIELDS)
    published_df = publish(
        payload_df, FULL_PAYLOAD_FIELDS, _create_topics(spark), PREDICTION_TOPIC
    )
    return published_df.select(
        "candle_id", "msg_key", "msg_value", *FULL_PAYLOAD_FIELDS
    )


def topic_batch_sink(
    spark: SparkSession,
    data_dir: str,
    topics: TopicStore | None = None,
    topic: str = PREDICTION_TOPIC,
) -> DataFrame:
    """Write all logged messages and two probe messages to a topic, then read them back."""
    topics = topics or _create_topics(spark)
    messages_df = messages.to_text_messages(
        read_table(spark, data_dir, "topic_records")
    )
    topics.publish(
        messages_df.unionByName(messages.create_probe_messages(spark)), topic
    )
    return messages.to_text_messages(topics.read(spark, topic), "topic")


def topic_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the prediction topic from the earliest offset and return each payload as text."""
    scratch_dir = new_scratch_path(spark, "monitor")
    sink_options = {"path": f"{scratch_dir}/values"}
    predictions.monitor(
        _subscribe_to_prediction_topic(spark, data_dir),
        scratch_dir,
        "parquet",
        sink_options,
    ).awaitTermination()
    return spark.read.schema("value string").parquet(sink_options["path"])


def prediction_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the prediction topic into the index and a debug sink, and return the index."""
    job = predictions.PredictionIndexJob(spark, new_scratch_path(spark, "index"))
    return job.catch_up(_subscribe_to_prediction_topic(spark, data_dir)).drop(
        *IDENTITY_COLUMNS
    )


def shared_index_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write to one index from two concurrent consumers, then from a third with no checkpoint."""
    scratch_dir = new_scratch_path(spark, "shared-index")
    index_sink = OutputSink("parquet", {"path": f"{scratch_dir}/price_data"})
    first_job, second_job, successor_job = (
        predictions.PredictionIndexJob(spark, f"{scratch_dir}/{name}", index_sink)
        for name in ("first", "second", "successor")
    )

    def subscribe_to_partitions(*remainders: int) -> DataFrame:
        return predictions.filter_topic_partitions(
            _subscribe_to_prediction_topic(spark, data_dir), remainders, 3
        )

    predictions.run_until_caught_up(
        {first_job: subscribe_to_partitions(0), second_job: subscribe_to_partitions(1)}
    )
    return successor_job.catch_up(subscribe_to_partitions(0, 2)).drop(
        "checksum", "raw", "date"
    )


def index_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the prediction topic's index into a few large files sorted by offset."""
    job = predictions.PredictionIndexJob(spark, new_scratch_path(spark, "index"))
    job.start(_subscribe_to_prediction_topic(spark, data_dir)).awaitTermination()
    return (
        compact(job.index, f"{job.folder}/compacted")
        .read()
        .drop("checksum", "raw", "date")
    )


def search_document_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each event as a complete JSON document and return the index."""
    job = predictions.DocumentIndexJob(spark, new_scratch_path(spark, "documents"))
    return job.catch_up(_subscribe_to_prediction_topic(spark, data_dir)).drop(
        *IDENTITY_COLUMNS
    )


def prediction_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the prediction topic's documents, some of which are redelivered."""
    job = predictions.DocumentDedupJob(spark, new_scratch_path(spark, "documents"))
    return job.catch_up(_subscribe_to_prediction_topic(spark, data_dir))


def latest_prediction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the most recently published prediction per symbol and minute from the topic."""
    job = predictions.LatestPredictionJob(
        spark, new_scratch_path(spark, "latest-predictions")
    )
    return job.catch_up(_subscribe_to_prediction_topic(spark, data_dir))


def topic_throughput_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each topic's records, bytes and malformed payloads in five-minute windows."""
    job = predictions.TopicThroughputJob(spark, new_scratch_path(spark, "throughput"))
    return job.catch_up(open_topic_log(data_dir).subscribe(spark, None))


def payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payload shapes per topic to detect producer/consumer schema mismatches."""
    return topic_reports.payload_shapes(open_topic_log(data_dir).read(spark, None))


def index_field_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types sent to the index, which has no explicit mapping."""
    return topic_reports.field_mapping(_read_prediction_topic(spark, data_dir))


def index_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predictions, prices and moving averages per symbol and hour for a dashboard."""
    return topic_reports.hourly_summary(
        messages.decode(_read_prediction_topic(spark, data_dir))
    )


def index_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct symbols and forecast points per day in the prediction topic."""
    return topic_reports.daily_distinct_counts(
        messages.decode(_read_prediction_topic(spark, data_dir))
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps and out-of-order records per topic partition, as a pre-replay check."""
    return topic_reports.offset_audit(read_table(spark, data_dir, "topic_records"))


def _create_topics(spark: SparkSession) -> TopicStore:
    return ParquetTopicStore(new_scratch_path(spark, "topics"))


def _read_prediction_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_topic_log(data_dir).read(spark, PREDICTION_TOPIC)


def _subscribe_to_prediction_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_topic_log(data_dir).subscribe(spark, PREDICTION_TOPIC)
