"""Message topics backed by Kafka or by a Parquet directory that emulates it.

Both backends accept (msg_key, msg_value) messages and return records in `TOPIC_RECORDS_SCHEMA`.
Both provide at-least-once delivery.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.schemas import TOPIC_RECORDS_SCHEMA
from pricecast.sources.files import exists, repartition_small_input, read_parquet_stream

PREDICTION_TOPIC = "prediction"

# Default limit on Kafka records per micro-batch; override with the `maxOffsetsPerTrigger` option.
KAFKA_BATCH_RECORDS = 50_000_000

# Maps the Kafka connector's column names to those in TOPIC_RECORDS_SCHEMA.
KAFKA_COLUMNS = {
    "topic": "topic",
    "partition": "partition_no",
    "offset": "msg_offset",
    "timestamp": "msg_time",
    "timestampType": "time_type",
    "key": "msg_key",
    "value": "msg_value",
}


class TopicStore(Protocol):
    """Interface for publishing messages to topics and consuming them."""

    def publish(self, messages_df: DataFrame, topic: str) -> None:
        """Publish all messages, blocking until they are persisted."""

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read the topic's current records as a batch."""

    def subscribe(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read the topic as a stream, starting from the earliest offset."""


@dataclass(frozen=True)
class KafkaTopicStore:
    """Topics on a Kafka cluster. Requires Spark's `spark-sql-kafka` connector."""

    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def write_options(self, topic: str) -> dict[str, str]:
        """Return the connector options for producing to `topic`."""
        return {"kafka.bootstrap.servers": self.servers, "topic": topic, **self.options}

    def read_options(self, topic: str) -> dict[str, str]:
        """Return the connector options for consuming `topic` from the earliest offset."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": topic,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(KAFKA_BATCH_RECORDS),
            **self.options,
        }

    def publish(self, messages_df: DataFrame, topic: str) -> None:
        records_df = messages_df.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        records_df.write.format("kafka").options(**self.write_options(topic)).save()

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        return rename_kafka_columns(
            spark.read.format("kafka").options(**self.read_options(topic)).load()
        )

    def subscribe(self, spark: SparkSession, topic: str) -> DataFrame:
        reader = spark.readStream.format("kafka").options(**self.read_options(topic))
        return rename_kafka_columns(reader.load())


def rename_kafka_columns(records_df: DataFrame) -> DataFrame:
    """Rename the Kafka connector's columns to match `TOPIC_RECORDS_SCHEMA`."""
    return records_df.select(
        *(F.col(old).alias(new) for old, new in KAFKA_COLUMNS.items())
    )


@dataclass(frozen=True)
class ParquetTopicStore:
    """Topics stored in a single Parquet record log, for backfills and running without a broker.

    Pass None as the topic to read records from all topics.
    """

    path: str

    def publish(self, messages_df: DataFrame, topic: str) -> None:
        partition_id = F.spark_partition_id()
        row_index = F.monotonically_increasing_id() - F.shiftleft(
            partition_id.cast("long"), 33
        )
        records_df = messages_df.select(
            F.lit(topic).alias("topic"),
            partition_id.alias("partition_no"),
            (row_index + self._next_offset(messages_df.sparkSession)).alias(
                "msg_offset"
            ),
            F.current_timestamp().alias("msg_time"),
            F.lit(0).alias("time_type"),
            F.col("msg_key").cast("binary").alias("msg_key"),
            F.col("msg_value").cast("binary").alias("msg_value"),
        )
        records_df.write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession, topic: str | None) -> DataFrame:
        return self._of_topic(
            spark.read.schema(TOPIC_RECORDS_SCHEMA).parquet(self.path), topic
        )

    def subscribe(self, spark: SparkSession, topic: str | None) -> DataFrame:
        return self._of_topic(
            read_parquet_stream(spark, self.path, TOPIC_RECORDS_SCHEMA), topic
        )

    def _of_topic(self, records_df: DataFrame, topic: str | None) -> DataFrame:
        if topic is not None:
            records_df = records_df.filter(F.col("topic") == topic)
        return repartition_small_input(records_df, self.path)

    def _next_offset(self, spark: SparkSession) -> int:
        if not exists(spark, self.path):
            return 0
        log_df = spark.read.schema(TOPIC_RECORDS_SCHEMA).parquet(self.path)
        return log_df.agg(F.coalesce(F.max("msg_offset") + 1, F.lit(0))).first()[0]
