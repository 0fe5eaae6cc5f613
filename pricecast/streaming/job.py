"""Base class and helpers for streaming jobs: startup, checkpointing and micro-batch handling."""

from abc import ABC, abstractmethod
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pricecast.operators.frames import cached

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """Base class for streaming jobs that write micro-batches to tables exactly once.

    Spark replays the last batch after a failure. Each write uses the batch id as its table
    version, so already committed writes are skipped. The checkpoint and the tables must therefore
    stay in sync, and share a directory.
    """

    output_mode = "append"

    # Disable to skip the count if the job has no stateful operators and `write` accepts empty batches.
    counts_batches = True

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into the rows passed to `write`."""

    @abstractmethod
    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one cached micro-batch. It is never empty when `counts_batches` is enabled."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current snapshot of the job's main table."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval `every`, or `availableNow` if unset."""
        writer = self.prepare(*streams).writeStream.foreachBatch(self._handle)
        return start_query(
            self.spark, writer.outputMode(self.output_mode), self.folder, every
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, and return the `result`."""
        self.start(*streams).awaitTermination()
        return self.result()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # The count also forces stateful operators to run when a replay skips every write.
            if not self.counts_batches or batch_df.count():
                self.write(batch_df, batch_id)


def start_query(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start `writer` with a checkpoint under `folder`, using the RocksDB state store by default."""
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint")
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        return writer.start()
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        return writer.start()
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)


def drop_local_duplicates(stream_df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, before a shuffle.

    Streaming `dropDuplicates` has no map-side aggregation, so heavily duplicated rows cause skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).cast(batch.schema).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)
