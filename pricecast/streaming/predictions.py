"""Consumers of the prediction topic."""

from collections.abc import Collection, Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricecast.functions.times import DAY, epoch_seconds, utc_date
from pricecast.operators.features import get_candle_prices
from pricecast.operators.messages import (
    COMPACT_PAYLOAD_FIELDS,
    DOCUMENT_FIELDS,
    NUMERIC_FIELDS,
    decode_utf8,
    decode,
    whole_documents,
    with_malformed_flag,
)
from pricecast.operators.topic_reports import payload_bytes
from pricecast.schemas import columns_to_ddl
from pricecast.sources.outputs import (
    IDENTITY,
    RecordBatchWriter,
    OutputSink,
    Sink,
    print_lines,
    with_record_identity,
)
from pricecast.sources.tables import KeyedTable, Table
from pricecast.streaming.job import StreamJob, start_query, drop_local_duplicates

DOCUMENT_SCHEMA = (
    f"symbol string, time bigint, {columns_to_ddl(NUMERIC_FIELDS, 'double')}"
)
POSITION_SCHEMA = "partition_no int, msg_offset bigint"
INDEX_SCHEMA = f"{POSITION_SCHEMA}, {IDENTITY}, {DOCUMENT_SCHEMA}, raw string, malformed boolean, date date"


def monitor(
    records: DataFrame,
    folder: str,
    sink_format: str = "console",
    options: Mapping[str, str] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append each payload as untruncated text to the console or another Spark streaming sink."""
    writer = records.select(decode_utf8("msg_value").alias("value")).writeStream
    if sink_format == "console":
        # Spark's built-in console sink would either collect the entire micro-batch or drop rows.
        writer = writer.foreachBatch(lambda batch_df, _: print_lines(batch_df))
    else:
        writer = writer.format(sink_format).options(**(options or {}))
    return start_query(records.sparkSession, writer, folder, every)


class PredictionIndexJob(StreamJob):
    """Decode each record once and write it to an index sink and a debug sink.

    The defaults are the Parquet table `price_data`, partitioned by date, and JSON Lines in `debug`.
    Malformed and resent records are retained, so the index covers the entire topic.

    Multiple consumers, each with its own `folder`, can share a sink by setting the same `path`. A
    consumer that loses its checkpoint replays the topic and appends only the missing records.
    """

    schema, partition_by = INDEX_SCHEMA, ("date",)
    counts_batches = False

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        index: OutputSink = OutputSink("parquet"),
        debug: OutputSink = OutputSink("json"),
    ):
        super().__init__(spark, folder)
        self.index = Sink(
            spark, index, f"{self.folder}/price_data", self.schema, self.partition_by
        )
        self.debug = Sink(spark, debug, f"{self.folder}/debug", self.schema)

    def documents(self, records: DataFrame) -> DataFrame:
        """Add the `schema` columns that are derived from the payload."""
        derived_columns = {
            "raw": decode_utf8("msg_value"),
            "date": utc_date(F.col("time")),
        }
        return decode(records).withColumns(derived_columns)

    def prepare(self, records: DataFrame) -> DataFrame:
        return self.documents(with_record_identity(records)).select(
            "topic", *self.index.columns
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_writer = RecordBatchWriter(batch_df)
        if batch_writer.spans:
            self.index.append(batch_writer)
            self.debug.append(batch_writer)

    def result(self) -> DataFrame:
        return self.index.read()


class DocumentIndexJob(PredictionIndexJob):
    """Write each record as a full JSON document, including undeclared fields, for a search index."""

    schema = f"{POSITION_SCHEMA}, {IDENTITY}, malformed boolean, document string, field_count int, price double"
    partition_by = ()

    def documents(self, records: DataFrame) -> DataFrame:
        return whole_documents(records)


def filter_topic_partitions(
    records: DataFrame, remainders: Collection[int], modulus: int
) -> DataFrame:
    """Return the records whose topic partition number modulo `modulus` is in `remainders`."""
    if not remainders or not set(remainders) <= set(range(modulus)):
        raise ValueError(
            f"{list(remainders)} are not remainders of a division by {modulus}."
        )
    return records.filter(F.pmod("partition_no", F.lit(modulus)).isin(*remainders))


def run_until_caught_up(consumers: Mapping[StreamJob, DataFrame]) -> None:
    """Run jobs concurrently, each on its own stream, until all have caught up or one has failed."""
    with ExitStack() as stack:
        queries = []
        for job, stream in consumers.items():
            queries.append(job.start(stream))
            stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()


class DocumentDedupJob(StreamJob):
    """Deduplicate decoded documents across all partitions, no matter how late a duplicate arrives."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.documents = Table(spark, f"{self.folder}/documents", DOCUMENT_SCHEMA)
        self.quarantine = Table(
            spark, f"{self.folder}/quarantine", f"{POSITION_SCHEMA}, msg_value binary"
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        # Malformed records keep their partition and offset, so each has a unique deduplication key.
        quarantine_columns = (
            F.when(F.col("malformed"), F.col(n)).alias(n)
            for n in self.quarantine.columns
        )
        # State keys are compared as bytes, so add zero to normalize -0.0 to 0.0.
        numeric_columns = ((F.col(name) + 0.0).alias(name) for name in NUMERIC_FIELDS)
        decoded_df = decode(records).select(
            "symbol", "time", *numeric_columns, *quarantine_columns
        )
        return drop_local_duplicates(decoded_df).dropDuplicates(
            [*DOCUMENT_FIELDS, "partition_no", "msg_offset"]
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        is_malformed = F.col("msg_offset").isNotNull()
        self.documents.append(batch_df.filter(~is_malformed), batch_id)
        self.quarantine.append(batch_df.filter(is_malformed), batch_id)

    def result(self) -> DataFrame:
        return self.documents.read()


class LatestPredictionJob(StreamJob):
    """Keep the most recently sent prediction for each symbol and time, regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.predictions = KeyedTable(
            spark,
            f"{self.folder}/predictions",
            "symbol string, time bigint, message_count bigint, "
            f"winner struct<msg_time timestamp, {POSITION_SCHEMA}, prediction double>",
            ["symbol", "time"],
            merge=[
                F.sum("message_count").alias("message_count"),
                F.max("winner").alias("winner"),
            ],
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        return _decode_valid_predictions(records).select(
            "symbol",
            "time",
            F.lit(1).alias("message_count"),
            F.struct("msg_time", "partition_no", "msg_offset", "prediction").alias(
                "winner"
            ),
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.predictions.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        latest_fields = ("prediction", "msg_time", "partition_no", "msg_offset")
        return self.predictions.read().select(
            "symbol",
            "time",
            *(f"winner.{name}" for name in latest_fields),
            "message_count",
        )


class PredictionErrorJob(StreamJob):
    """Compute the error of each published prediction against every candle with the same symbol and time.

    Either side of the join can arrive arbitrarily late, so no row can ever be evicted. Both histories
    are therefore stored in Parquet tables instead of join state, partitioned into periods of
    `period_days`. Each batch reads only the periods it has rows in, and its joins benefit from
    Spark's skew handling.
    """

    def __init__(self, spark: SparkSession, folder: str, period_days: int = 30):
        super().__init__(spark, folder)
        self.period = F.floor(F.col("time") / (period_days * DAY))
        key_schema = "symbol string, time bigint"
        self.predictions, self.prices = (
            Table(
                spark, f"{self.folder}/{name}", f"{fields}, period bigint", ["period"]
            )
            for name, fields in (
                ("predictions", f"{POSITION_SCHEMA}, {key_schema}, prediction double"),
                ("prices", f"candle_id bigint, {key_schema}, price double"),
            )
        )
        self.errors = Table(
            spark,
            f"{self.folder}/errors",
            f"{POSITION_SCHEMA}, candle_id bigint, {key_schema}, prediction double, price double, error double",
        )

    def prepare(self, records: DataFrame, candles: DataFrame) -> DataFrame:
        prices = get_candle_prices(candles).filter(F.col("price").isNotNull())
        fields = [name for name in self.predictions.columns if name != "period"]
        combined_df = (
            _decode_valid_predictions(records)
            .select(*fields)
            .unionByName(prices, allowMissingColumns=True)
        )
        return combined_df.withColumn("period", self.period)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        is_price = F.col("candle_id").isNotNull()
        new_predictions = batch_df.filter(~is_price).select(*self.predictions.columns)
        new_prices = batch_df.filter(is_price).select(*self.prices.columns)
        join_keys = ["symbol", "time", "period"]
        all_prices = new_prices.unionByName(
            self.prices.read_matching(new_predictions, before=batch_id)
        )
        prior_predictions = self.predictions.read_matching(new_prices, before=batch_id)
        joined_df = new_predictions.join(all_prices, join_keys).unionByName(
            prior_predictions.join(new_prices, join_keys)
        )
        error = F.col("prediction") - F.col("price")
        self.errors.append(joined_df.withColumn("error", error), batch_id)
        for history_table, new_df in (
            (self.predictions, new_predictions),
            (self.prices, new_prices),
        ):
            history_table.append(new_df.hint("rebalance", "period"), batch_id)

    def result(self) -> DataFrame:
        return self.errors.read()


class TopicThroughputJob(StreamJob):
    """Count records, malformed payloads and bytes per topic and tumbling window of message time.

    There is no watermark, so late records are always counted. State holds one row per topic and window.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, window: str = "5 minutes"):
        super().__init__(spark, folder)
        self.window = window
        self.windows = KeyedTable(
            spark,
            f"{self.folder}/windows",
            "topic string, window_start bigint, record_count bigint, malformed_count bigint, "
            "byte_count bigint",
            ["topic", "window_start"],
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        return (
            with_malformed_flag(records)
            .groupBy("topic", F.window("msg_time", self.window))
            .agg(
                F.count("*").alias("record_count"),
                F.count_if("malformed").alias("malformed_count"),
                F.sum(payload_bytes()).alias("byte_count"),
            )
            .withColumn("window_start", epoch_seconds("window.start"))
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.windows.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.windows.read()


def _decode_valid_predictions(records: DataFrame) -> DataFrame:
    return decode(records).dropna(subset=list(COMPACT_PAYLOAD_FIELDS))
