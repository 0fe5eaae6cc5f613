"""Sinks that export topic records to downstream systems: directories, connectors and the console.

Nothing here depends on batch ids or checkpoints, which are private to one consumer and reset when
it is redeployed. Records are identified by topic, partition and offset instead, so any consumer
can safely redeliver them.
"""

import copy
import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricecast.sources.files import (
    exists,
    list_file_names,
    paths_overlap,
    read_text,
    write_text,
)

FILE_FORMATS = ("parquet", "orc", "json", "csv")

# The checksum distinguishes a replay from a new record at a reused offset (e.g. a recreated topic).
IDENTITY = "document_id string, checksum bigint"
IDENTITY_COLUMNS = ("document_id", "checksum")

# The option that sets the document id column for each search connector.
ID_OPTIONS = {
    "es": "es.mapping.id",
    "org.elasticsearch.spark.sql": "es.mapping.id",
    "opensearch": "opensearch.mapping.id",
    "org.opensearch.spark.sql": "opensearch.mapping.id",
}

# Backfills and compactions share this writer id in the offset log, so they must run one at a time.
_BULK_WRITER = "bulk"

# Commit files per task, and skip job-level cleanup of the temporary directory, which concurrent
# writers may be using.
_COMMIT_IN_TASKS = {
    "mapreduce.fileoutputcommitter.algorithm.version": "2",
    "mapreduce.fileoutputcommitter.task.cleanup.enabled": "true",
    "mapreduce.fileoutputcommitter.cleanup.skipped": "true",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

# Required for payloads with line breaks, quotes or surrounding whitespace to round-trip intact.
_FORMAT_DEFAULTS = {
    "csv": {
        "multiLine": "true",
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
}


@dataclass(frozen=True)
class OutputSink:
    """A Spark output format and its options. For file formats, `path` sets the output directory."""

    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


def with_record_identity(records: DataFrame) -> DataFrame:
    """Add the IDENTITY columns to topic records. `document_id` is `topic+partition+offset`."""
    document_id = F.concat_ws("+", "topic", "partition_no", "msg_offset")
    return records.withColumns(
        {"document_id": document_id, "checksum": F.xxhash64("msg_value")}
    )


def with_topic(rows: DataFrame) -> DataFrame:
    """Add the source `topic` column, parsed from `document_id`."""
    return rows.withColumn(
        "topic", F.regexp_replace("document_id", r"(?:\+[^+]*+){2}\z", "")
    )


class RecordBatchWriter:
    """A batch of records whose offset ranges are computed once and shared across sinks."""

    def __init__(self, rows: DataFrame):
        self.rows = rows

    @cached_property
    def spans(self) -> dict[str, Row]:
        """The `first` and `last` offset by topic partition. Empty only if there are no records."""
        offset_aggs = F.min("msg_offset").alias("first"), F.max("msg_offset").alias(
            "last"
        )
        # Collects only one row per topic partition, like the stream's own offset log.
        offset_ranges = (
            self.rows.groupBy("topic", "partition_no").agg(*offset_aggs).collect()
        )
        return {f"{row.topic}+{row.partition_no}": row for row in offset_ranges}


class Sink:
    """Writes micro-batches with topic, partition, offset and IDENTITY columns to an `OutputSink`.

    File formats produce a plain directory that contains each record exactly once. Multiple
    consumers may write to it concurrently, provided no two read the same topic partition at the
    same time. Connectors receive replayed records again, with the same `document_id`.

    `own_path` must be unique to this consumer. It determines the writer id, and is the output
    directory unless the `path` option is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: OutputSink,
        own_path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.format = output.format
        self.options = {**_get_default_options(output.format), **output.options}
        self.is_folder = output.format in FILE_FORMATS
        self.path = self.options.pop("path", own_path) if self.is_folder else None
        self.writer = uuid.uuid5(uuid.NAMESPACE_URL, own_path).hex
        self.schema = StructType.fromDDL(schema)
        self.columns = self.schema.fieldNames()
        self.partition_by = list(partition_by)

    def append(self, batch: DataFrame | RecordBatchWriter) -> None:
        """Write one micro-batch. It is evaluated more than once, so callers should cache it."""
        record_batch = (
            batch if isinstance(batch, RecordBatchWriter) else RecordBatchWriter(batch)
        )
        if self.format == "console":
            print_lines(record_batch.rows.select(F.to_json(F.struct(*self.columns))))
        elif self.is_folder:
            self._write_files(self._not_yet_held(record_batch).select(*self.columns))
        else:
            writer = record_batch.rows.select(*self.columns).write.format(self.format)
            writer.options(**self.options).mode("append").save()

    def read(self) -> DataFrame:
        """Return the rows written so far, for formats that support reading."""
        reader = self.spark.read.format(self.format).options(**self.options)
        if not self.is_folder:
            return reader.load().select(*self.columns)
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return reader.schema(self.schema).load(self.path).select(*self.columns)

    def relocated(self, path: str) -> "Sink":
        """Return a copy of this file sink that writes to a non-overlapping `path`."""
        if not self.is_folder:
            raise ValueError(f"An output of the format {self.format!r} is no folder.")
        if paths_overlap(self.spark, self.path, path):
            raise ValueError(f"{path} overlaps with {self.path}.")
        new_sink = copy.copy(self)
        new_sink.path = path
        return new_sink

    def add_absent(self, rows: DataFrame, num_partitions: int | None = None) -> None:
        """Deduplicate and append records known to be missing, without scanning existing output.

        A single shuffle range-partitions them evenly by offset, so replays can skip most files.
        Output partitions are ordered by hash; otherwise one task would write all the small old ones.
        """
        self._claim(RecordBatchWriter(rows).spans, _BULK_WRITER)
        sort_columns = [*self.partition_by, "partition_no", "msg_offset"]
        partition_hash = (
            {"_turn": F.xxhash64(*self.partition_by)} if self.partition_by else {}
        )
        df = rows.select(*self.columns).withColumns(partition_hash)
        range_keys = [*partition_hash, *sort_columns]
        partitioned_df = (
            df.repartitionByRange(num_partitions, *range_keys)
            if num_partitions
            else df.repartitionByRange(*range_keys)
        )
        # This key order lets deduplication and the file write share a single sort.
        dedup_window = Window.partitionBy(
            *sort_columns, *IDENTITY_COLUMNS, *partition_hash
        ).orderBy("msg_offset")
        deduplicated_df = partitioned_df.withColumn(
            "_copy", F.row_number().over(dedup_window)
        ).filter("_copy = 1")
        self._save(
            deduplicated_df.select(*self.columns).sortWithinPartitions(*sort_columns)
        )

    def _claim(self, spans: Mapping[str, Row], writer_id: str) -> dict[str, int]:
        """Log the end offsets of `spans` and return the prior high-water marks by topic partition."""
        offset_log = OffsetWriteAheadLog(self.spark, f"{self.path}/_writers")
        high_water_marks = offset_log.highest()
        offset_log.extend(
            writer_id, {partition: span.last for partition, span in spans.items()}
        )
        return high_water_marks

    def _not_yet_held(self, record_batch: RecordBatchWriter) -> DataFrame:
        """Log the batch's offsets and filter out records that already exist in the output.

        Only previously logged offsets can have been written, so a consumer processing new offsets
        never scans the output, and a replay reads only the row groups that cover its offsets.
        """
        batch_df = record_batch.rows
        spans = record_batch.spans
        high_water_marks = self._claim(spans, self.writer)
        replayed_partitions = [
            key
            for key in spans.keys() & high_water_marks
            if spans[key].first <= high_water_marks[key]
        ]
        if not replayed_partitions:
            return batch_df
        min_offset = min(spans[key].first for key in replayed_partitions)
        max_offset = max(
            min(spans[key].last, high_water_marks[key]) for key in replayed_partitions
        )
        existing_df = self.read().filter(
            F.col("partition_no").isin(
                [spans[key].partition_no for key in replayed_partitions]
            )
            & F.col("msg_offset").between(min_offset, max_offset)
        )
        return batch_df.join(existing_df, list(IDENTITY_COLUMNS), "left_anti")

    def _write_files(self, rows: DataFrame) -> None:
        # Rebalancing writes one file per small partition and splits skewed ones across tasks.
        self._save(
            rows.hint("rebalance", *self.partition_by) if self.partition_by else rows
        )

    def _save(self, rows: DataFrame) -> None:
        writer = rows.write.format(self.format).options(
            **{**_COMMIT_IN_TASKS, **self.options}
        )
        writer.partitionBy(*self.partition_by).mode("append").save(self.path)


class OffsetWriteAheadLog:
    """Each writer's offset high-water marks by topic partition, logged before the data is written.

    Each writer has its own directory, whose highest-numbered file holds all its offsets, so no
    locking is needed. An entry whose write never happened only costs one extra read of the output.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def highest(self) -> dict[str, int]:
        """Return the highest offset logged by any writer for each topic partition."""
        return _merge_max_offsets(
            *(
                self._newest(writer_id)[1]
                for writer_id in list_file_names(self.spark, self.path)
            )
        )

    def extend(self, writer_id: str, offsets: Mapping[str, int]) -> None:
        """Merge `offsets` into a writer's high-water marks, logging a new entry if they change."""
        version, previous_offsets = self._newest(writer_id)
        if (
            merged_offsets := _merge_max_offsets(previous_offsets, offsets)
        ) != previous_offsets:
            write_text(
                self.spark,
                f"{self.path}/{writer_id}/{version + 1}",
                json.dumps(merged_offsets),
            )

    def _newest(self, writer_id: str) -> tuple[int, dict[str, int]]:
        log_dir = f"{self.path}/{writer_id}"
        version = max(
            map(int, filter(str.isdigit, list_file_names(self.spark, log_dir))),
            default=0,
        )
        return version, (
            json.loads(read_text(self.spark, f"{log_dir}/{version}")) if version else {}
        )


def print_lines(lines: DataFrame) -> None:
    """Print each value of a single-column DataFrame, fetching one rebalanced partition at a time."""
    for (line,) in lines.hint("rebalance").toLocalIterator():
        print("NULL" if line is None else line)


def _get_default_options(output_format: str) -> dict[str, str]:
    if output_format in ID_OPTIONS:
        return {ID_OPTIONS[output_format]: "document_id"}
    return _FORMAT_DEFAULTS.get(output_format, {})


def _merge_max_offsets(*offset_maps: Mapping[str, int]) -> dict[str, int]:
    return dict(sorted(entry for offsets in offset_maps for entry in offsets.items()))
