"""Audit, backfill and compaction jobs that keep an index consistent with its topic and fast to read.

Consumers deliver each record exactly once, but files can be lost, deployments can overlap by mistake,
and every micro-batch writes small files. These jobs detect and fix those problems. They never modify
or delete existing files, and are safe to rerun after an interruption.
"""

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast import settings
from pricecast.operators.reconciliation import Reconciliation
from pricecast.sources.files import get_total_bytes
from pricecast.sources.outputs import Sink, with_record_identity, with_topic
from pricecast.sources.scratch import materialize
from pricecast.streaming.predictions import PredictionIndexJob

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Tasks sort rows uncompressed, so cap each task's input at about this multiple of the target file size.
MAX_UNCOMPRESSED_FILES = 3

# Fixed size of each field in a row being sorted, excluding variable-length data.
_FIELD_BYTES = 8


def audit(sink: Sink, records: DataFrame) -> Reconciliation:
    """Reconcile a sink with a topic's `records` without decoding payloads. Consumers can keep running."""
    return Reconciliation(with_record_identity(records), with_topic(sink.read()))


def backfill(job: PredictionIndexJob, records: DataFrame) -> dict[str, int]:
    """Append missing `records` to each of the job's file sinks, and return the count added per path.

    Only missing records are decoded. This reads the topic like a consumer, so stop any consumer of
    the same partitions first. A consumer that resumes afterwards does not write duplicates.
    """
    added_counts = {}
    for sink in (job.index, job.debug):
        if sink.is_folder:
            missing = materialize(job.prepare(audit(sink, records).missing_rows()))
            added_counts[sink.path] = missing.count()
            if added_counts[sink.path]:
                sink.add_absent(missing)
            log.info("Added %d records to %s.", added_counts[sink.path], sink.path)
    return added_counts


def compact(
    source: Sink, target_path: str, file_bytes: int = TARGET_FILE_BYTES
) -> Sink:
    """Write a deduplicated copy of `source` to `target_path`, in sorted files of up to about `file_bytes`.

    Consumers can keep running. To cut over, stop them, compact again to copy only the new records,
    and restart them with the new path. The source directory is not modified.
    """
    if file_bytes < 1:
        raise ValueError(f"A file must have at least one byte, not {file_bytes}.")
    target = source.relocated(target_path)
    source_df = with_topic(source.read())
    target_df = with_topic(target.read())
    stored_bytes = get_total_bytes(source.spark, source.path)
    if not target_df.isEmpty():
        missing = materialize(Reconciliation(source_df, target_df).missing_rows())
        source_df, stored_bytes = missing, stored_bytes * missing.count() / max(
            source_df.count(), 1
        )
    if not source_df.isEmpty():
        target.add_absent(
            source_df, _estimate_task_count(source_df, stored_bytes, file_bytes)
        )
    return target


def _estimate_task_count(df: DataFrame, stored_bytes: float, file_bytes: int) -> int:
    """Allocate one task per `file_bytes` of stored data, and at least one per core that gets a full block.

    Highly compressible data gets more tasks, so memory use per task does not depend on the payloads.
    """
    spark = df.sparkSession
    variable_length_cols = (
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    )
    lengths = (
        F.coalesce(F.octet_length(name), F.lit(0)) for name in variable_length_cols
    )
    row_bytes = sum(lengths, F.lit(_FIELD_BYTES * len(df.columns)))
    row_count, uncompressed_bytes = df.agg(F.count("*"), F.sum(row_bytes)).first()
    min_tasks = min(
        spark.sparkContext.defaultParallelism, row_count // settings.block_rows(spark)
    )
    return max(
        math.ceil(
            max(stored_bytes, uncompressed_bytes / MAX_UNCOMPRESSED_FILES) / file_bytes
        ),
        min_tasks,
    )
