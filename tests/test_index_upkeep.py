"""Audits detect every index discrepancy; backfills and compaction store each record exactly once."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pricecast import settings
from pricecast.__main__ import main
from pricecast.jobs.index_upkeep import audit, backfill, compact
from pricecast.operators.reconciliation import DISCREPANCY_TYPES, Reconciliation
from pricecast.sources.outputs import OutputSink, Sink, with_record_identity, with_topic
from pricecast.sources.topics import ParquetTopicStore
from pricecast.streaming.predictions import PredictionIndexJob
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    create_df,
    spark_settings,
)
from tests.test_shared_outputs import (
    ROW_SCHEMA,
    make_batch,
    make_positions,
    read_positions,
    records,
    append_records,
)

TOPIC_LOG_SCHEMA = "topic string, partition_no int, msg_offset bigint, msg_value binary"


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def test_reconciliation_matches_brute_force_comparison(spark, either_limits):
    rng = random.Random(0)
    positions = [
        (topic, *position)
        for topic in ("a", "a+1")
        for position in make_positions(2, range(25, 400, 3))
    ]
    source_rows = [(*position, rng.choice([b"x", b"", None])) for position in positions]
    sink_rows = [
        row
        for row in source_rows
        for _ in range(rng.choices([0, 1, 2, 3], [1, 50, 1, 1])[0])
    ]
    sink_rows = [(*row[:3], b"altered") if row[2] == 100 else row for row in sink_rows]
    sink_rows += [("a", 0, 26, b"x")] * 2 + [source_rows[7]] * 500
    out_of_scope = [
        ("a", 0, 24, b"expired"),
        ("a", 1, 398, b"newer"),
        ("a", 2, 30, b""),
        ("b", 0, 30, b""),
    ]

    row_counts = Counter(sink_rows)
    discrepancies = [
        (*row[:3], n, "foreign")
        for row, n in row_counts.items()
        if row not in source_rows
    ]
    discrepancies += [
        (*row[:3], 0, "missing") for row in source_rows if row not in row_counts
    ]
    discrepancies += [
        (*row[:3], row_counts[row], "repeated")
        for row in source_rows
        if row_counts[row] > 1
    ]
    type_counts = Counter(
        (*discrepancy[:2], discrepancy[-1]) for discrepancy in discrepancies
    )

    source_df, sink_df = (
        with_record_identity(create_df(spark, TOPIC_LOG_SCHEMA, rows))
        for rows in (source_rows, sink_rows + out_of_scope)
    )
    reconciliation = Reconciliation(
        source_df, with_topic(sink_df.drop("topic")), range_offsets=20
    )
    assert_rows_equal(
        reconciliation.faults().drop("document_id", "checksum"), discrepancies
    )
    assert_rows_equal(
        reconciliation.missing_rows().drop("document_id", "checksum"),
        list(set(source_rows) - set(sink_rows)),
    )
    assert_rows_equal(
        reconciliation.report(),
        [
            (*key, 125, 25, 397, *(type_counts[*key, t] for t in DISCREPANCY_TYPES))
            for key in {p[:2] for p in positions}
        ],
    )


def test_audit_rescans_only_mismatched_offset_ranges(spark, tmp_path):
    def explain_audit(positions) -> str:
        explain = spark._jvm.PythonSQLUtils.explainString
        return explain(
            audit(sink, records(spark, positions)).faults()._jdf.queryExecution(),
            "formatted",
        )

    sink = Sink(spark, OutputSink(), str(tmp_path), ROW_SCHEMA)
    positions = make_positions(2, range(0, 50_000, 500))
    sink.append(make_batch(spark, positions))
    assert "Scan parquet" not in explain_audit(positions)
    pushed_filters = (
        "GreaterThanOrEqual(msg_offset,20000), LessThanOrEqual(msg_offset,29999)"
    )
    assert pushed_filters in explain_audit([*positions, (1, 20_001)])


def test_backfill_repairs_both_sinks_and_consumer_resumes(spark, tmp_path):
    topics = ParquetTopicStore(str(tmp_path / "topics"))
    job = PredictionIndexJob(spark, str(tmp_path / "job"))
    append_records(spark, topics, make_positions(2, range(10)))
    job.index.append(job.prepare(records(spark, make_positions(1, range(0, 8, 2)))))
    job.debug.append(job.prepare(records(spark, make_positions(2, range(3, 10)))))
    assert backfill(job, topics.read(spark, "t")) == {
        job.index.path: 16,
        job.debug.path: 6,
    }
    files_after_backfill = list_parquet_files(Path(job.index.path))
    assert not any(backfill(job, topics.read(spark, "t")).values())
    assert list_parquet_files(Path(job.index.path)) == files_after_backfill

    append_records(spark, topics, make_positions(2, range(10, 12)))
    job.catch_up(topics.subscribe(spark, "t"))
    assert read_positions(Path(job.index.path)) == make_positions(2, range(12))
    assert_tables_equal(job.debug.read(), job.index.read())


def test_compaction_deduplicates_runs_incrementally_and_tolerates_replays(
    spark, tmp_path
):
    source_dir = tmp_path / "old"
    target_dir = tmp_path / "new"
    sink = Sink(spark, OutputSink(), str(source_dir), ROW_SCHEMA, ["day"])
    for offsets in (range(0, 30), range(20, 60)):
        # Bypass the sink to simulate duplicate writes from two overlapping deployments.
        make_batch(spark, make_positions(2, offsets)).select(
            *sink.columns
        ).write.parquet(str(source_dir), "append", "day")
    source_files = list_parquet_files(source_dir)
    compact(sink, str(target_dir))
    assert (
        read_positions(target_dir) == make_positions(2, range(60))
        and list_parquet_files(source_dir) == source_files
    )
    assert len(first_run_files := list_parquet_files(target_dir)) == 3
    for table in map(pq.read_table, first_run_files):
        assert table.equals(
            table.sort_by([("partition_no", "ascending"), ("msg_offset", "ascending")])
        )

    sink.append(make_batch(spark, [(0, 60), (2, 0)]))
    compacted_sink = compact(sink, str(target_dir))
    assert len(list_parquet_files(target_dir) - first_run_files) == 1
    compacted_sink.append(make_batch(spark, make_positions(3, range(70))))
    assert read_positions(target_dir) == make_positions(3, range(70))


def test_compaction_splits_skewed_day_partition_into_balanced_files(spark, tmp_path):
    sink = Sink(spark, OutputSink(), str(tmp_path / "old"), ROW_SCHEMA, ["day"])
    sink.append(make_batch(spark, make_positions(1, range(0, 12_000, 3))))
    total_bytes = sum(
        file.stat().st_size for file in list_parquet_files(tmp_path / "old")
    )
    compact(sink, str(tmp_path / "new"), total_bytes // 4)
    row_counts = [
        pq.read_metadata(file).num_rows for file in list_parquet_files(tmp_path / "new")
    ]
    assert (
        sum(row_counts) == 4_000
        and len(row_counts) >= 4
        and max(row_counts) < 2 * min(row_counts)
    )


def test_compaction_uses_all_cores_for_index_below_target_file_size(spark, tmp_path):
    sink = Sink(spark, OutputSink(), str(tmp_path / "old"), ROW_SCHEMA)
    sink.append(make_batch(spark, make_positions(1, range(4_000))))
    with spark_settings(spark, {settings.BLOCK_ROWS_KEY: 1_000}):
        compact(sink, str(tmp_path / "new"))
    assert len(list_parquet_files(tmp_path / "new")) == min(
        spark.sparkContext.defaultParallelism, 4
    )
    assert read_positions(tmp_path / "new") == make_positions(1, range(4_000))


def test_small_historical_partitions_are_spread_across_write_tasks(spark, tmp_path):
    sink = Sink(spark, OutputSink(), str(tmp_path), ROW_SCHEMA, ["day"])
    day = F.expr("if(msg_offset < 40, msg_offset, 40 + msg_offset % 8)")
    # Sample every row so that range partition boundaries are deterministic.
    with spark_settings(
        spark, {"spark.sql.execution.rangeExchange.sampleSizePerPartition": 4_000}
    ):
        sink.add_absent(
            make_batch(spark, make_positions(1, range(4_000))).withColumn("day", day), 4
        )
    historical_files = [
        file for i in range(40) for file in list_parquet_files(tmp_path / f"day={i}")
    ]
    files_per_task = Counter(file.name.split("-")[1] for file in historical_files)
    assert len(historical_files) == 40 and max(files_per_task.values()) <= 25
    assert read_positions(tmp_path) == make_positions(1, range(4_000))


def test_compaction_spreads_highly_compressible_rows_across_tasks(spark, tmp_path):
    sink = Sink(spark, OutputSink(), str(tmp_path / "old"), f"{ROW_SCHEMA}, raw string")
    sink.append(
        make_batch(spark, make_positions(1, range(2_000))).withColumn(
            "raw", F.lit("x" * 5_000)
        )
    )
    target_file_bytes = 500_000
    assert (
        sum(file.stat().st_size for file in list_parquet_files(tmp_path / "old"))
        < target_file_bytes
    )
    compact(sink, str(tmp_path / "new"), target_file_bytes)
    row_counts = [
        pq.read_metadata(file).num_rows for file in list_parquet_files(tmp_path / "new")
    ]
    assert max(row_counts) * 5_000 < 5 * target_file_bytes
    assert read_positions(tmp_path / "new") == make_positions(1, range(2_000))


def test_compaction_handles_empty_source_and_rejects_invalid_arguments(spark, tmp_path):
    sink = Sink(spark, OutputSink(), str(tmp_path / "old"), ROW_SCHEMA)
    assert compact(sink, str(tmp_path / "older")).read().isEmpty()
    for path in (tmp_path / "old", f"file:{tmp_path}/old/inner", tmp_path):
        with pytest.raises(ValueError, match="overlaps"):
            compact(sink, str(path))
    with pytest.raises(ValueError, match="no folder"):
        compact(
            Sink(spark, OutputSink("console"), "job", ROW_SCHEMA), str(tmp_path / "new")
        )


def test_cli_runs_audit_backfill_and_compact(spark, tmp_path):
    topics = ParquetTopicStore(str(tmp_path / "topics"))
    append_records(spark, topics, make_positions(1, range(4)))
    job_args = [str(tmp_path / "job"), "--whole-documents", "--debug", "console"]
    topic_args = ["--topic-folder", topics.path, "--topic", "t"]
    main(["audit", *job_args, *topic_args, "--output", str(tmp_path / "report")])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "report")), [("t", 0, 4, 0, 3, 4, 0, 0)]
    )
    main(["backfill", *job_args, *topic_args])
    main(["compact", *job_args, "--into", str(tmp_path / "new")])
    assert read_positions(tmp_path / "new") == make_positions(1, range(4))
