"""Sinks contain each record exactly once, even with multiple writers or interrupted writes."""

import json
from pathlib import Path

import pyarrow.dataset
import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from pricecast.__main__ import main
from pricecast.schemas import TOPIC_RECORDS_SCHEMA
from pricecast.sources import files
from pricecast.sources.outputs import (
    FILE_FORMATS,
    IDENTITY,
    OutputSink,
    Sink,
    with_record_identity,
)
from pricecast.sources.topics import ParquetTopicStore
from pricecast.streaming.predictions import (
    POSITION_SCHEMA,
    PredictionIndexJob,
    run_until_caught_up,
    filter_topic_partitions,
)
from tests.odd_data import from_epoch_seconds
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    create_df,
    recorded_actions,
)

ROW_SCHEMA = f"{POSITION_SCHEMA}, {IDENTITY}, day bigint"


def records(spark, positions, topic: str = "t", payload: bytes = b'{"time": 5}'):
    return create_df(
        spark,
        TOPIC_RECORDS_SCHEMA,
        [(topic, *pos, from_epoch_seconds(0), 0, None, payload) for pos in positions],
    )


def make_batch(spark, positions, **options):
    return with_record_identity(records(spark, positions, **options)).withColumn(
        "day", F.expr("msg_offset % 3")
    )


def make_positions(num_partitions: int, offsets: range) -> list[tuple[int, int]]:
    return [
        (partition, offset) for partition in range(num_partitions) for offset in offsets
    ]


def read_positions(directory: Path) -> list[tuple]:
    """Read sorted (partition, offset) pairs from a Parquet directory as a non-Spark reader sees them."""
    table = pyarrow.dataset.dataset(directory).to_table(
        columns=["partition_no", "msg_offset"]
    )
    return sorted(zip(*table.to_pydict().values()))


@pytest.fixture
def topics(tmp_path) -> ParquetTopicStore:
    return ParquetTopicStore(str(tmp_path / "topics"))


def append_records(spark, topics: ParquetTopicStore, positions, **options) -> None:
    records(spark, positions, **options).write.mode("append").parquet(topics.path)


def test_concurrent_consumers_share_sink_and_new_consumer_adds_only_missing_records(
    spark, tmp_path, topics
):
    def make_consumer(name: str) -> PredictionIndexJob:
        return PredictionIndexJob(
            spark, str(tmp_path / name), OutputSink(options={"path": str(index_dir)})
        )

    index_dir = tmp_path / "index"
    append_records(spark, topics, make_positions(5, range(0, 40, 2)))
    assignments = {
        make_consumer(f"c{n}"): filter_topic_partitions(
            topics.subscribe(spark, "t"), [n], 5
        )
        for n in range(4)
    }
    run_until_caught_up(assignments)
    assert read_positions(index_dir) == make_positions(4, range(0, 40, 2))

    append_records(spark, topics, make_positions(5, range(1, 60, 2)))
    new_consumer = make_consumer("successor")
    new_consumer.catch_up(topics.subscribe(spark, "t"))
    run_until_caught_up(assignments)
    all_positions = sorted(
        make_positions(5, range(0, 40, 2)) + make_positions(5, range(1, 60, 2))
    )
    assert read_positions(index_dir) == all_positions
    assert_rows_equal(
        new_consumer.debug.read().select("partition_no", "msg_offset"), all_positions
    )


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_checkpoint_loss_creates_no_duplicates_in_any_format(
    spark, tmp_path, topics, file_format
):
    # Synthetic payload with characters that need quoting or escaping in text formats.
    payload = b' two\nlines, "quoted" \\\r\n'
    job = PredictionIndexJob(spark, str(tmp_path / "job"), OutputSink(file_format))
    append_records(spark, topics, [(0, 0), (1, 7)], payload=payload)
    job.catch_up(topics.subscribe(spark, "t"))
    (tmp_path / "job" / "checkpoint").rename(tmp_path / "lost")
    append_records(spark, topics, [(0, 1)], payload=payload)
    job.catch_up(topics.subscribe(spark, "t"))
    expected = [
        (document_id, payload.decode()) for document_id in ("t+0+0", "t+0+1", "t+1+7")
    ]
    for sink in (job.index, job.debug):
        assert_rows_equal(sink.read().select("document_id", "raw"), expected)


def test_different_or_recreated_topics_are_not_treated_as_replays(spark, tmp_path):
    sink = Sink(spark, OutputSink(), str(tmp_path), ROW_SCHEMA)
    for options in ({}, {"topic": "other"}, {"payload": b"new"}, {"payload": None}) * 2:
        sink.append(make_batch(spark, make_positions(1, range(5)), **options))
    assert read_positions(tmp_path) == sorted(make_positions(1, range(5)) * 4)


def test_retry_completes_partial_write_without_duplicates(spark, tmp_path):
    sink = Sink(spark, OutputSink(), str(tmp_path), ROW_SCHEMA)
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    batch_df = make_batch(spark, make_positions(1, range(10 * num_tasks))).repartition(
        num_tasks, "msg_offset"
    )
    fail_last_task = F.when(
        F.spark_partition_id() == num_tasks - 1, F.raise_error(F.lit("Stopped."))
    )
    with pytest.raises(PySparkException, match="Stopped"):
        sink.append(batch_df.withColumn("day", fail_last_task.otherwise(F.col("day"))))
    assert 0 < len(read_positions(tmp_path)) < 10 * num_tasks
    while spark.sparkContext.statusTracker().getActiveStageIds():
        pass
    sink.append(batch_df)
    assert read_positions(tmp_path) == make_positions(1, range(10 * num_tasks))


def test_sinks_are_consistent_after_recovering_from_failure_between_writes(
    spark, tmp_path, topics, monkeypatch
):
    def failing_append(_):
        raise OSError("Stopped.")

    job = PredictionIndexJob(spark, str(tmp_path / "job"))
    append_records(spark, topics, make_positions(2, range(5)))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(job.debug, "append", failing_append)
        job.catch_up(topics.subscribe(spark, "t"))
    assert (job.index.read().count(), job.debug.read().count()) == (10, 0)
    append_records(spark, topics, make_positions(2, range(5, 8)))
    job.catch_up(topics.subscribe(spark, "t"))
    assert read_positions(Path(job.index.path)) == make_positions(2, range(8))
    assert_tables_equal(job.debug.read(), job.index.read())


def test_appending_higher_offsets_does_not_read_or_move_data_files(
    spark, tmp_path, monkeypatch
):
    move_targets, original_move = [], files.move
    monkeypatch.setattr(
        files,
        "move",
        lambda *args: (move_targets.append(args[-1]), original_move(*args)),
    )
    monkeypatch.setattr(Sink, "read", None)
    for offsets in (range(0, 6), range(6, 12)):
        Sink(spark, OutputSink(), str(tmp_path), ROW_SCHEMA, ["day"]).append(
            make_batch(spark, make_positions(2, offsets))
        )
    assert read_positions(tmp_path) == make_positions(2, range(12))
    assert [Path(path).parts[-3] for path in move_targets] == ["_writers"] * 2


def test_both_sinks_share_one_collect_per_batch(spark, tmp_path, topics):
    index_sink = OutputSink(options={"path": str(tmp_path / "index")})
    for name, offsets in (("first", range(3)), ("successor", range(3, 5))):
        append_records(spark, topics, make_positions(2, offsets))
        job = PredictionIndexJob(spark, str(tmp_path / name), index_sink)
        with recorded_actions(spark) as actions:
            job.catch_up(topics.subscribe(spark, "t"))
        assert actions == ["collect"]
        assert read_positions(tmp_path / "index") == make_positions(
            2, range(offsets.stop)
        )
        assert_tables_equal(job.debug.read(), job.index.read())


def test_skips_empty_batch_and_writes_malformed_records_to_both_sinks(
    spark, tmp_path, topics
):
    job = PredictionIndexJob(spark, str(tmp_path / "job"))
    append_records(spark, topics, [(0, 0)], topic="other")
    assert job.catch_up(topics.subscribe(spark, "t")).isEmpty()
    assert not Path(job.index.path).exists() and not Path(job.debug.path).exists()

    positions = [(None, None), (0, 1), (0, 1)]
    for batch_positions in (positions[:1], positions[1:]):
        append_records(spark, topics, batch_positions, payload=None)
        job.catch_up(topics.subscribe(spark, "t"))
    for sink in (job.index, job.debug):
        assert_rows_equal(
            sink.read().filter("malformed").select("partition_no", "msg_offset"),
            positions,
        )


def test_connector_receives_replayed_record_with_same_id(spark, tmp_path, topics):
    class DeliveryLogWriter(DataSourceWriter):
        def __init__(self, folder: str):
            self.folder = folder

        def write(self, rows):
            for row in rows:
                with open(f"{self.folder}/{row.document_id}", "a") as log_file:
                    print(json.dumps([row.partition_no, row.msg_offset]), file=log_file)
            return WriterCommitMessage()

    class Connector(DataSource):
        def writer(self, schema, overwrite):
            return DeliveryLogWriter(self.options["folder"])

    spark.dataSource.register(Connector)
    (log_dir := tmp_path / "store").mkdir()
    append_records(spark, topics, [(1, 23), (12, 3)])
    for deployment in ("first", "second"):
        index_sink = OutputSink("Connector", {"folder": str(log_dir)})
        job = PredictionIndexJob(spark, str(tmp_path / deployment), index_sink)
        job.start(topics.subscribe(spark, "t")).awaitTermination()
    deliveries = {file.name: file.read_text() for file in log_dir.iterdir()}
    assert deliveries == {"t+1+23": "[1, 23]\n" * 2, "t+12+3": "[12, 3]\n" * 2}


def test_search_connectors_use_default_id_mapping_unless_overridden(spark):
    assert Sink(spark, OutputSink("es"), "job", ROW_SCHEMA).options == {
        "es.mapping.id": "document_id"
    }
    overrides = {"opensearch.mapping.id": "checksum"}
    assert (
        Sink(spark, OutputSink("opensearch", overrides), "job", ROW_SCHEMA).options
        == overrides
    )


def test_cli_assigns_topic_partitions(spark, tmp_path, topics):
    append_records(spark, topics, make_positions(3, range(2)))
    common_args = ["--topic-folder", topics.path, "--topic", "t", "--index", "parquet"]
    for name, assignment in (("a", "1/3"), ("b", "0,2/3")):
        main(
            [
                "index",
                str(tmp_path / name),
                "--partitions",
                assignment,
                *common_args,
                f"path={tmp_path}/index",
            ]
        )
    assert read_positions(tmp_path / "index") == make_positions(3, range(2))
    with pytest.raises(ValueError, match="not remainders"):
        filter_topic_partitions(records(spark, []), [3], 3)
