"""Tests for recurring jobs: file ingestion, model refreshes and delivery to downstream systems."""

import json

import pytest
from pyspark.sql import functions as F

from pricecast.__main__ import main
from pricecast.jobs import refresh
from pricecast.jobs.archive import CandleStore
from pricecast.operators.messages import whole_documents
from pricecast.schemas import CANDLE_FIELDS, CANDLE_LINES_SCHEMA, CANDLES_SCHEMA
from pricecast.sources.headered_csv import infer_file_layouts
from pricecast.sources.outputs import OutputSink
from pricecast.sources.tables import Table
from pricecast.sources.topics import ParquetTopicStore, KafkaTopicStore
from pricecast.streaming.predictions import DocumentIndexJob
from tests.odd_data import from_epoch_seconds
from tests.support import assert_rows_equal, create_df


def line(minute: int, price: object) -> str:
    return f"1970-01-01 00:0{minute}:00,1,{price},{price},1,1,,1,1,1,1,1,1,1,0"


def landing(spark, files: dict[str, list[str]]):
    rows = [
        (name, name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return create_df(
        spark,
        CANDLE_LINES_SCHEMA,
        [(line_id, *row) for line_id, row in enumerate(rows, 1)],
    )


def test_quarantine_retains_invalid_lines_across_batches(spark, tmp_path):
    store = CandleStore(spark, str(tmp_path))
    for name in ("first", "second"):
        store.merge(landing(spark, {name: [f"broken {name}"]}))
    assert_rows_equal(
        store.quarantine.read().select("line_text"),
        [("broken first",), ("broken second",)],
    )


def test_refresh_trains_only_changed_symbols_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    def flaky_train(df, *args):
        trained_symbols.append({row.symbol for row in df.collect()})
        if len(trained_symbols) == 2:
            raise OSError("Stopped.")
        return original_train(df, *args)

    trained_symbols = []
    original_train = refresh.train
    monkeypatch.setattr(refresh, "train", flaky_train)
    symbols = ("same", "changed", "emptied")
    candles = [
        (i, symbol, from_epoch_seconds(0), None, 5.0, 5.0, *[None] * 11)
        for i, symbol in enumerate(symbols)
    ]
    job = refresh.ModelRefresh(spark, str(tmp_path))
    job.rebuild(create_df(spark, CANDLES_SCHEMA, candles))
    files = {
        "same": [line(0, 5)],
        "changed": [line(0, 7)],
        "emptied": [line(0, "")],
        "new": [line(1, 3)],
    }
    with pytest.raises(OSError):
        job.refresh(landing(spark, files))
    report_df = job.refresh(
        landing(
            spark, files | {"changed": [line(0, 7), line(1, "")], "late": [line(2, 4)]}
        )
    )
    expected = [
        ("same", "kept", 0, 1, 0, 5.0, 5.0),
        ("changed", "retrained", 1, 1, 0, 7.0, 7.0),
    ]
    assert_rows_equal(
        report_df,
        [
            *expected,
            ("new", "kept", 0, 1, 60, 3.0, 3.0),
            ("late", "new", 1, 1, 120, 4.0, 4.0),
        ],
    )
    job.refresh(landing(spark, files))
    assert trained_symbols == [
        set(symbols),
        {"changed", "new"},
        {"changed", "new", "late"},
    ]
    assert job.models.nodes().filter("symbol = 'emptied'").isEmpty()


def test_refresh_reads_merged_archive_once_and_computes_each_mean_once(
    spark, tmp_path, monkeypatch
):
    def read_spy():
        folder_counts.append(len(job.archive.candles.folders()))
        return read()

    def trailing_means_spy(df, series):
        averaged_keys.extend((row.symbol, row.time) for row in df.collect())
        return with_means(df, series)

    symbol_minutes = [
        (symbol, minute) for symbol in ("kept", "changed") for minute in range(3)
    ]
    candles = [
        (
            i,
            symbol,
            from_epoch_seconds(60 * minute),
            None,
            *[5.0 if minute < 2 else None] * 2,
            *[None] * 11,
        )
        for i, (symbol, minute) in enumerate(symbol_minutes)
    ]
    job = refresh.ModelRefresh(spark, str(tmp_path))
    job.rebuild(create_df(spark, CANDLES_SCHEMA, candles))
    folder_counts = []
    read = job.archive.candles.read
    averaged_keys = []
    with_means = refresh.with_trailing_means
    monkeypatch.setattr(job.archive.candles, "read", read_spy)
    monkeypatch.setattr(refresh, "with_trailing_means", trailing_means_spy)
    assert_rows_equal(
        job.refresh(landing(spark, {"changed": [line(3, 5), line(4, "")]})),
        [
            ("kept", "kept", 0, 2, 60, 5.0, 5.0),
            ("changed", "retrained", 2, 3, 180, 5.0, 5.0),
        ],
    )
    assert folder_counts.count(2) == 1
    assert len(averaged_keys) == len(set(averaged_keys))


def test_forecast_is_independent_of_column_layout(spark, tmp_path):
    standard_rows = [
        CANDLE_FIELDS,
        *(line(minute, 5 + minute).split(",") for minute in range(4)),
    ]
    layouts = {
        "standard": range(15),
        "reordered": range(14, -1, -1),
        "three": (3, 0, 2),
    }
    for name, column_indices in layouts.items():
        (tmp_path / "in" / name).mkdir(parents=True)
        text = "\n".join(
            ",".join(fields[i] for i in column_indices) for fields in standard_rows
        )
        (tmp_path / "in" / name / "candles.csv").write_text(text.upper())
    main(
        [
            "extend",
            str(tmp_path / "in"),
            "--by-header",
            "--stride",
            "120",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    forecasts_df = spark.read.parquet(str(tmp_path / "out")).filter("step > 0")
    counts_df = forecasts_df.groupBy("time", "price").count().select("time", "count")
    assert_rows_equal(counts_df, [(240, 3), (360, 3), (480, 3), (600, 3)])


def test_rejected_files_have_a_reason(spark):
    files = {
        "a": [" ", "open_time,high_price,HIGH_PRICE"],
        "b": [""],
        "c": ["low_price, open_time ,high_price"],
    }
    expected = [
        ("a", "high_price is repeated, low_price is missing"),
        ("b", "there is no header"),
        ("c", None),
    ]
    assert_rows_equal(
        infer_file_layouts(landing(spark, files)).select("file_name", "problem"),
        expected,
    )


def test_whole_documents_handles_plain_wrapped_and_malformed_json(spark):
    nested_json = json.dumps({"price": " 2.5 ", "a": None, "b": 2, "b ": ["~x]"]})
    cases = [
        (
            '{"a": 1, "a": {"k": "~\\"é"}, "time": "7", "price": "x"}',
            {"a": {"k": '~"é'}, "time": "7", "price": None},
        ),
        (
            json.dumps({"a": 1, "b": None, "message": nested_json}),
            {"a": 1, "b": 2, "b ": ["~x]"], "message": nested_json, "price": 2.5},
        ),
        ("{}", {}),
        ("{'a': 1}", {"message": "{'a': 1}"}),
        (None, {"message": None}),
    ]
    records_df = create_df(
        spark,
        "no int, msg_value binary",
        [(i, text and text.encode()) for i, (text, _) in enumerate(cases)],
    )
    for row in whole_documents(records_df).collect():
        expected = cases[row.no][1]
        assert json.loads(row.document) == expected
        assert (row.malformed, row.field_count, row.price) == (
            row.no > 2,
            len(expected),
            expected.get("price"),
        )


def test_consumer_can_start_before_producer_and_prints_debug_output(
    spark, tmp_path, capsys
):
    topics = ParquetTopicStore(str(tmp_path / "topics"))
    index_sink = OutputSink("orc", {"path": str(tmp_path / "index")})
    job = DocumentIndexJob(
        spark, str(tmp_path / "job"), index_sink, OutputSink("console")
    )
    assert job.catch_up(topics.subscribe(spark, "t")).count() == 0
    topics.publish(
        create_df(spark, "msg_key string, msg_value string", [(None, '{"price": 1}')]),
        "t",
    )
    job.catch_up(topics.subscribe(spark, "t"))
    assert spark.read.orc(str(tmp_path / "index")).first().price == 1
    assert '"field_count":1' in capsys.readouterr().out
    assert "maxOffsetsPerTrigger" in KafkaTopicStore("broker").read_options("t")


def test_read_matching_prunes_partitions(spark, tmp_path):
    history = Table(spark, str(tmp_path), "id long, period long", ["period"])
    df = spark.range(5).withColumn("period", F.col("id"))
    history.append(df)
    for file in tmp_path.glob("*/*/period=[123]/*.parquet"):
        file.write_bytes(
            b"Deliberately corrupted for the test, so that reading it would fail."
        )
    assert_rows_equal(
        history.read_matching(df.filter("id IN (0, 4)")), [(0, 0), (4, 4)]
    )
