"""Tests for reading, validating and writing candle CSV files."""

import os
from pathlib import Path

from pyspark.sql import functions as F

from pricecast.jobs.archive import CandleLoad, export_candles
from pricecast.schemas import (
    CANDLE_CSV_SCHEMA,
    CANDLE_FIELDS,
    CANDLE_LINES_SCHEMA,
    TRADES_SCHEMA,
)
from pricecast.sources import candle_csv
from pricecast.sources.datasets import read_table
from tests.odd_data import VALID_LINE, LINES_BY_KIND, from_epoch_seconds
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    create_df,
    spark_settings,
)

HEADER = ",".join(CANDLE_FIELDS)
LABELLED_LINES = [
    (text, kind) for kind, texts in LINES_BY_KIND.items() for text in texts
]


def make_labelled_lines_df(spark):
    rows = [
        (i, "f.csv", "A", i + 1, text) for i, (text, _) in enumerate(LABELLED_LINES)
    ]
    return create_df(spark, CANDLE_LINES_SCHEMA, rows)


def test_parse_lines_classifies_every_line(spark):
    for ansi in ("true", "false"):
        with spark_settings(spark, {"spark.sql.ansi.enabled": ansi}):
            parsed_df = candle_csv.parse_lines(make_labelled_lines_df(spark))
            assert_rows_equal(parsed_df.select("line_text", "kind"), LABELLED_LINES)


def test_load_quarantines_malformed_lines_and_is_idempotent(spark, tmp_path):
    malformed_rows = [
        (i, "f.csv", "A", i + 1, text, kind)
        for i, (text, kind) in enumerate(LABELLED_LINES)
        if kind in candle_csv.MALFORMED_KINDS
    ]
    job = CandleLoad(spark, str(tmp_path))
    for expected_writes in (1, 2):
        assert job.replace(make_labelled_lines_df(spark)).count() == len(
            LINES_BY_KIND["good"]
        )
        assert_rows_equal(job.quarantine(), malformed_rows)
        assert len(list(tmp_path.glob("version=*/write=*"))) == expected_writes
    assert job.replace(make_labelled_lines_df(spark).limit(0)).isEmpty()
    assert job.quarantine().isEmpty()


def test_reads_trusted_files_with_declared_or_inferred_schema(spark, tmp_path):
    (tmp_path / "day.csv").write_text(f"{HEADER}\n{VALID_LINE}\n")
    open_time_micros = 1_741_487_400_000_000
    expected = [
        (
            open_time_micros,
            1,
            4,
            2,
            3,
            5,
            open_time_micros + 59_999_000,
            6,
            7,
            8,
            9,
            10,
            11,
            12,
            13,
        )
    ]
    candles_df = candle_csv.read_candle_csv(spark, str(tmp_path))
    assert candles_df.schema == CANDLE_CSV_SCHEMA
    assert_rows_equal(candles_df, expected)
    assert_rows_equal(
        candle_csv.read_candle_csv(spark, str(tmp_path), infer_schema=True), expected
    )


def test_read_landed_lines_assigns_line_numbers(spark, tmp_path, tiny_limits):
    files = {
        "Ø a+b%/2.csv": [HEADER, "", "x\r"],
        "BIG/1.csv": [f"line {i}" for i in range(500)],
    }
    expected = []
    for mtime_offset, (name, lines) in enumerate(files.items()):
        path = tmp_path / name
        path.parent.mkdir()
        path.write_bytes("".join(f"{line}\n" for line in lines).encode())
        os.utime(path, (1_000 + mtime_offset, 1_000 + mtime_offset))
        expected += [
            (path.parent.name, line_no, line) for line_no, line in enumerate(lines, 1)
        ]
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        lines = candle_csv.read_landed_lines(spark, str(tmp_path))
    assert_rows_equal(
        lines.drop("file_name"),
        [(line_id, *row) for line_id, row in enumerate(expected, 1)],
    )


def test_export_writes_expected_csv_and_overwrites_on_rerun(spark, tmp_path):
    def export_and_read_lines(*trades: tuple) -> list[str]:
        rows = [
            (trade_id, "A", from_epoch_seconds(time), *rest)
            for trade_id, (time, *rest) in enumerate(trades)
        ]
        export_candles(create_df(spark, TRADES_SCHEMA, rows), str(tmp_path))
        (file,) = Path(tmp_path, "symbol=A").glob("*.csv")
        return file.read_text().splitlines()

    assert export_and_read_lines((10, 5.0, 2.0, True), (130, 7.0, 1.0, None)) == [
        HEADER,
        "1970-01-01 00:00:00,5.0,5.0,5.0,5.0,2.0,1970-01-01 00:00:59.999,10.0,1.0,2.0,10.0,5.0,5.0,5.0,0.0",
        "1970-01-01 00:01:00,5.0,5.0,5.0,5.0,0.0,1970-01-01 00:01:59.999,0.0,0.0,0.0,0.0,5.0,5.0,5.0,0.0",
        "1970-01-01 00:02:00,7.0,7.0,7.0,7.0,1.0,1970-01-01 00:02:59.999,7.0,1.0,0.0,0.0,5.0,5.0,7.0,0.0",
    ]
    assert len(export_and_read_lines((10, 5.0, 2.0, True))) == 2


def test_export_and_ingest_round_trip(spark, tmp_path, odd_dir):
    trades_df = read_table(spark, odd_dir, "trades").filter(F.col("symbol") != "")
    export_candles(
        trades_df.withColumn("symbol", F.lit("GONE")).limit(1), str(tmp_path)
    )
    export_candles(trades_df, str(tmp_path))
    exported_df = export_candles(trades_df, str(tmp_path))
    assert spark.read.csv(str(tmp_path), header=True).count() == exported_df.count()
    parsed_df = candle_csv.parse_lines(
        candle_csv.read_landed_lines(spark, str(tmp_path))
    )
    assert_tables_equal(
        candle_csv.select_valid_candles(parsed_df).drop("line_id"), exported_df
    )
