"""Quoted and unquoted CSV files produce the same forecasts, and jobs read and materialize input once."""

import csv
import io
import os
import random

import pytest
from pyspark.sql import functions as F

from pricecast import settings
from pricecast.__main__ import main
from pricecast.functions.csv_fields import split_fields
from pricecast.jobs import forecasting
from pricecast.models.boosting import BoostSettings
from pricecast.operators.features import LINE_SERIES
from pricecast.operators.forecasts import HISTORY_ROWS
from pricecast.schemas import CANDLE_FIELDS, CANDLE_LINES_SCHEMA, TREE_NODES_SCHEMA
from pricecast.sources.candle_csv import parse_lines, read_candle_csv, read_landed_lines
from pricecast.sources.headered_csv import infer_file_layouts
from pricecast.sources.landing import EXPORT_FORMAT, CsvFormat, LandingZone
from pricecast.sources.topics import ParquetTopicStore
from tests import odd_data
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    create_df,
    to_sorted_rows,
    spark_settings,
)
from tests.test_recurring_jobs import landing, line

UNQUOTED_LINES = [
    ",".join(CANDLE_FIELDS),
    *(line(minute, 5 + minute % 4) for minute in range(8)),
    line(8, ""),
]
FEW_TREES = BoostSettings(max_depth=3, trees=5, row_share=0.8)


def enclosed(text: str) -> str:
    return ",".join(f' "{field}" ' for field in text.split(",")) + "\r"


def collect_split_fields(spark, lines: list[str]) -> list:
    df = create_df(spark, "no int, line string", list(enumerate(lines)))
    return [
        row[1]
        for row in sorted(df.select("no", split_fields(F.col("line"), True)).collect())
    ]


def test_split_fields_round_trips_csv_writer_output(spark):
    rng, buffer = random.Random(0), io.StringIO()
    rows = [
        [
            "".join(rng.choices('a1,"é', k=rng.randrange(4)))
            for _ in range(rng.randint(1, 5))
        ]
        for _ in range(400)
    ]
    for i, row in enumerate(rows):
        csv.writer(buffer, quoting=(csv.QUOTE_MINIMAL, csv.QUOTE_ALL)[i % 2]).writerow(
            row
        )
    actual = collect_split_fields(spark, buffer.getvalue().splitlines())
    assert [[field.replace('""', '"') for field in row] for row in actual] == rows


def test_split_fields_handles_escapes_padding_and_malformed_quotes(spark):
    long_field = r"x\"," * 20_000
    cases = {
        r'"late, \"checked\"",7': [r"late, \"checked\"", "7"],
        r'"ends in \\",x': [r"ends in \\", "x"],
        ' "a" ,"",\r': ["a", "", ""],
        '5" disk,b': ['5" disk', "b"],
        f'"{long_field}",z': [long_field, "z"],
        'a,"never closed,b': None,
        r'"escaped \",b': None,
        '"a"b,c': None,
    }
    assert collect_split_fields(spark, list(cases)) == list(cases.values())


def test_quoted_line_parsing_matches_csv_source(spark, tmp_path):
    (tmp_path / "coin").mkdir()
    unpadded_lines = (
        enclosed(text).replace(' "', '"').replace('" ', '"') for text in UNQUOTED_LINES
    )
    (tmp_path / "coin" / "a.csv").write_text("\n".join(unpadded_lines))
    parsed_df = parse_lines(read_landed_lines(spark, str(tmp_path)), quoted=True)
    assert_rows_equal(parsed_df.groupBy("kind").count(), [("header", 1), ("good", 9)])
    valid_df = parsed_df.filter("kind = 'good'").select(*CANDLE_FIELDS)
    assert_tables_equal(valid_df, read_candle_csv(spark, str(tmp_path / "coin")))


@pytest.mark.parametrize("by_header", [False, True])
def test_quoted_and_unquoted_forecasts_match_in_both_jobs(
    spark, tmp_path, caplog, by_header
):
    quoted_lines = [*map(enclosed, UNQUOTED_LINES)]
    quoted_lines.insert(3, '"' + line(3, 1_000))
    lines_df = landing(spark, {"plain": UNQUOTED_LINES, "quoted": quoted_lines})
    options = {"settings": FEW_TREES, "csv_format": CsvFormat(by_header)}
    published_df = forecasting.publish_symbol_forecasts(
        lines_df, ParquetTopicStore(str(tmp_path)), **options
    )
    for result_df in (
        published_df.drop("msg_value"),
        forecasting.extend_history(lines_df, **options),
    ):
        rows = to_sorted_rows(result_df)
        unquoted, quoted = (
            [row[1:] for row in rows if row[0] == symbol]
            for symbol in ("plain", "quoted")
        )
        assert unquoted and unquoted == quoted
    assert caplog.text.count("Skipped 1 bad lines: {'bad_quote': 1}") == 2


def test_quoted_comma_does_not_shift_columns_and_id_field_breaks_time_ties(
    spark, tmp_path
):
    time = "1970-01-01 00:00:00"
    (tmp_path / "in" / "coin").mkdir(parents=True)
    (tmp_path / "in" / "coin" / "a.csv").write_text(
        f'"a,b",ID,open_time,high_price,low_price\n"1,2",9,{time},4,2\n,"3","{time}","8","6"\n'
    )
    create_df(spark, TREE_NODES_SCHEMA, odd_data.tree_nodes()).write.parquet(
        str(tmp_path / "nodes")
    )
    options = ["--by-header", "--id-field", "ID", "--models", str(tmp_path / "nodes")]
    main(["extend", str(tmp_path / "in"), *options, "--output", str(tmp_path / "out")])
    extended_df = spark.read.parquet(str(tmp_path / "out"))
    assert_rows_equal(
        extended_df.filter("step = 0").select("row_no", "price"), [(1, 7), (2, 3)]
    )
    assert extended_df.count() == 6
    with pytest.raises(ValueError, match="by their header"):
        CsvFormat(id_field="id")


def test_rejects_file_with_unclosed_quote_in_header(spark):
    layouts_df = infer_file_layouts(
        landing(spark, {"a": ['"open_time,high_price,low_price']}), quoted=True
    )
    assert "not closed" in layouts_df.first().problem


@pytest.mark.parametrize("block_rows", [50_000, 5], ids=["short", "long"])
def test_parses_lines_once_and_materializes_only_features(
    spark, monkeypatch, caplog, block_rows
):
    def materialize_spy(df):
        materialized_columns.append(df.columns)
        return materialize(df)

    def count_read(text):
        reads.add(1)
        return text

    materialized_columns = []
    materialize = forecasting.materialize
    reads = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(forecasting, "materialize", materialize_spy)
    lines_df = landing(
        spark,
        {
            "long": [*UNQUOTED_LINES, "junk", line(1, "x")],
            "short": ["junk", line(1, 2)],
        },
    )
    lines_df = lines_df.withColumn(
        "line_text", F.udf(count_read).asNondeterministic()("line_text")
    )
    with spark_settings(spark, {settings.BLOCK_ROWS_KEY: block_rows}):
        features_df, _ = forecasting.build_features_from_csv(lines_df, CsvFormat())
    assert (features_df.count(), reads.value, materialized_columns) == (
        10,
        14,
        [features_df.columns],
    )
    assert "Skipped 3 bad lines: {'bad_number': 1, 'field_count': 2}" in caplog.text


def test_unmaterialized_scan_preserves_file_arrival_order(
    spark, tmp_path, either_limits
):
    for symbol, name, mtime in (("a", "1", 20), ("a", "2", 10), ("b", "1", 10)):
        (tmp_path / symbol).mkdir(exist_ok=True)
        file = tmp_path / symbol / f"{name}.csv"
        file.write_text("\n".join(line(i % 2, mtime + i) for i in range(90)))
        os.utime(file, (mtime, mtime))
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": 2_000}):
        scanned_df, materialized_df = (
            read(spark, str(tmp_path)) for read in (CsvFormat().read, read_landed_lines)
        )
        assert scanned_df.inputFiles() and not materialized_df.inputFiles()
        assert_tables_equal(
            *(
                forecasting.build_features_from_csv(df, CsvFormat())[0]
                for df in (scanned_df, materialized_df)
            )
        )


def test_counts_invalid_lines_when_none_are_valid(spark, caplog):
    features_df, _ = forecasting.build_features_from_csv(
        landing(spark, {"a": [enclosed(UNQUOTED_LINES[1])]}), EXPORT_FORMAT
    )
    assert (
        features_df.isEmpty() and "Skipped 1 bad lines: {'bad_time': 1}" in caplog.text
    )


def test_unmaterialized_scan_detects_headers_across_file_splits(
    spark, tmp_path, caplog
):
    time = "1970-01-01 00:00:00"
    wide_lines = ['"Low_Price",note,id,open_time,high_price']
    wide_lines += [
        f'{i},"open_time, {i}",{100 - i if i % 10 else ""},{time},{i}'
        for i in range(60)
    ]
    files = {
        "wide": [" " * 90] * 20
        + wide_lines[:30]
        + ["junk", wide_lines[0]]
        + wide_lines[30:],
        "narrow": ["id,open_time,high_price,low_price", f"1,{time},7,7"],
        "rejected": ["a title", *wide_lines],
    }
    for symbol, lines in files.items():
        (tmp_path / symbol).mkdir()
        (tmp_path / symbol / "a.csv").write_text("\n".join(lines))
    csv_format = CsvFormat(by_header=True, id_field="id")
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        scanned_df = csv_format.read(spark, str(tmp_path))
        features_df, _ = forecasting.build_features_from_csv(scanned_df, csv_format)
    prices = [i for i in range(59, 0, -1) if i % 10] + list(range(0, 60, 10))
    expected = [("narrow", 1, 7), *(("wide", *row) for row in enumerate(prices, 1))]
    assert_rows_equal(features_df.select("symbol", "row_no", "price"), expected)
    assert len(scanned_df.inputFiles()) == 3
    assert (
        "Skipped 1 bad lines" in caplog.text and "open_time is missing" in caplog.text
    )


@pytest.mark.parametrize(
    "block_rows, long_series", [(50_000, 0), (5, 1)], ids=["short", "long"]
)
def test_reading_by_header_scans_files_twice(spark, tmp_path, block_rows, long_series):
    def count_read(_):
        reads.add(1)
        return True

    reads = spark.sparkContext.accumulator(0)
    csv_format = CsvFormat(by_header=True)
    (tmp_path / "coin").mkdir()
    (tmp_path / "coin" / "a.csv").write_text("\n".join(map(enclosed, UNQUOTED_LINES)))
    lines_df = csv_format.read(spark, str(tmp_path))
    lines_df = lines_df.filter(
        F.udf(count_read, "boolean").asNondeterministic()("symbol")
    )
    with spark_settings(spark, {settings.BLOCK_ROWS_KEY: block_rows}):
        features_df, series = forecasting.build_features_from_csv(lines_df, csv_format)
    assert (features_df.count(), reads.value, len(series.long_keys)) == (
        9,
        2 * len(UNQUOTED_LINES),
        long_series,
    )


def test_header_pass_counts_match_full_scan_for_edge_case_lines(spark):
    # Synthetic lines with mixed and null symbols, null file names and text, and duplicate IDs.
    files = {
        "mixed": [
            ("z", UNQUOTED_LINES[0]),
            ("a", UNQUOTED_LINES[1]),
            ("a", UNQUOTED_LINES[2]),
            (None, UNQUOTED_LINES[3]),
            ("b", ""),
        ],
        None: [("a", None), (None, UNQUOTED_LINES[0]), (None, UNQUOTED_LINES[4])],
        "blank": [("b", None)],
    }
    rows = [
        (line_no, file_name, symbol, line_no, text)
        for file_name, lines in files.items()
        for line_no, (symbol, text) in enumerate(lines, 1)
    ]
    expected = [("a", 0), ("a", 60), (None, 120), (None, 180)]
    for num_copies, num_long_series in ((0, 0), (2, 2)):
        lines_df = create_df(spark, CANDLE_LINES_SCHEMA, rows * num_copies)
        with spark_settings(spark, {settings.BLOCK_ROWS_KEY: 4}):
            landing_zone = LandingZone(lines_df, CsvFormat(by_header=True))
            header_keys, scan_keys = (
                landing_zone.series().long_keys,
                LINE_SERIES.sized_by(lines_df).long_keys,
            )
        assert (
            sorted(header_keys) == sorted(scan_keys)
            and len(header_keys) == num_long_series
        )
        assert_rows_equal(
            landing_zone.prices.select("symbol", "time"), expected * num_copies
        )


def test_numbers_forecast_steps_without_rescanning_features(spark, monkeypatch):
    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().optimizedPlan())
        return materialize(df)

    plans, materialize = [], forecasting.materialize
    monkeypatch.setattr(forecasting, "materialize", materialize_spy)
    line_ids = {
        "long": range(HISTORY_ROWS + 3),
        "repeated": [1, 1, 0],
        "": [0],
        None: [0, 1],
    }
    rows = [
        (i, "a", symbol, i, line(i % 10, 5))
        for symbol, ids in line_ids.items()
        for i in ids
    ]
    nodes_df = create_df(spark, TREE_NODES_SCHEMA, odd_data.tree_nodes())
    extended_df = forecasting.extend_with_stored_model(
        create_df(spark, CANDLE_LINES_SCHEMA, rows), nodes_df, steps=2
    )
    non_null_symbols = ("long", "repeated", "")
    expected = [
        (symbol, step, len(line_ids[symbol]) + step)
        for symbol in non_null_symbols
        for step in (1, 2)
    ]
    assert_rows_equal(
        extended_df.filter("step > 0").select("symbol", "step", "row_no"), expected
    )
    assert extended_df.filter("step = 0").count() == len(rows)
    assert plans[-1].collectLeaves().size() == 1


def test_header_detection_ignores_ascii_case_without_per_line_regex(spark):
    # Synthetic headers. The dotted capital I (U+0130) is not an ASCII letter.
    files = {
        "upper": [None, " ", "É,LOW_PRICE,High_Price,OPEN_TIME", UNQUOTED_LINES[0]],
        "dotted": ["OPEN_TİME,high_price,low_price"],
        "blank": [None, ""],
    }
    layouts_df = infer_file_layouts(landing(spark, files))
    expected = [
        ("upper", None),
        ("dotted", "open_time is missing"),
        ("blank", "there is no header"),
    ]
    assert_rows_equal(layouts_df.select("file_name", "problem"), expected)
    assert layouts_df.filter("problem IS NULL").first().places == [3, 2, 1]
    from_materialized_df = infer_file_layouts(
        forecasting.materialize(landing(spark, files))
    )
    assert (
        "RLIKE"
        not in from_materialized_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .upper()
    )
