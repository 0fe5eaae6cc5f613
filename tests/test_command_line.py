"""End-to-end CLI tests, from CSV input files to rows in the prediction index."""

import pytest

from pricecast.__main__ import main
from pricecast.schemas import CANDLE_FIELDS
from pricecast.streaming.predictions import PredictionIndexJob
from tests.support import assert_rows_equal


@pytest.fixture
def candle_file(tmp_path) -> str:
    lines = [",".join(CANDLE_FIELDS), "not a candle"]
    lines += [
        f"1970-01-01 00:0{minute}:00,5,6,4,5,1,,1,1,1,1,5,5,5,0" for minute in range(3)
    ]
    csv_path = tmp_path / "coin" / "candles.csv"
    csv_path.parent.mkdir()
    csv_path.write_text("\n".join(lines))
    return str(csv_path)


def test_publish_then_index(spark, tmp_path, candle_file):
    topic_args = ["--topic-folder", str(tmp_path / "topics"), "--topic", "prices"]
    main(["publish", candle_file, "--steps", "2", "--interval", "30", *topic_args])
    main(["index", str(tmp_path / "index"), *topic_args])
    indexed_df = PredictionIndexJob(spark, str(tmp_path / "index")).result()
    assert_rows_equal(
        indexed_df.select("symbol", "time", "prediction"),
        [("coin", 150, 5), ("coin", 180, 5)],
    )


def test_extend(spark, tmp_path, candle_file):
    main(["extend", candle_file, "--output", str(tmp_path / "out")])
    extended_df = spark.read.parquet(str(tmp_path / "out")).select(
        "row_no", "step", "time", "price"
    )
    assert_rows_equal(
        extended_df, [(i + 1, max(i - 2, 0), 60 * i, 5) for i in range(7)]
    )


def test_list_and_query(spark, odd_dir, capsys):
    main(["list"])
    assert "latest_candle: Each symbol's newest candle" in capsys.readouterr().out
    main(["query", "latest_candle", odd_dir])
    assert "seconds_behind" in capsys.readouterr().out
