"""Exports are atomic for readers after a crash at any step, and the next export cleans up."""

from itertools import count

import pytest

from pricecast.schemas import CANDLE_FIELDS, CANDLE_LINES_SCHEMA
from pricecast.sources import swaps
from pricecast.sources.candle_csv import CandleExport, parse_lines, scan_raw_lines
from pricecast.sources.scratch import materialize
from tests.support import assert_rows_equal, create_df

OLD = [("A", 1.0), ("B", 1.0)]
NEW = [("B", 2.0), ("C", 2.0)]
NEWEST = [("D", 3.0)]

# Create the marker, move two old directories out, move the marker, move two new ones in, move the marker again.
NUM_SWAP_STEPS = 7


class Stopped(Exception):
    """Raised to simulate a process crash."""


@pytest.fixture(scope="module")
def candles(spark):
    """Return candles for three exports, each with a different price."""
    rows = [
        (
            i,
            "f.csv",
            symbol,
            i,
            f"2025-01-01 00:00:00,{price}" + "," * (len(CANDLE_FIELDS) - 2),
        )
        for i, (symbol, price) in enumerate(OLD + NEW + NEWEST)
    ]
    return materialize(
        parse_lines(create_df(spark, CANDLE_LINES_SCHEMA, rows)).coalesce(1)
    )


def assert_export_contents(export: CandleExport, expected: list[tuple]) -> None:
    assert_rows_equal(export.read().select("symbol", "open_price"), expected)
    lines_df = scan_raw_lines(export.spark, export.path).filter(
        "line_text LIKE '2025%'"
    )
    assert_rows_equal(
        lines_df.selectExpr("symbol", "double(split_part(line_text, ',', 2)) AS price"),
        expected,
    )


@pytest.mark.parametrize("steps_done", range(NUM_SWAP_STEPS))
def test_export_is_atomic_when_interrupted_at_any_step(
    spark, tmp_path, monkeypatch, candles, steps_done
):
    def inject_failure(operation):
        def wrapper(*args):
            if next(step_counter) == steps_done:
                raise Stopped()
            operation(*args)

        return wrapper

    export = CandleExport(spark, str(tmp_path))
    step_counter = count()
    export.write(candles.filter("open_price = 1"))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        for name in ("create_marker", "move"):
            patch.setattr(swaps, name, inject_failure(getattr(swaps, name)))
        export.write(candles.filter("open_price = 2"))
    assert_export_contents(export, NEW if steps_done else OLD)

    export.write(candles.filter("open_price = 3"))
    assert_export_contents(export, NEWEST)
    assert [directory.name for directory in tmp_path.glob("symbol=*")] == ["symbol=D"]
    assert swaps.get_committed_paths(spark, export.path) == [export.path]


def test_scan_accepts_file_glob_and_directory_paths(spark, tmp_path):
    (tmp_path / "day.csv").write_text("one line\n")
    for path in (tmp_path / "day.csv", tmp_path / "*.csv", tmp_path):
        assert scan_raw_lines(spark, str(path)).count() == 1
