"""Tests that archive repair keeps valid candles, rebuilds the rest from trades and quarantines dropped rows."""

from pyspark.sql import functions as F

from pricecast.__main__ import main
from pricecast.jobs.repair import ArchiveRepair, first_violated_rule, repair_candles
from pricecast.operators.candles import with_candle_times
from pricecast.schemas import CANDLES_SCHEMA, OHLCV, TRADES_SCHEMA
from pricecast.sources.datasets import read_table
from tests.odd_data import from_epoch_seconds
from tests.support import assert_rows_equal, assert_tables_equal, create_df

VALID_OHLCV = (2.0, 3.0, 1.0, 3.0, 0.0)
INVALID_OHLCV = {
    "missing_price": (2.0, 3.0, 1.0, None, 1.0),
    "missing_volume": (2.0, 3.0, 1.0, 2.0, None),
    "low_not_positive": (2.0, 3.0, 0.0, 2.0, 1.0),
    "high_below_low": (2.0, 1.0, 3.0, 2.0, 1.0),
    "open_out_of_range": (4.0, 3.0, 1.0, 2.0, 1.0),
    "close_out_of_range": (2.0, 3.0, 1.0, 0.5, 1.0),
    "negative_volume": (2.0, 3.0, 1.0, 2.0, -1.0),
}


def make_candle(
    candle_id: int, epoch_seconds: int | None, ohlcv: tuple, symbol: str = "A"
) -> tuple:
    return (
        candle_id,
        symbol,
        None if epoch_seconds is None else from_epoch_seconds(epoch_seconds),
        *ohlcv,
        *[None] * 9,
    )


def test_repairs_minutes_from_trades_and_quarantines_invalid_candles(spark, tmp_path):
    candles = [
        make_candle(1, 0, (9.0,) * 5),
        make_candle(2, 59, VALID_OHLCV),
        make_candle(3, 0, INVALID_OHLCV["high_below_low"]),
        make_candle(4, None, VALID_OHLCV),
        *(
            make_candle(10 + i, 60 + 120 * (i % 2), ohlcv)
            for i, ohlcv in enumerate(INVALID_OHLCV.values())
        ),
    ]
    trades = [
        (1, "A", 5, 50.0),
        (3, "A", 70, 6.0),
        (2, "A", 70, 7.0),
        (2, "A", 70, 7.0),
        (4, "A", 61, 5.0),
    ]
    trades += [(5, "a", 0, 8.0), (6, "A", 180, 0.0)]
    trade_rows = [
        (trade_id, symbol, from_epoch_seconds(time), price, 2.0, None)
        for trade_id, symbol, time, price in trades
    ]
    job = ArchiveRepair(spark, str(tmp_path))
    for _ in range(2):
        assert_rows_equal(
            job.run(
                create_df(spark, CANDLES_SCHEMA, candles),
                create_df(spark, TRADES_SCHEMA, trade_rows),
            ),
            [
                ("A", 0, 2, *VALID_OHLCV, "kept"),
                ("A", 60, None, 5.0, 7.0, 5.0, 6.0, 6.0, "rebuilt"),
                ("a", 0, None, 8.0, 8.0, 8.0, 8.0, 2.0, "added"),
            ],
        )
        expected_reasons = [
            (3, "high_below_low"),
            (4, "no_time"),
            *enumerate(INVALID_OHLCV, start=10),
        ]
        assert_rows_equal(
            job.quarantine.read().select("candle_id", "reason"), expected_reasons
        )


def test_repair_is_idempotent_for_ohlcv(spark, tmp_path, odd_dir, capsys):
    main(["repair", odd_dir, str(tmp_path)])
    assert "kept" in capsys.readouterr().out
    repaired_df = with_candle_times(ArchiveRepair(spark, str(tmp_path)).candles.read())
    assert repaired_df.filter(first_violated_rule().isNotNull()).isEmpty()
    rerun_df = repair_candles(
        repaired_df.withColumn("candle_id", F.lit(0)),
        read_table(spark, odd_dir, "trades"),
    )
    assert_tables_equal(
        *(df.select("symbol", "time", *OHLCV) for df in (rerun_df, repaired_df))
    )
