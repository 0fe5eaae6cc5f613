"""Test trailing moving averages on inputs small or regular enough to verify by hand."""

import pytest
from pyspark.sql import functions as F

from pricecast import settings
from pricecast.operators.features import build_candle_features
from pricecast.operators.means import with_time_window_means, with_trailing_means
from pricecast.operators.series import Series
from pricecast.schemas import MOVING_AVG_COLUMNS, WINDOW_SIZES
from tests import brute_force
from tests.odd_data import from_epoch_seconds
from tests.support import assert_rows_equal, create_df, spark_settings

SINGLE_SERIES = Series(by=(), order=("time", "id"))
SCHEMA = "time bigint, id bigint, price double"


def compute_means(spark, prices: list, window_size: int, **options) -> list:
    df = create_df(
        spark, SCHEMA, [(60 * i, i, price) for i, price in enumerate(prices)]
    )
    result_df = with_trailing_means(df, SINGLE_SERIES, [window_size], **options)
    return [row[-1] for row in result_df.orderBy("id").collect()]


def test_moving_averages_of_three_candles(spark):
    prices = {1502946000: 4261.48, 1502946060: 4261.48, 1502946120: 4280.56}
    candles_df = create_df(
        spark,
        "candle_id bigint, symbol string, open_time timestamp, high_price double, low_price double",
        [
            (time, "A", from_epoch_seconds(time), price, price)
            for time, price in prices.items()
        ],
    )
    expected = zip(prices, [4261.48, 4261.48, 4267.84])
    assert_rows_equal(
        build_candle_features(candles_df).select("time", *MOVING_AVG_COLUMNS),
        [(t, m, m, m) for t, m in expected],
    )


def test_null_price_counts_toward_window_size(spark):
    assert compute_means(spark, [10.0, None, None, 40.0], 2) == [10, 10, None, 40]


def test_window_can_exclude_current_row(spark):
    assert compute_means(spark, [10.0, 20.0, 30.0], 2, include_current=False) == [
        None,
        10,
        15,
    ]


def test_window_breaks_ties_by_id_and_respects_partition_key(spark):
    df = create_df(spark, SCHEMA, [(0, 2, 30.0), (60, 3, 50.0), (0, 1, 10.0)])
    for series, expected in (
        (SINGLE_SERIES, [10, 20, 40]),
        (Series(("time",), ("id",)), [10, 20, 50]),
    ):
        result_df = with_trailing_means(df, series, [2]).orderBy("id")
        assert [row[-1] for row in result_df.collect()] == expected


@pytest.mark.parametrize("spike", [1e12, -1e30, 1e300])
def test_spike_causes_no_precision_loss_after_leaving_window(spark, spike):
    prices = [1e-4 + 1e-7 * i for i in range(60)]
    prices[5] = spike
    expected = [brute_force.mean(prices[max(i - 2, 0) : i + 1]) for i in range(60)]
    assert compute_means(spark, prices, 3) == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("block_rows", [3_000, 12_000])
def test_moving_averages_of_linear_series_across_block_boundaries(spark, block_rows):
    linear_df = spark.range(1, 25_001).selectExpr(
        "id * 60 AS time", "id", "double(id) AS price"
    )
    mismatch_sql = " OR ".join(
        f"{name} <> (greatest(1, id - {size} + 1) + id) / 2"
        for name, size in zip(MOVING_AVG_COLUMNS, WINDOW_SIZES)
    )
    with spark_settings(spark, {settings.BLOCK_ROWS_KEY: block_rows}):
        result_df = with_trailing_means(linear_df, SINGLE_SERIES)
        counts_df = result_df.agg(
            F.count(MOVING_AVG_COLUMNS[2]),
            F.count_if(F.expr(f"{mismatch_sql} OR row_no <> id")),
        )
        assert tuple(counts_df.first()) == (25_000, 0)


def test_time_windows_exclude_lower_bound_and_include_tied_timestamps(spark):
    rows = [
        (-120, 0, 1.0),
        (-1, 1, 3.0),
        (0, 2, 5.0),
        (0, 3, None),
        (0, 4, 10.0),
        (9_000, 5, None),
    ]
    result_df = with_time_window_means(
        create_df(spark, SCHEMA, rows), SINGLE_SERIES, [2]
    )
    expected_means = [1.0, 2.0, 6.0, 6.0, 6.0, None]
    assert_rows_equal(
        result_df, [(*row, mean) for row, mean in zip(rows, expected_means)]
    )


def test_window_sizes_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        compute_means(spark, [1.0], 0)
