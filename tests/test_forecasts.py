"""Test recursive forecasts against hand-computed values and a brute-force reference."""

import random

import pytest

from pricecast.models.trees import build_ensembles
from pricecast.operators.forecasts import (
    Horizon,
    run_backtest,
    forecast,
    forecast_moving_average,
)
from pricecast.operators.series import Series
from pricecast.schemas import TREE_NODES_SCHEMA
from tests import brute_force
from tests.odd_data import make_arrow_table, make_stump
from tests.support import assert_rows_equal, create_df

SINGLE_SERIES = Series(by=(), order=("time",))
NODES = [
    *make_stump("m", 0, 1.0, (1, 50.0), (72.0, 28.0)),
    *make_stump("m", 1, 0.5, (2, 50.0), (4.0, -4.0)),
    *make_stump("m", 2, 0.25, (3, 50.0), (2.0, -2.0)),
    *make_stump("m", 3, 0.25, (0, 1705363200.0), (-1.0, 1.0)),
]
MODELS = build_ensembles(make_arrow_table(TREE_NODES_SCHEMA, NODES))


def predict(features: list) -> float:
    return brute_force.predict_from_nodes([node[1:] for node in NODES], features)


def history(spark, prices: list, interval_seconds: int = 60):
    return create_df(
        spark,
        "time bigint, price double",
        [(interval_seconds * i, p) for i, p in enumerate(prices)],
    )


def make_noisy_prices(count: int) -> list:
    rng = random.Random(count)
    return [rng.choice([rng.uniform(30, 70)] * 5 + [None]) for _ in range(count)]


def test_each_prediction_feeds_the_next_step(spark):
    forecast_df = forecast(
        history(spark, [40.0]), SINGLE_SERIES, MODELS, Horizon(steps=3)
    )
    expected = [(1, 60, 40, 74.25), (2, 120, 57.125, 25.25), (3, 180, 46.5, 74.25)]
    assert_rows_equal(
        forecast_df,
        [
            ("m", step, time, avg, avg, avg, value)
            for step, time, avg, value in expected
        ],
    )


@pytest.mark.parametrize(("rows", "steps"), [(95, 20), (10_050, 130)])
def test_forecast_handles_full_windows_and_horizons_longer_than_a_window(
    spark, rows, steps
):
    prices = make_noisy_prices(rows)
    forecast_df = forecast(
        history(spark, prices),
        SINGLE_SERIES,
        MODELS,
        Horizon(steps, interval=30, stride=45),
    )
    times = [60 * (rows - 1) + 30 + 45 * i for i in range(steps)]
    assert_rows_equal(
        forecast_df.drop("model_name"),
        brute_force.forecast_recursively(prices, times, predict),
    )


@pytest.mark.parametrize(
    ("prices", "steps"), [([], 0), ([5.0] + [None] * 100, 0), ([5.0] + [None] * 99, 4)]
)
def test_forecast_requires_non_null_price_in_latest_100_rows(spark, prices, steps):
    assert (
        forecast(history(spark, prices), SINGLE_SERIES, MODELS, Horizon(4)).count()
        == steps
    )
    assert (
        forecast_moving_average(
            history(spark, prices), SINGLE_SERIES, Horizon(4)
        ).count()
        == steps
    )


def test_moving_average_forecast_with_stride_of_two_intervals(spark):
    forecast_df = forecast_moving_average(
        history(spark, [10.0, 20.0]), SINGLE_SERIES, Horizon(3, stride=120), width=2
    )
    assert_rows_equal(forecast_df, [(1, 120, 15.0), (2, 240, 17.5), (3, 360, 16.25)])


def test_backtest_has_no_lookahead_bias(spark, either_limits):
    prices = make_noisy_prices(450)
    prices[120:260] = [None] * 140
    expected = []
    for end in [*range(6, 450, 6), 450]:
        origin = 600 * (end - 1)
        if brute_force.mean(prices[:end][-100:]) is not None:
            steps = brute_force.forecast_recursively(
                prices[:end], [origin + 60, origin + 120], predict
            )
            expected += [(origin, step, time, value) for step, time, *_, value in steps]
    assert_rows_equal(
        run_backtest(
            history(spark, prices, 600), SINGLE_SERIES, MODELS["m"], Horizon(2)
        ),
        expected,
    )


def test_horizon_rejects_zero_steps():
    with pytest.raises(ValueError, match="positive"):
        Horizon(steps=0)
