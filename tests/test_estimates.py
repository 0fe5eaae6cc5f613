"""Approximate quantiles and distinct counts stay within their error bounds."""

from collections import defaultdict

import numpy as np
import pytest

from pricecast.operators.accuracy import with_prediction_intervals
from pricecast.plans import (
    accuracy,
    candles,
    features,
    features_sql,
    forecasts,
    messages,
)
from pricecast.plans.shared_sql import ACTUALS_CTE
from pricecast.schemas import FEATURES
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    data_dir,
    create_df,
    to_sorted_rows,
    run_sql,
    read_input_rows,
)


@pytest.fixture(params=["provided", "odd", "empty"])
def folder(request, odd_dir, empty_dir) -> str:
    return {"provided": data_dir("sf0.1"), "odd": odd_dir, "empty": empty_dir}[
        request.param
    ]


def assert_within_rank_error(
    values, estimates, probabilities, relative_error: float
) -> None:
    """Assert that each estimate is one of `values` and within `relative_error` of its target rank."""
    values = np.sort(np.asarray(values, dtype=float))
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        epsilon = 1e-12 * abs(estimate)
        min_rank = np.searchsorted(values, estimate - epsilon, "left") + 1
        max_rank = np.searchsorted(values, estimate + epsilon, "right")
        tolerance = relative_error * len(values) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= probability * len(values)
            <= max_rank + tolerance
        )


def test_price_quantiles(spark, folder):
    sql = """SELECT symbol, list((high_price + low_price) / 2) FROM candles
        WHERE high_price + low_price IS NOT NULL GROUP BY symbol"""
    prices_by_symbol = dict(to_sorted_rows(run_sql(sql, folder)))
    report = to_sorted_rows(candles.price_quantiles(spark, folder))
    assert {row[0] for row in report} == set(prices_by_symbol)
    for symbol, count, min_price, *estimates, max_price in report:
        prices = prices_by_symbol[symbol]
        assert (count, min_price, max_price) == (len(prices), min(prices), max(prices))
        assert_within_rank_error(prices, estimates, [0.01, 0.5, 0.99], 0.001)


def test_feature_quantiles(spark, folder):
    sql = f"FROM ({features_sql.SINGLE_SERIES_MOVING_AVERAGES}) WHERE price IS NOT NULL"
    table = run_sql(sql, folder)
    report = sorted(to_sorted_rows(features.feature_quantiles(spark, folder)))
    percentiles = range(1, 100) if table.num_rows else []
    assert [row[:3] for row in report] == [
        (i, p, table.num_rows) for i in range(4) for p in percentiles
    ]
    for i, name in enumerate(FEATURES):
        estimates = [row[3] for row in report if row[0] == i]
        assert_within_rank_error(
            table[name].to_numpy(), estimates, [p / 100 for p in percentiles], 0.001
        )


def test_forecast_error_quantiles(spark, folder):
    sql = f"""WITH {ACTUALS_CTE}
        SELECT model_name, step, list(abs(prediction - actual) / actual)
        FROM (SELECT DISTINCT *, target_time AS time FROM past_forecasts)
        JOIN actuals USING (symbol, time) WHERE actual > 0 AND prediction IS NOT NULL GROUP BY ALL"""
    errors = {row[:2]: row[2] for row in to_sorted_rows(run_sql(sql, folder))}
    report = {
        row[:2]: row[2:]
        for row in to_sorted_rows(accuracy.forecast_error_quantiles(spark, folder))
    }
    assert report.keys() == errors.keys()
    for group, (count, *estimates) in report.items():
        assert count == len(errors[group])
        assert_within_rank_error(errors[group], estimates, [0.5, 0.9, 0.99], 0.005)


def test_prediction_intervals_match_backtest_error_quantiles(spark, folder):
    relative_errors = defaultdict(list)
    for symbol, _, step, _, prediction, actual in to_sorted_rows(
        forecasts.forecast_backtest(spark, folder)
    ):
        if actual is not None and prediction != 0:
            relative_errors[symbol, step].append(
                (actual - prediction) / abs(prediction)
            )
    report = to_sorted_rows(forecasts.forecast_intervals(spark, folder))
    forecast_df = forecasts.recursive_forecast(spark, folder).filter(
        "model_name = 'shallow'"
    )
    assert_rows_equal(
        forecast_df.select("symbol", "step", "time", "prediction"),
        [row[:4] for row in report],
    )
    for symbol, step, _, prediction, lower, upper, count in report:
        errors = relative_errors[symbol, step]
        assert count == len(errors) and (lower is None) == (upper is None) == (
            not errors
        )
        if errors:
            prices = [prediction + abs(prediction) * error for error in errors]
            assert_within_rank_error(prices, [lower, upper], [0.05, 0.95], 0.001)


def test_prediction_intervals_reach_target_coverage_on_holdout(spark):
    rng = np.random.default_rng(0)
    calibration, holdout = (-50 + rng.normal(5, 2, 5_000) for _ in range(2))
    schema = "step int, prediction double, actual double"
    outcomes_df = create_df(
        spark, schema, [(1, -50.0, actual) for actual in calibration] + [(1, 0.0, 1.0)]
    )
    forecast_df = create_df(
        spark, "step int, prediction double", [(1, -50.0), (2, 7.0)]
    )
    calibrated, uncalibrated = sorted(
        to_sorted_rows(
            with_prediction_intervals(forecast_df, outcomes_df, (), coverage=0.8)
        )
    )
    assert np.mean(
        (calibrated[2] <= holdout) & (holdout <= calibrated[3])
    ) == pytest.approx(0.8, abs=0.03)
    assert uncalibrated == (2, 7.0, None, None, 0)


def test_distinct_counts(spark, folder):
    keys_by_day = defaultdict(list)
    for record in read_input_rows(folder, "topic_records"):
        key = brute_force.decode(record["msg_value"])[:2]
        if record["topic"] == "prediction" and None not in key:
            keys_by_day[record["msg_time"].date()].append(key)
    report = {
        row[0]: row[1:]
        for row in to_sorted_rows(messages.index_distinct_counts(spark, folder))
    }
    assert report.keys() == keys_by_day.keys()
    for day, (record_count, distinct_symbols, distinct_keys) in report.items():
        assert record_count == len(keys_by_day[day])
        assert distinct_symbols == pytest.approx(
            len({symbol for symbol, _ in keys_by_day[day]}), rel=0.05, abs=2
        )
        assert distinct_keys == pytest.approx(
            len(set(keys_by_day[day])), rel=0.05, abs=2
        )
