"""Tests that archive comparisons use predicate pushdown to scan only the required time range."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.operators.candles import filter_by_open_time_range
from pricecast.plans import accuracy, candles
from tests.support import assert_rows_equal, create_df, spark_settings

MILLIS = [-1_000, 9_999, 10_000, 20_999, 21_000, None]


def get_pushed_time_filters(df: DataFrame) -> set[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return set(re.findall(r"(GreaterThanOrEqual|LessThan)\(open_time,", plan))


@pytest.mark.parametrize(
    "seconds, from_the_start, expected",
    [
        ([20, None, 10], False, [10_000, 20_999]),
        ([20, 10], True, [-1_000, 9_999, 10_000, 20_999]),
        ([-(2**63), 9], False, [-1_000, 9_999]),
        ([21, 2**63 - 1], False, [21_000]),
        ([None], False, []),
        ([], True, []),
    ],
)
def test_bounds_cover_whole_seconds(spark, seconds, from_the_start, expected):
    archive_df = create_df(spark, "millis bigint", [(millis,) for millis in MILLIS])
    archive_df = archive_df.withColumn("open_time", F.timestamp_millis("millis"))
    required_times_df = create_df(
        spark, "time bigint", [(second,) for second in seconds]
    )
    time_col = F.col("time")
    filtered_df = filter_by_open_time_range(
        archive_df, required_times_df, None if from_the_start else time_col, time_col
    )
    assert_rows_equal(filtered_df.select("millis"), [(millis,) for millis in expected])


@pytest.mark.parametrize(
    "query",
    [
        accuracy.forecast_rmse,
        accuracy.forecast_error_quantiles,
        accuracy.published_forecast_accuracy,
        candles.trade_candle_reconciliation,
    ],
)
def test_both_time_bounds_are_pushed_down(spark, odd_dir, query):
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": 2_000}):
        assert get_pushed_time_filters(query(spark, odd_dir)) == {
            "GreaterThanOrEqual",
            "LessThan",
        }
