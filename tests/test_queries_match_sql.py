"""Every query with reference SQL returns the same rows as that SQL does in DuckDB."""

import pytest

from pricecast.plans.catalog import get_named_queries, get_reference_sql
from tests.support import assert_tables_equal, data_dir, run_sql

QUERIES = {
    name: query
    for name, query in get_named_queries().items()
    if get_reference_sql(query)
}

# These queries need a series long enough to fill the largest window.
WIDE_WINDOW_QUERIES = [
    "price_features",
    "leak_free_features",
    "clock_window_means",
    "single_series_moving_averages",
    "latest_prices_tail",
    "next_feature_row",
    "incremental_feature_refresh",
    "recursive_forecast",
    "forecast_backtest",
]


def assert_query_matches_sql(spark, name: str, input_dir: str) -> None:
    query = QUERIES[name]
    assert_tables_equal(
        query(spark, input_dir), run_sql(get_reference_sql(query), input_dir)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_provided_data(spark, name):
    assert_query_matches_sql(
        spark, name, data_dir("sf0.1" if name in WIDE_WINDOW_QUERIES else "sf0.01")
    )


@pytest.mark.parametrize("name", QUERIES)
def test_edge_case_data_with_long_series_split_into_blocks(
    spark, name, odd_dir, tiny_limits
):
    assert_query_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(spark, name, empty_dir):
    assert_query_matches_sql(spark, name, empty_dir)
