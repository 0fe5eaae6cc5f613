"""DuckDB SQL equivalents of the queries in `plans.training` that need no trained model."""

from pricecast.plans.features_sql import LEAK_FREE_FEATURES
from pricecast.plans.shared_sql import SYMBOL_WINDOW

PRICE_RANGE_DRIFT = f"""
WITH usable AS (
    SELECT *, row_number() OVER ({SYMBOL_WINDOW}) <= 4 * count(*) OVER (PARTITION BY symbol) // 5 AS older
    FROM ({LEAK_FREE_FEATURES}) WHERE price IS NOT NULL AND avg_of_last_100_price IS NOT NULL
), ranges AS (
    SELECT symbol, min(price) AS lowest_trained, max(price) AS highest_trained
    FROM usable WHERE older GROUP BY symbol
)
SELECT ranges.*, count(*) AS test_rows, count(*) FILTER (price < lowest_trained) AS below_range,
    count(*) FILTER (price > highest_trained) AS above_range
FROM usable JOIN ranges USING (symbol) WHERE NOT older GROUP BY ALL"""
