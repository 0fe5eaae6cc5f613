"""DuckDB reference SQL for the queries in `plans.features`."""

from pricecast.plans.shared_sql import (
    SYMBOL_WINDOW,
    FEATURES,
    LINES_CTE,
    MOVING_AVG_COLUMNS_SQL,
    PRICES_CTE,
    TRADED_MINUTES_CTE,
    trailing_means_sql,
    seconds,
)
from pricecast.schemas import MOVING_AVG_COLUMNS, WINDOW_SIZES

_TAILS_CTE = f"""{PRICES_CTE}, tails AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY time DESC, candle_id DESC)::INT AS recency
    FROM prices
)"""

PRICE_FEATURES = f"WITH {FEATURES} FROM features"

LEAK_FREE_FEATURES = f"WITH {PRICES_CTE} SELECT *, {trailing_means_sql(SYMBOL_WINDOW, end=1)} FROM prices"

SAME_TIME_MEANS = f"""
WITH {PRICES_CTE} SELECT *, {trailing_means_sql("PARTITION BY symbol, time ORDER BY candle_id")} FROM prices"""

_TIME_WINDOW_MEAN_EXPRS = ", ".join(
    f"avg(price) OVER (PARTITION BY symbol ORDER BY time RANGE {60 * size - 1} PRECEDING) "
    f"AS avg_of_last_{size}_minutes"
    for size in WINDOW_SIZES
)
CLOCK_WINDOW_MEANS = (
    f"WITH {PRICES_CTE} SELECT *, {_TIME_WINDOW_MEAN_EXPRS} FROM prices"
)

SINGLE_SERIES_MOVING_AVERAGES = f"""
SELECT tick_id, {seconds("tick_time")} AS time, price, {trailing_means_sql("ORDER BY tick_time, tick_id")}
FROM index_ticks WHERE tick_time IS NOT NULL"""

TRADES_TO_FEATURES = f"""
WITH {TRADED_MINUTES_CTE}
SELECT *, {trailing_means_sql("PARTITION BY symbol ORDER BY time")}
FROM (SELECT symbol, time, (high_price + low_price) / 2 AS price FROM minutes)"""

TRAINING_SET = f"""
WITH {FEATURES}
SELECT candle_id, symbol, [time::DOUBLE, {MOVING_AVG_COLUMNS_SQL}] AS features, price
FROM features WHERE price IS NOT NULL"""

LATEST_CANDLE = f"""
WITH {_TAILS_CTE}
SELECT symbol, candle_id, time, price, max(time) OVER () - time AS seconds_behind
FROM tails WHERE recency = 1"""

LATEST_PRICES_TAIL = f"""
WITH {_TAILS_CTE} SELECT symbol, recency, candle_id, time, price FROM tails WHERE recency <= 10000"""

_TAIL_MEAN_EXPRS = ", ".join(
    f"avg(price) FILTER (recency <= {size}) AS {name}"
    for size, name in zip(WINDOW_SIZES, MOVING_AVG_COLUMNS)
)
NEXT_FEATURE_ROW = f"""
WITH {_TAILS_CTE} SELECT symbol, max(time) + 60 AS time, {_TAIL_MEAN_EXPRS} FROM tails GROUP BY symbol"""

SERIES_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY tick_time DESC, tick_id DESC)::INT AS recency, series.*
FROM ({SINGLE_SERIES_MOVING_AVERAGES}) series JOIN index_ticks USING (tick_id)
QUALIFY recency <= 10"""

INCREMENTAL_FEATURE_REFRESH = f"""
WITH {PRICES_CTE}, {LINES_CTE}, arrivals AS (
    SELECT symbol, {seconds("open_time")} AS time, (high_price + low_price) / 2 AS price FROM good
    QUALIFY line_id = max(line_id) OVER (PARTITION BY symbol, time)
), combined AS (
    SELECT *, false AS added FROM prices UNION ALL BY NAME
    SELECT *, true AS added FROM arrivals ANTI JOIN prices USING (symbol, time)
)
SELECT symbol, row_number() OVER ({SYMBOL_WINDOW}) AS row_no, time, added, price, {trailing_means_sql(SYMBOL_WINDOW)}
FROM combined QUALIFY time >= min(time) FILTER (added) OVER (PARTITION BY symbol)"""

MOVING_AVERAGE_CROSSOVERS = f"""
WITH {FEATURES}, sided AS (
    SELECT candle_id, symbol, time, CASE
        WHEN {MOVING_AVG_COLUMNS[0]} - {MOVING_AVG_COLUMNS[1]} > 0.0001 * abs({MOVING_AVG_COLUMNS[1]}) THEN 'up'
        WHEN {MOVING_AVG_COLUMNS[1]} - {MOVING_AVG_COLUMNS[0]} > 0.0001 * abs({MOVING_AVG_COLUMNS[1]}) THEN 'down' END AS direction,
        {MOVING_AVG_COLUMNS[0]}, {MOVING_AVG_COLUMNS[1]}
    FROM features
)
FROM sided WHERE direction IS NOT NULL QUALIFY direction <> lag(direction) OVER ({SYMBOL_WINDOW})"""
