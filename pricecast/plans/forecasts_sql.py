"""DuckDB SQL reference queries for `plans.forecasts`."""

from pricecast.plans.shared_sql import (
    ACTUALS_CTE,
    SYMBOL_WINDOW,
    FEATURES,
    IN_LEAF_PREDICATE,
    LEAVES_CTE,
    LINES_CTE,
    MOVING_AVG_COLUMNS_SQL,
    PRICES_CTE,
    recursive_forecast_cte,
    trailing_means_sql,
    seconds,
    utc_date_sql,
)

_HISTORIES_CTE = """histories AS (
    SELECT symbol, max(time) AS origin_time, list(price ORDER BY time, candle_id) AS history
    FROM prices GROUP BY symbol
)"""

SCORE_STORED_MODELS = f"""
WITH RECURSIVE {FEATURES}, {LEAVES_CTE}
SELECT model_name, candle_id, symbol, time, price, sum(share) AS prediction
FROM features JOIN leaves ON {IN_LEAF_PREDICATE} GROUP BY ALL"""

STORED_MODEL_RMSE_BY_ROUND = f"""
WITH RECURSIVE {FEATURES}, {LEAVES_CTE}, errors AS (
    SELECT model_name, tree_no,
        sum(share) OVER (PARTITION BY model_name, candle_id ORDER BY tree_no) - price AS error
    FROM features JOIN leaves ON {IN_LEAF_PREDICATE} WHERE price IS NOT NULL
)
SELECT model_name, tree_no, count(error) AS row_count, sqrt(avg(error * error)) AS rmse
FROM (SELECT DISTINCT model_name, tree_no FROM tree_nodes) LEFT JOIN errors USING (model_name, tree_no)
GROUP BY ALL"""

RECURSIVE_FORECAST = f"""
WITH RECURSIVE {PRICES_CTE}, {LEAVES_CTE}, {_HISTORIES_CTE}, origins AS (
    SELECT unnest((SELECT list(DISTINCT model_name) FROM tree_nodes)) AS model_name, * FROM histories
), {recursive_forecast_cte(20)}
SELECT model_name, symbol, step, time, {MOVING_AVG_COLUMNS_SQL}, prediction FROM rolled"""

MEAN_FORECAST = f"""
WITH RECURSIVE {PRICES_CTE}, {_HISTORIES_CTE}, rolling AS (
    SELECT symbol, origin_time, 0 AS step, history FROM histories
    UNION ALL
    SELECT symbol, origin_time, step + 1,
        list_append(history, list_avg(history[greatest(len(history) - 99, 1):]))
    FROM rolling WHERE step < 20
)
SELECT symbol, step, origin_time + 60 * (2 * step - 1) AS time, history[-1] AS price
FROM rolling WHERE step > 0 AND price IS NOT NULL"""

FORECAST_BACKTEST = f"""
WITH RECURSIVE {ACTUALS_CTE}, {LEAVES_CTE}, {_HISTORIES_CTE}, hour_ends AS (
    SELECT symbol, time, row_number() OVER ({SYMBOL_WINDOW}) AS row_no FROM prices
    QUALIFY floor(time / 3600) IS DISTINCT FROM floor(lead(time) OVER ({SYMBOL_WINDOW}) / 3600)
), origins AS (
    SELECT 'shallow' AS model_name, symbol, time AS origin_time, history[1:row_no] AS history
    FROM hour_ends JOIN histories USING (symbol)
), {recursive_forecast_cte(20)}
SELECT symbol, origin_time, step, time, prediction, actual
FROM rolled LEFT JOIN actuals USING (symbol, time)"""

APPEND_FORECAST = f"""
WITH {PRICES_CTE}
SELECT symbol, time, price, 0 AS step, NULL::BIGINT AS run_id FROM prices
UNION ALL SELECT symbol, target_time, prediction, step, run_id FROM past_forecasts"""

LATEST_FORECAST_UPSERT = """
SELECT symbol, target_time, run_id, step, model_name, prediction
FROM past_forecasts WHERE prediction IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol, target_time ORDER BY issued_at DESC, run_id DESC, step
) = 1"""

FORECAST_TO_INDEX_JOB = f"""
WITH RECURSIVE {LINES_CTE}, {LEAVES_CTE}, origins AS (
    SELECT 'shallow' AS model_name, symbol, max(time) AS origin_time,
        list((high_price + low_price) / 2 ORDER BY time, line_id) AS history
    FROM (SELECT *, {seconds("open_time")} AS time FROM good) GROUP BY symbol
), {recursive_forecast_cte(20)}
SELECT symbol, time, prediction, {utc_date_sql("time")} AS date, false AS malformed FROM rolled"""

FEATURE_STREAM = f"""
WITH {PRICES_CTE}, accepted AS (
    FROM prices QUALIFY coalesce(time > max(time) OVER (
        PARTITION BY symbol ORDER BY candle_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT *, {trailing_means_sql(SYMBOL_WINDOW)} FROM accepted"""

FORECAST_STREAM = f"""
WITH RECURSIVE {PRICES_CTE}, {LEAVES_CTE}, {_HISTORIES_CTE},
origins AS (SELECT 'deep' AS model_name, * FROM histories), {recursive_forecast_cte(4)}
SELECT symbol, step, time, prediction FROM rolled"""
