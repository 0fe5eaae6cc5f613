"""DuckDB reference SQL for the queries in `plans.accuracy`."""

from pricecast.plans.shared_sql import (
    ACTUALS_CTE,
    DOCUMENTS_CTE,
    PRICES_CTE,
    seconds,
    utc_date_sql,
)

_MATCHED_CTE = f"""{ACTUALS_CTE}, matched AS (
    SELECT * FROM (
        SELECT DISTINCT *, target_time AS time FROM past_forecasts WHERE prediction IS NOT NULL
    ) LEFT JOIN actuals USING (symbol, time)
)"""
_REQUIRED_FIELDS_NOT_NULL = (
    "symbol IS NOT NULL AND time IS NOT NULL AND prediction IS NOT NULL"
)

FORECAST_RMSE = f"""
WITH {_MATCHED_CTE}
SELECT symbol, model_name, count(*) AS forecast_count, count(actual) AS matched_count,
    sqrt(avg((prediction - actual) ** 2)) AS rmse, avg(abs(prediction - actual)) AS mae
FROM matched GROUP BY ALL"""

FORECAST_ERROR_BY_STEP = f"""
WITH {_MATCHED_CTE}
SELECT model_name, step, count(*) AS forecast_count,
    sqrt(avg(((prediction - matched.actual) / matched.actual) ** 2)) AS model_error,
    sqrt(avg(((naive.actual - matched.actual) / matched.actual) ** 2)) AS naive_error
FROM matched ASOF JOIN actuals naive
    ON naive.symbol = matched.symbol AND naive.time <= matched.anchor_time
WHERE matched.actual > 0 GROUP BY ALL"""

FORECAST_DIRECTION_ACCURACY = f"""
WITH {_MATCHED_CTE}
SELECT model_name, step, count(*) AS forecast_count,
    avg((sign(prediction - naive.actual) = sign(matched.actual - naive.actual))::INT) AS hit_rate,
    avg((matched.actual > naive.actual)::INT) AS rise_rate
FROM matched ASOF JOIN actuals naive
    ON naive.symbol = matched.symbol AND naive.time <= matched.anchor_time
WHERE matched.actual > 0 AND matched.actual <> naive.actual GROUP BY ALL"""

FORECAST_REVISIONS = """
SELECT symbol, model_name, count(DISTINCT target_time) AS target_count,
    count(change) AS revision_count, avg(change) AS avg_change, max(change) AS max_change
FROM (
    SELECT *, abs(prediction - lag(prediction) OVER (
        PARTITION BY symbol, model_name, target_time ORDER BY issued_at, run_id, step
    )) AS change
    FROM (SELECT DISTINCT * FROM past_forecasts WHERE prediction IS NOT NULL)
) GROUP BY ALL"""

FORECAST_RUN_AUDIT = """
SELECT run_id, symbol, model_name, count(DISTINCT step) AS step_count,
    count(*) - count(DISTINCT step) AS repeated_rows,
    count(DISTINCT step) FILTER (prediction IS NULL) AS null_steps,
    max(planned) - count(DISTINCT step) FILTER (step BETWEEN 1 AND planned) AS missing_steps,
    CASE WHEN bool_and(target_time = anchor_time + 60 * step) THEN 'regular'
        WHEN bool_and(target_time = anchor_time + 60 * (2 * step - 1)) THEN 'doubled'
        ELSE 'other' END AS clock
FROM (
    SELECT *, CASE model_name WHEN 'shallow' THEN 20 WHEN 'deep' THEN 4 END AS planned
    FROM past_forecasts
) GROUP BY ALL"""

PUBLISHED_FORECAST_ACCURACY = f"""
WITH {ACTUALS_CTE}, {DOCUMENTS_CTE}
SELECT symbol, {utc_date_sql("time")} AS date, count(*) AS published_count,
    count(actual) AS matched_count, sqrt(avg((prediction - actual) ** 2)) AS rmse
FROM (SELECT DISTINCT symbol, time, prediction FROM indexed WHERE {_REQUIRED_FIELDS_NOT_NULL})
LEFT JOIN actuals USING (symbol, time) GROUP BY ALL"""

FORECAST_ERROR_STREAM = f"""
WITH {PRICES_CTE}, {DOCUMENTS_CTE}
SELECT partition_no, msg_offset, candle_id, symbol, time, prediction, prices.price,
    prediction - prices.price AS error
FROM indexed JOIN prices USING (symbol, time)
WHERE prediction IS NOT NULL AND prices.price IS NOT NULL"""

FORECAST_TRADING_BACKTEST = f"""
WITH {ACTUALS_CTE}, runs AS (
    SELECT DISTINCT symbol, run_id, model_name, target_time, prediction,
        {seconds("issued_at")} AS issued
    FROM past_forecasts WHERE prediction IS NOT NULL
    QUALIFY step = max(step) OVER (PARTITION BY run_id)
), days AS (
    SELECT model_name, {utc_date_sql("target_time")} AS date, count(*) AS trade_count,
        sum(sign(prediction - bought.actual) * (sold.actual - bought.actual) / bought.actual)
            AS day_return
    FROM runs ASOF JOIN actuals bought ON bought.symbol = runs.symbol AND bought.time >= issued
    JOIN actuals sold ON sold.symbol = runs.symbol AND sold.time = target_time
    WHERE bought.time < target_time AND bought.actual > 0 AND sold.actual > 0
        AND prediction <> bought.actual
    GROUP BY ALL
), totals AS (
    SELECT *, sum(day_return) OVER (PARTITION BY model_name ORDER BY date) AS total_return FROM days
)
SELECT *, greatest(max(total_return) OVER (PARTITION BY model_name ORDER BY date), 0)
    - total_return AS drawdown
FROM totals"""
