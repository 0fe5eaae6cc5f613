"""DuckDB reference SQL for the queries in `plans.candles`."""

from pricecast.plans.shared_sql import (
    SYMBOL_WINDOW,
    DEDUPED_CANDLES_CTE,
    OHLCV_COLUMNS_SQL,
    PRICES_CTE,
    TRADED_MINUTES_CTE,
    seconds,
)
from pricecast.schemas import OHLC, OHLCV

_OPEN_TIME_EXPR = "make_timestamp(time * 1000000) AS open_time"
_CLOSE_TIME_EXPR = "make_timestamp(time * 1000000 + 59999000) AS close_time"
_SYMBOL_TIME_WINDOW = "(PARTITION BY symbol ORDER BY time)"

_TRADE_TOTAL_COLUMNS = (
    "volume",
    "quote_volume",
    "trade_count",
    "taker_buy_volume",
    "taker_buy_quote_volume",
)
_FILLED_VALUE_EXPRS = ", ".join(
    [f"IF(grid.time = minutes.time, {name}, close_price) AS {name}" for name in OHLC]
    + [
        f"IF(grid.time = minutes.time, {name}, 0) AS {name}"
        for name in _TRADE_TOTAL_COLUMNS
    ]
)
_FILLED_CTE = f"""{TRADED_MINUTES_CTE}, grid AS (
    SELECT symbol, unnest(generate_series(min(time), max(time), 60)) AS time
    FROM minutes GROUP BY symbol
), filled AS (
    SELECT grid.*, {_FILLED_VALUE_EXPRS}
    FROM grid ASOF JOIN minutes ON grid.symbol = minutes.symbol AND grid.time >= minutes.time
)"""

OHLCV_CANDLES = f"""
WITH {TRADED_MINUTES_CTE}
SELECT symbol, {_OPEN_TIME_EXPR}, {_CLOSE_TIME_EXPR}, * EXCLUDE (symbol, time) FROM minutes"""

OHLCV_CANDLES_FILLED = f"""
WITH {_FILLED_CTE} SELECT symbol, time, {OHLCV_COLUMNS_SQL}, trade_count FROM filled"""

PREVIOUS_PRICES_AND_CHANGE = f"""
WITH {TRADED_MINUTES_CTE}
SELECT symbol, time, open_price, close_price,
    lag(close_price, 1, close_price) OVER {_SYMBOL_TIME_WINDOW} AS previous_close_price,
    lag(open_price, 1, open_price) OVER {_SYMBOL_TIME_WINDOW} AS previous_open_price,
    close_price - open_price AS price_change
FROM minutes"""

CANDLE_FILE_EXPORT = f"""
WITH {_FILLED_CTE}
SELECT symbol, {_OPEN_TIME_EXPR}, {OHLCV_COLUMNS_SQL}, {_CLOSE_TIME_EXPR},
    quote_volume AS quote_asset_volume,
    trade_count::DOUBLE AS taker_buy_asset_volume,
    filled.taker_buy_volume AS taker_buy_quote_volume,
    filled.taker_buy_quote_volume AS number_of_trades,
    lag(close_price, 1, close_price) OVER {_SYMBOL_TIME_WINDOW} AS privious_close_price,
    lag(open_price, 1, open_price) OVER {_SYMBOL_TIME_WINDOW} AS privious_open_price,
    (high_price + low_price) / 2 AS price, close_price - open_price AS price_change
FROM filled"""

OHLCV_STREAM = f"""
WITH {TRADED_MINUTES_CTE} SELECT symbol, time, {OHLCV_COLUMNS_SQL}, trade_count FROM minutes"""

CANDLE_DEDUP_LATEST = f"""
WITH {DEDUPED_CANDLES_CTE}, counts AS (
    SELECT symbol, {seconds("open_time", 60)} AS time, count(*) AS deliveries,
        count(DISTINCT row({OHLCV_COLUMNS_SQL})) > 1 AS corrected
    FROM candles GROUP BY ALL
)
SELECT symbol, time, candle_id, {OHLCV_COLUMNS_SQL}, deliveries, corrected
FROM kept JOIN counts USING (symbol, time)"""

CANDLE_ROLLUP = f"WITH {DEDUPED_CANDLES_CTE} " + " UNION ALL ".join(
    f"""
SELECT symbol, '{period}' AS period, {seconds("open_time", period_seconds)} AS time,
    first(open_price ORDER BY open_time) FILTER (open_price IS NOT NULL) AS open_price,
    max(high_price) AS high_price, min(low_price) AS low_price,
    last(close_price ORDER BY open_time) FILTER (close_price IS NOT NULL) AS close_price,
    sum(volume) FILTER (volume >= 0) AS volume, count(*) AS minute_count
FROM (SELECT symbol, open_time, {", ".join(OHLCV)} FROM kept) GROUP BY ALL"""
    for period, period_seconds in (("hour", 3_600), ("day", 86_400))
)

CANDLE_QUALITY_REPORT = f"""
SELECT symbol, count(*) AS candle_count,
    count(*) FILTER (open_time IS NULL) AS no_time,
    count(*) FILTER (high_price IS NULL OR low_price IS NULL) AS no_price,
    count(*) FILTER (
        high_price < low_price OR open_price > high_price OR open_price < low_price
        OR close_price > high_price OR close_price < low_price
    ) AS bad_range,
    count(*) FILTER ({" OR ".join(f"{name} <= 0" for name in OHLC)}) AS not_positive,
    count(*) FILTER (volume < 0 OR volume < taker_buy_quote_volume) AS bad_volume,
    count(*) FILTER (epoch_us(open_time) % 60000000 <> 0) AS off_grid,
    count(*) FILTER (epoch_us(close_time) <> epoch_us(open_time) + 59999000) AS bad_close_time,
    count(open_time) - count(DISTINCT {seconds("open_time", 60)}) AS repeated_minutes
FROM candles GROUP BY symbol"""

CANDLE_GAP_REPORT = f"""
WITH {DEDUPED_CANDLES_CTE}
SELECT symbol, time + 60 AS gap_start, lead(time) OVER {_SYMBOL_TIME_WINDOW} - 60 AS gap_end,
    (gap_end - gap_start) // 60 + 1 AS missing_minutes
FROM kept QUALIFY missing_minutes > 0"""

PREVIOUS_PRICE_AUDIT = f"""
WITH {DEDUPED_CANDLES_CTE}
SELECT own.candle_id, own.symbol, own.time,
    own.privious_close_price AS stored_close, earlier.close_price AS actual_close,
    own.privious_open_price AS stored_open, earlier.open_price AS actual_open
FROM kept own JOIN kept earlier ON earlier.symbol = own.symbol AND earlier.time = own.time - 60
WHERE stored_close <> actual_close OR stored_open <> actual_open"""

PRICE_SPIKE_REPORT = f"""
WITH {PRICES_CTE}
SELECT *,
    avg(price) OVER ({SYMBOL_WINDOW} ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS avg_of_last_100_price,
    (price - avg_of_last_100_price) / nullif(abs(avg_of_last_100_price), 0) AS deviation
FROM prices QUALIFY abs(deviation) > 0.1"""

TRADE_CANDLE_RECONCILIATION = f"""
WITH {TRADED_MINUTES_CTE}, {DEDUPED_CANDLES_CTE}
SELECT symbol, time, trade_count, minutes.low_price AS trade_low, minutes.high_price AS trade_high,
    candle_id, kept.low_price, kept.high_price,
    CASE WHEN candle_id IS NULL THEN 'no_candle'
        WHEN kept.low_price IS NULL OR kept.high_price IS NULL THEN 'no_range'
        WHEN trade_low < kept.low_price OR trade_high > kept.high_price THEN 'outside'
        ELSE 'inside' END AS status
FROM minutes LEFT JOIN kept USING (symbol, time)"""

ARCHIVE_REPAIR_JOB = f"""
WITH {TRADED_MINUTES_CTE}, timed AS (
    SELECT *, {seconds("open_time", 60)} AS time FROM candles WHERE open_time IS NOT NULL
), sound AS (
    FROM timed
    WHERE low_price > 0 AND volume >= 0 AND open_price BETWEEN low_price AND high_price
        AND close_price BETWEEN low_price AND high_price
    QUALIFY candle_id = max(candle_id) OVER (PARTITION BY symbol, time)
)
SELECT symbol, time, candle_id, {OHLCV_COLUMNS_SQL}, 'kept' AS action FROM sound
UNION ALL
SELECT symbol, time, NULL, {OHLCV_COLUMNS_SQL},
    CASE WHEN EXISTS (FROM timed WHERE timed.symbol = minutes.symbol AND timed.time = minutes.time)
        THEN 'rebuilt' ELSE 'added' END
FROM minutes ANTI JOIN sound USING (symbol, time)"""
