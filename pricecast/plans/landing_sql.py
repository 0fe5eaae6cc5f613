"""DuckDB SQL reference queries for `plans.landing`."""

from pricecast.plans.shared_sql import (
    DEDUPED_CANDLES_CTE,
    LINES_CTE,
    OHLCV_COLUMNS_SQL,
    decimal,
    instant,
    seconds,
)
from pricecast.schemas import CANDLE_FIELDS, OHLCV

_LINE_KINDS = ("blank", "header", "field_count", "bad_time", "bad_number", "good")
_LANDED_CTE = f"""{LINES_CTE}, landed AS (
    SELECT symbol, {seconds("open_time", 60)} AS time, line_id, {OHLCV_COLUMNS_SQL},
        count(*) OVER (PARTITION BY symbol, time) AS deliveries
    FROM good QUALIFY line_id = max(line_id) OVER (PARTITION BY symbol, time)
)"""

CANDLE_CSV_LOAD = (
    f"WITH {LINES_CTE} SELECT line_id, symbol, {', '.join(CANDLE_FIELDS)} FROM good"
)

CANDLE_CSV_FILE_REPORT = f"""
WITH {LINES_CTE}
SELECT file_name, count(*) AS line_count,
    {", ".join(f"count(*) FILTER (kind = '{kind}') AS {kind}_lines" for kind in _LINE_KINDS)},
    min(time) AS first_time, max(time) AS last_time,
    count(time) - count(DISTINCT time) AS repeated_times
FROM (SELECT *, IF(kind = 'good', {seconds("open_time")}, NULL) AS time FROM lines)
GROUP BY file_name"""

CANDLE_CSV_SCHEMA_INFERENCE = f"""
WITH {LINES_CTE}, cells AS (
    SELECT file_name, generate_subscripts(fields, 1)::INT AS field_no,
        nullif(unnest(fields), '') AS text
    FROM lines WHERE kind <> 'header' AND len(fields) = 15
)
SELECT file_name, field_no, {list(CANDLE_FIELDS)}[field_no] AS field_name,
    CASE count(text)
        WHEN 0 THEN 'empty'
        WHEN count(*) FILTER (regexp_full_match(text, '[+-]?[0-9]{{1,18}}')) THEN 'bigint'
        WHEN count({decimal("text")}) THEN 'double'
        WHEN count({instant("text")}) THEN 'timestamp'
        ELSE 'string' END AS inferred_type,
    count(text) AS value_count
FROM cells GROUP BY file_name, field_no"""

CANDLE_FILE_STREAM = f"WITH {_LANDED_CTE} FROM landed"

CANDLE_STORE_MERGE = f"""
WITH {DEDUPED_CANDLES_CTE}, {_LANDED_CTE}
SELECT symbol, time,
    {", ".join(f"IF(line_id IS NULL, kept.{name}, landed.{name}) AS {name}" for name in OHLCV)},
    CASE WHEN candle_id IS NULL THEN 'inserted'
        WHEN line_id IS NULL THEN 'kept'
        WHEN {" AND ".join(f"kept.{name} IS NOT DISTINCT FROM landed.{name}" for name in OHLCV)}
            THEN 'unchanged'
        ELSE 'updated' END AS action
FROM kept FULL JOIN landed USING (symbol, time)"""

_REQUIRED_FIELDS = ("open_time", "high_price", "low_price")
_REQUIRED_HEADERS_PREDICATE = " AND ".join(
    f"len(list_filter(names, lambda n: n = '{name}')) = 1" for name in _REQUIRED_FIELDS
)
_FIELD_BY_HEADER_EXPRS = ", ".join(
    f"fields[list_position(names, '{name}')] AS {name}_text"
    for name in _REQUIRED_FIELDS
)

CANDLE_CSV_BY_HEADER = f"""
WITH filled AS (
    SELECT *, list_transform(string_split(line_text, ','), lambda f: trim(f, ' ' || chr(13))) AS fields
    FROM candle_lines WHERE trim(line_text, ' ' || chr(13)) <> ''
), headers AS (
    SELECT file_name, min(line_no) AS header_no,
        list_transform(arg_min(fields, line_no), lambda f: lower(f)) AS names
    FROM filled GROUP BY ALL
), named AS (
    SELECT line_id, symbol, {_FIELD_BY_HEADER_EXPRS}
    FROM filled JOIN headers USING (file_name) WHERE line_no > header_no AND {_REQUIRED_HEADERS_PREDICATE}
), typed AS (
    SELECT line_id, symbol, {instant("open_time_text")} AS open_time,
        {decimal("high_price_text")} AS high_price, {decimal("low_price_text")} AS low_price
    FROM named
)
SELECT line_id, symbol, {seconds("open_time")} AS time, high_price, low_price,
    (high_price + low_price) / 2 AS price
FROM typed WHERE open_time IS NOT NULL"""
