"""DuckDB SQL fragments shared by the reference queries.

The queries express each result as directly as possible and are not optimized for scale.
"""

from pricecast.schemas import (
    CANDLE_FIELDS,
    CANDLE_TIME_FIELDS,
    MOVING_AVG_COLUMNS,
    WINDOW_SIZES,
)


def seconds(timestamp: str, period: int = 1) -> str:
    """Return SQL for a timestamp's epoch seconds, rounded down to a multiple of `period`."""
    micros = f"epoch_us({timestamp})"
    period_micros = period * 1_000_000
    return f"(({micros} - ({micros} % {period_micros} + {period_micros}) % {period_micros}) // 1000000)"


def utc_date_sql(epoch_seconds: str) -> str:
    """Return SQL that converts epoch seconds to a UTC date."""
    return f"make_timestamp({epoch_seconds} * 1000000)::DATE"


def trailing_means_sql(window: str, end: int = 0) -> str:
    """Return SQL for the three moving averages over `window`, with frames ending `end` rows back."""
    return ", ".join(
        f"avg(price) OVER ({window} ROWS BETWEEN {window_size - 1 + end} PRECEDING AND {end} PRECEDING) "
        f"AS {name}"
        for window_size, name in zip(WINDOW_SIZES, MOVING_AVG_COLUMNS)
    )


def decimal(text: str) -> str:
    """Return SQL that parses a trimmed string as a finite double, or null if invalid."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    cast_expr = f"TRY_CAST({text} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def instant(text: str) -> str:
    """Return SQL that parses a trimmed string as a timestamp, or null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?"
    has_valid_format = (
        f"regexp_full_match({text}, '{pattern}') AND NOT starts_with({text}, '0000')"
    )
    return f"CASE WHEN {has_valid_format} THEN TRY_CAST({text} AS TIMESTAMP) END"


MOVING_AVG_COLUMNS_SQL = ", ".join(MOVING_AVG_COLUMNS)
OHLCV_COLUMNS_SQL = "open_price, high_price, low_price, close_price, volume"
SYMBOL_WINDOW = "PARTITION BY symbol ORDER BY time, candle_id"

PRICES_CTE = f"""prices AS (
    SELECT candle_id, symbol, {seconds("open_time")} AS time, (high_price + low_price) / 2 AS price
    FROM candles WHERE open_time IS NOT NULL
)"""

FEATURES = f"{PRICES_CTE}, features AS (SELECT *, {trailing_means_sql(SYMBOL_WINDOW)} FROM prices)"

ACTUALS_CTE = f"""{PRICES_CTE}, actuals AS (
    SELECT symbol, time, arg_max(price, candle_id) AS actual
    FROM prices WHERE price IS NOT NULL GROUP BY ALL
)"""

DEDUPED_CANDLES_CTE = f"""kept AS (
    SELECT *, {seconds("open_time", 60)} AS time FROM candles WHERE open_time IS NOT NULL
    QUALIFY candle_id = max(candle_id) OVER (PARTITION BY symbol, time)
)"""

TRADED_MINUTES_CTE = f"""minutes AS (
    SELECT symbol, {seconds("trade_time", 60)} AS time,
        first(price ORDER BY trade_time, trade_id) AS open_price,
        max(price) AS high_price, min(price) AS low_price,
        last(price ORDER BY trade_time, trade_id) AS close_price,
        sum(quantity) AS volume, sum(price * quantity) AS quote_volume, count(*) AS trade_count,
        coalesce(sum(quantity) FILTER (taker_buy), 0) AS taker_buy_volume,
        coalesce(sum(price * quantity) FILTER (taker_buy), 0) AS taker_buy_quote_volume
    FROM (SELECT DISTINCT * FROM trades) WHERE price > 0 AND quantity > 0 GROUP BY ALL
)"""

_TYPED_FIELD_EXPRS = ", ".join(
    f"{(instant if name in CANDLE_TIME_FIELDS else decimal)(f'fields[{field_no}]')} AS {name}"
    for field_no, name in enumerate(CANDLE_FIELDS, start=1)
)
_BAD_NUMBER_PREDICATE = " OR ".join(
    f"({name} IS NULL AND fields[{field_no}] <> '')"
    for field_no, name in enumerate(CANDLE_FIELDS, start=1)
    if name not in CANDLE_TIME_FIELDS
)

LINES_CTE = f"""split_lines AS (
    SELECT *, [trim(field, ' ' || chr(13)) FOR field IN string_split(line_text, ',')] AS fields
    FROM candle_lines
), lines AS (
    SELECT *, CASE
        WHEN coalesce(trim(line_text, ' ' || chr(13)), '') = '' THEN 'blank'
        WHEN starts_with(line_text, 'open_time,') THEN 'header'
        WHEN len(fields) <> 15 THEN 'field_count'
        WHEN open_time IS NULL OR (close_time IS NULL AND fields[7] <> '') THEN 'bad_time'
        WHEN {_BAD_NUMBER_PREDICATE} THEN 'bad_number'
        ELSE 'good' END AS kind
    FROM (SELECT *, {_TYPED_FIELD_EXPRS} FROM split_lines)
), good AS (SELECT * FROM lines WHERE kind = 'good')"""


def _is_json_object_sql(text: str) -> str:
    # DuckDB's parser accepts trailing commas, NaN and Infinity, which are invalid in strict JSON.
    masked_json = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '0', 'g')"""
    has_nonstandard_syntax = (
        rf"regexp_matches({masked_json}, ',\s*[\]}}]|(?i:nan|inf)')"
    )
    return f"json_valid({text}) AND regexp_matches({text}, '^\\s*[{{]') AND NOT {has_nonstandard_syntax}"


_NUMERIC_FIELDS = ("price", *MOVING_AVG_COLUMNS, "prediction")
_COERCED_NUMBER_EXPRS = ", ".join(
    f"""max({decimal("trim(text, ' ')")}) FILTER (name = '{name}') AS {name}"""
    for name in _NUMERIC_FIELDS
)

DOCUMENTS_CTE = f"""payloads AS MATERIALIZED (
    SELECT * EXCLUDE (text), CASE WHEN {_is_json_object_sql("text")} THEN text END AS body
    FROM (
        SELECT *, row_number() OVER () AS record, try(decode(msg_value)) AS text FROM topic_records
    )
), outer_fields AS (
    SELECT record, 'outer' AS layer, key AS name, type, value ->> '$' AS text
    FROM payloads, json_each(body) QUALIFY id = max(id) OVER (PARTITION BY record, key)
), wrappers AS MATERIALIZED (
    SELECT record, text AS body FROM outer_fields
    WHERE name = 'message' AND type = 'VARCHAR' AND {_is_json_object_sql("text")}
), payload_fields AS (
    FROM outer_fields UNION ALL
    SELECT record, 'inner', key, type, value ->> '$'
    FROM wrappers, json_each(body) QUALIFY id = max(id) OVER (PARTITION BY record, key)
), coerced AS (
    SELECT record, max(text) FILTER (name = 'symbol' AND type = 'VARCHAR') AS symbol,
        max(TRY_CAST(text AS BIGINT)) FILTER (
            name = 'time' AND regexp_full_match(text, '[0-9]+')
            AND TRY_CAST(text AS BIGINT) <= 253402300799
        ) AS time,
        {_COERCED_NUMBER_EXPRS}
    FROM (
        FROM payload_fields WHERE type <> 'NULL'
        QUALIFY layer = min(layer) OVER (PARTITION BY record, name)
    ) GROUP BY record
), documents AS (
    SELECT *, body IS NULL AS malformed, record IN (SELECT record FROM wrappers) AS wrapped
    FROM payloads LEFT JOIN coerced USING (record)
), indexed AS (FROM documents WHERE topic = 'prediction')"""

# One row per tree leaf, with its lower and upper bound for each feature. Requires WITH RECURSIVE.
LEAVES_CTE = """reached AS (
    SELECT *, ['-inf', '-inf', '-inf', '-inf']::DOUBLE[] AS above,
        ['inf', 'inf', 'inf', 'inf']::DOUBLE[] AS up_to
    FROM tree_nodes WHERE node_no = 0
    UNION ALL
    SELECT child.*,
        [IF(i = p.feature_no + 1 AND child.node_no = p.right_no,
            greatest(p.above[i], p.threshold), p.above[i]) FOR i IN [1, 2, 3, 4]],
        [IF(i = p.feature_no + 1 AND child.node_no = p.left_no,
            least(p.up_to[i], p.threshold), p.up_to[i]) FOR i IN [1, 2, 3, 4]]
    FROM reached p JOIN tree_nodes child
        ON child.model_name = p.model_name AND child.tree_no = p.tree_no
        AND child.node_no IN (p.left_no, p.right_no)
), leaves AS MATERIALIZED (
    SELECT model_name, tree_no, weight * leaf_value AS share,
        above[1] AS a0, above[2] AS a1, above[3] AS a2, above[4] AS a3,
        up_to[1] AS u0, up_to[2] AS u1, up_to[3] AS u2, up_to[4] AS u3
    FROM reached WHERE feature_no = -1
)"""

IN_LEAF_PREDICATE = " AND ".join(
    f"{name} > a{feature_no} AND {name} <= u{feature_no}"
    for feature_no, name in enumerate(("time", *MOVING_AVG_COLUMNS))
)


def recursive_forecast_cte(steps: int) -> str:
    """Build the `rolled` CTE, which recursively forecasts `steps` steps from each `origins` row.

    `origins` must have the columns model_name, symbol, origin_time and history (a list of prices).
    Requires `LEAVES_CTE`.
    """
    moving_avg_exprs = ", ".join(
        f"list_avg(history[greatest(len(history) - {window_size - 1}, 1):]) AS {name}"
        for window_size, name in zip(WINDOW_SIZES, MOVING_AVG_COLUMNS)
    )
    null_exprs = ", ".join(
        f"NULL::DOUBLE AS {name}" for name in (*MOVING_AVG_COLUMNS, "prediction")
    )
    return f"""rolling AS (
        SELECT model_name, symbol, origin_time, 0 AS step, origin_time AS time, {null_exprs}, history
        FROM origins WHERE list_count(history[greatest(len(history) - 99, 1):]) > 0
        UNION ALL
        SELECT * EXCLUDE (history), list_append(history, prediction) FROM (
            SELECT *, (
                SELECT sum(share) FROM leaves WHERE leaves.model_name = row.model_name AND {IN_LEAF_PREDICATE}
            ) AS prediction
            FROM (
                SELECT model_name, symbol, origin_time, step + 1 AS step, time + 60 AS time,
                    {moving_avg_exprs}, history
                FROM rolling WHERE step < {steps}
            ) row
        )
    ), rolled AS (SELECT * EXCLUDE (history) FROM rolling WHERE step > 0)"""
