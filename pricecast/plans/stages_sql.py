"""DuckDB SQL equivalents of the queries in `plans.stages`."""

from pricecast.plans.features_sql import NEXT_FEATURE_ROW, SINGLE_SERIES_MOVING_AVERAGES
from pricecast.plans.shared_sql import (
    DOCUMENTS_CTE,
    FEATURES,
    IN_LEAF_PREDICATE,
    DEDUPED_CANDLES_CTE,
    LEAVES_CTE,
    MOVING_AVG_COLUMNS_SQL,
    PRICES_CTE,
    instant,
    trailing_means_sql,
    seconds,
    utc_date_sql,
)
from pricecast.schemas import MOVING_AVG_COLUMNS

_INDEX_FEATURES_SUBQUERY = f"({SINGLE_SERIES_MOVING_AVERAGES})"
_TICKS_SUBQUERY = f"""(
    SELECT row_number() OVER (ORDER BY tick_time DESC, tick_id DESC)::INT AS recency, *,
        {seconds("tick_time")} AS time
    FROM index_ticks WHERE tick_time IS NOT NULL
)"""
_SHALLOW_PREDICTION_EXPR = f"(SELECT sum(share) FROM leaves WHERE model_name = 'shallow' AND {IN_LEAF_PREDICATE})"
_DOCUMENT_COLUMNS_SQL = f"partition_no, msg_offset, symbol, time, price, {MOVING_AVG_COLUMNS_SQL}, prediction"
_SYMBOL_TIME_WINDOW = "(PARTITION BY symbol ORDER BY time)"

PARSE_TIMESTAMP = f"""
SELECT line_id, {instant("field")} AS open_time
FROM (SELECT *, trim(split_part(line_text, ',', 1), ' ' || chr(13)) AS field FROM candle_lines)"""

EPOCH_SECONDS = f"SELECT candle_id, {seconds('open_time')} AS time FROM candles"

MID_PRICE = "SELECT candle_id, (high_price + low_price) / 2 AS price FROM candles"

PRICE_CHANGE = "SELECT candle_id, close_price - open_price AS price_change FROM candles"

PREVIOUS_PRICES = f"""
WITH {DEDUPED_CANDLES_CTE}
SELECT symbol, time, lag(close_price, 1, close_price) OVER {_SYMBOL_TIME_WINDOW} AS previous_close_price,
    lag(open_price, 1, open_price) OVER {_SYMBOL_TIME_WINDOW} AS previous_open_price
FROM kept"""

MOVING_AVG_100 = (
    f"SELECT tick_id, {MOVING_AVG_COLUMNS[0]} FROM {_INDEX_FEATURES_SUBQUERY}"
)

MOVING_AVG_1000 = (
    f"SELECT tick_id, {MOVING_AVG_COLUMNS[1]} FROM {_INDEX_FEATURES_SUBQUERY}"
)

MOVING_AVG_10000 = (
    f"SELECT tick_id, {MOVING_AVG_COLUMNS[2]} FROM {_INDEX_FEATURES_SUBQUERY}"
)

MOVING_AVG_PARTITIONED = f"""
SELECT tick_id, time, price, {trailing_means_sql("PARTITION BY time ORDER BY tick_time, tick_id")}
FROM {_TICKS_SUBQUERY}"""

FEATURE_PROJECTION = f"WITH {FEATURES} SELECT * EXCLUDE (candle_id) FROM features"

PREVIEW = f"WITH {PRICES_CTE} FROM prices ORDER BY time, candle_id LIMIT 5"

REPARTITION_BY_TIME = f"WITH {PRICES_CTE} FROM prices"

ASSEMBLE_FEATURES = f"""
WITH {FEATURES} SELECT candle_id, [time::DOUBLE, {MOVING_AVG_COLUMNS_SQL}] AS features
FROM features WHERE {MOVING_AVG_COLUMNS[0]} IS NOT NULL"""

TRAINING_PROJECTION = f"""
SELECT [time::DOUBLE, {MOVING_AVG_COLUMNS_SQL}] AS features, price FROM {_INDEX_FEATURES_SUBQUERY} WHERE price IS NOT NULL"""

SCORE_MODEL = f"""
WITH RECURSIVE {LEAVES_CTE} SELECT tick_id, price, {_SHALLOW_PREDICTION_EXPR} AS prediction FROM {_INDEX_FEATURES_SUBQUERY}"""

RMSE = f"""
SELECT count(prediction - price) AS row_count, sqrt(avg((prediction - price) ** 2)) AS rmse
FROM ({SCORE_MODEL})"""

LATEST_ROW = f"SELECT tick_id, time, price FROM {_TICKS_SUBQUERY} WHERE recency = 1"

LATEST_N = f"SELECT recency, tick_id, time, price FROM {_TICKS_SUBQUERY} WHERE recency <= 10000"

TAIL_MEANS = f"SELECT time, {MOVING_AVG_COLUMNS_SQL} FROM {_INDEX_FEATURES_SUBQUERY} SEMI JOIN ({LATEST_ROW}) USING (tick_id)"

HORIZON_TIMES = f"""
WITH {PRICES_CTE}
SELECT symbol, step::INT AS step, anchor + 60 * step AS time
FROM (SELECT symbol, max(time) AS anchor, unnest(range(1, 21)) AS step FROM prices GROUP BY symbol)"""

ATTACH_PREDICTION = f"""
WITH RECURSIVE {LEAVES_CTE}
SELECT symbol, time, {_SHALLOW_PREDICTION_EXPR} AS price, {MOVING_AVG_COLUMNS_SQL} FROM ({NEXT_FEATURE_ROW})"""

TOPIC_STREAM_SOURCE = """
SELECT * REPLACE (make_timestamp(epoch_us(msg_time)) AS msg_time)
FROM topic_records WHERE topic = 'prediction'"""

JSON_TOPIC_SOURCE = (
    f"WITH {DOCUMENTS_CTE} SELECT {_DOCUMENT_COLUMNS_SQL}, malformed FROM indexed"
)

JSON_EXPAND = (
    f"WITH {DOCUMENTS_CTE} SELECT {_DOCUMENT_COLUMNS_SQL} FROM indexed WHERE wrapped"
)

COERCE_FLOATS = f"""
WITH {DOCUMENTS_CTE} SELECT partition_no, msg_offset, price, {MOVING_AVG_COLUMNS_SQL} FROM indexed"""

INDEX_SINK = f"""
WITH {DOCUMENTS_CTE} SELECT {utc_date_sql("time")} AS date, count(*) AS record_count FROM indexed GROUP BY ALL"""

STREAM_FANOUT = """
SELECT partition_no, msg_offset, 1::BIGINT AS in_index, 1::BIGINT AS in_debug
FROM topic_records WHERE topic = 'prediction'"""
