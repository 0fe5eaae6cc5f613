"""DuckDB SQL reference queries for `plans.messages`."""

from pricecast.plans.shared_sql import DOCUMENTS_CTE, MOVING_AVG_COLUMNS_SQL, seconds
from pricecast.schemas import MOVING_AVG_COLUMNS

_PAYLOAD_BYTES_EXPR = "coalesce(octet_length(msg_value), 0)"

INDEXED_RECORDS = f"""
WITH {DOCUMENTS_CTE}
SELECT partition_no, msg_offset, concat_ws('+', topic, partition_no, msg_offset) AS document_id,
    symbol, time, price, {MOVING_AVG_COLUMNS_SQL}, prediction, malformed
FROM indexed"""

SHARED_INDEX_STREAM = INDEX_COMPACTION_JOB = INDEXED_RECORDS

PREDICTION_DEDUP_STREAM = f"""
WITH {DOCUMENTS_CTE}
SELECT DISTINCT symbol, time, price, {MOVING_AVG_COLUMNS_SQL}, prediction FROM indexed WHERE NOT malformed"""

LATEST_PREDICTION_STREAM = f"""
WITH {DOCUMENTS_CTE}
SELECT symbol, time, prediction, make_timestamp(epoch_us(msg_time)) AS msg_time, partition_no,
    msg_offset, count(*) OVER (PARTITION BY symbol, time) AS message_count
FROM indexed WHERE symbol IS NOT NULL AND time IS NOT NULL AND prediction IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol, time ORDER BY indexed.msg_time DESC, partition_no DESC, msg_offset DESC
) = 1"""

TOPIC_THROUGHPUT_STREAM = f"""
WITH {DOCUMENTS_CTE}
SELECT topic, {seconds("msg_time", 300)} AS window_start, count(*) AS record_count,
    count(*) FILTER (malformed) AS malformed_count, sum({_PAYLOAD_BYTES_EXPR})::BIGINT AS byte_count
FROM documents GROUP BY ALL"""

PAYLOAD_AUDIT = f"""
WITH {DOCUMENTS_CTE}
SELECT topic,
    CASE WHEN malformed THEN 'malformed'
        WHEN coalesce(price, {MOVING_AVG_COLUMNS_SQL}) IS NOT NULL THEN 'full'
        WHEN prediction IS NOT NULL THEN 'compact'
        ELSE 'no_values' END AS shape,
    wrapped, count(*) AS record_count, count(*) - count(symbol) AS no_symbol,
    count(*) - count(time) AS no_time, max({_PAYLOAD_BYTES_EXPR}) AS max_bytes
FROM documents GROUP BY ALL"""

INDEX_FIELD_MAPPING = f"""
WITH {DOCUMENTS_CTE}
SELECT layer, name AS field_name,
    CASE WHEN type = 'VARCHAR' THEN 'string'
        WHEN type IN ('BOOLEAN', 'ARRAY', 'OBJECT', 'NULL') THEN lower(type)
        ELSE 'number' END AS json_type,
    count(*) AS record_count
FROM payload_fields SEMI JOIN indexed USING (record) GROUP BY ALL"""

INDEX_HOURLY_SUMMARY = f"""
WITH {DOCUMENTS_CTE}
SELECT symbol, time - time % 3600 AS hour_start, count(*) AS document_count,
    count(prediction) AS prediction_count, min(prediction) AS min_prediction,
    avg(prediction) AS avg_prediction, max(prediction) AS max_prediction, avg(price) AS avg_price,
    {", ".join(f"avg({name}) AS {name}" for name in MOVING_AVG_COLUMNS)}
FROM indexed WHERE symbol IS NOT NULL AND time IS NOT NULL GROUP BY ALL"""

TOPIC_OFFSET_AUDIT = """
SELECT topic, partition_no, count(*) AS record_count,
    min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets,
    count(*) FILTER (shortfall > 0) AS late_count, max(shortfall) // 1000 AS max_late_ms
FROM (
    SELECT *, max(epoch_us(msg_time)) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset)
        - epoch_us(msg_time) AS shortfall
    FROM topic_records
) GROUP BY ALL"""
