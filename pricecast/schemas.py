"""Column names and table schemas shared across the package."""

from pyspark.sql.types import DoubleType, StructField, StructType, TimestampType

# The header of the candle CSV export, in its original order and spelling. Three columns are
# mislabeled: taker_buy_asset_volume holds the trade count, taker_buy_quote_volume the taker buy
# base volume, and number_of_trades the taker buy quote volume.
CANDLE_FIELDS = (
    "open_time",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "close_time",
    "quote_asset_volume",
    "taker_buy_asset_volume",
    "taker_buy_quote_volume",
    "number_of_trades",
    "privious_close_price",
    "privious_open_price",
    "price",
    "price_change",
)
CANDLE_TIME_FIELDS = ("open_time", "close_time")
CANDLE_CSV_SCHEMA = StructType(
    [
        StructField(
            name, TimestampType() if name in CANDLE_TIME_FIELDS else DoubleType()
        )
        for name in CANDLE_FIELDS
    ]
)
OHLC = ("open_price", "high_price", "low_price", "close_price")
OHLCV = (*OHLC, "volume")

# Window sizes of the trailing moving averages, in rows.
WINDOW_SIZES = (100, 1_000, 10_000)


def mean_column_name(window_size: int) -> str:
    """Return the column name for the moving average over `window_size` rows."""
    return f"avg_of_last_{window_size}_price"


MOVING_AVG_COLUMNS = tuple(
    mean_column_name(window_size) for window_size in WINDOW_SIZES
)

# Model input columns. A tree node's feature_no is an index into this tuple.
FEATURES = ("time", *MOVING_AVG_COLUMNS)
LABEL_COLUMN = "price"


def columns_to_ddl(names: tuple[str, ...], sql_type: str) -> str:
    """Build a DDL schema string for columns of the same type."""
    return ", ".join(f"{name} {sql_type}" for name in names)


CANDLES_SCHEMA = "candle_id bigint, symbol string, " + ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in CANDLE_CSV_SCHEMA
)
CANDLE_LINES_SCHEMA = (
    "line_id bigint, file_name string, symbol string, line_no int, line_text string"
)
TRADES_SCHEMA = (
    "trade_id bigint, symbol string, trade_time timestamp, price double, quantity double, "
    "taker_buy boolean"
)
INDEX_TICKS_SCHEMA = "tick_id bigint, tick_time timestamp, price double"
PAST_FORECASTS_SCHEMA = (
    "run_id bigint, symbol string, model_name string, issued_at timestamp, anchor_time bigint, "
    "step int, target_time bigint, prediction double"
)
TOPIC_RECORDS_SCHEMA = (
    "topic string, partition_no int, msg_offset bigint, msg_time timestamp, time_type int, "
    "msg_key binary, msg_value binary"
)

# One row per tree node. Children and feature_no are -1 in leaves; leaf_value is 0 in internal nodes.
NODE_SCHEMA = (
    "tree_no int, node_no int, weight double, feature_no int, threshold double, left_no int, "
    "right_no int, leaf_value double"
)
NODE_COLUMNS = tuple(field.split()[0] for field in NODE_SCHEMA.split(", "))
TREE_NODES_SCHEMA = f"model_name string, {NODE_SCHEMA}"
