"""Readers for the input tables in a data directory, each a `<name>.parquet` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from pricecast import schemas
from pricecast.sources.files import repartition_small_input, read_parquet_stream
from pricecast.sources.topics import ParquetTopicStore

SCHEMAS = {
    "candles": schemas.CANDLES_SCHEMA,
    "candle_lines": schemas.CANDLE_LINES_SCHEMA,
    "trades": schemas.TRADES_SCHEMA,
    "index_ticks": schemas.INDEX_TICKS_SCHEMA,
    "past_forecasts": schemas.PAST_FORECASTS_SCHEMA,
    "topic_records": schemas.TOPIC_RECORDS_SCHEMA,
    "tree_nodes": schemas.TREE_NODES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream, oldest files first."""
    return read_parquet_stream(spark, table_path(data_dir, name), SCHEMAS[name])


def read_candle_lines(
    spark: SparkSession, data_dir: str, streaming: bool = False
) -> DataFrame:
    """Read the `candle_lines` table, repartitioning small inputs for parallel parsing."""
    lines = (stream_table if streaming else read_table)(spark, data_dir, "candle_lines")
    return repartition_small_input(lines, table_path(data_dir, "candle_lines"))


def open_topic_log(data_dir: str) -> ParquetTopicStore:
    """Open the `topic_records` table as a topic store to read or subscribe to."""
    return ParquetTopicStore(table_path(data_dir, "topic_records"))
