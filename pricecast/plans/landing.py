"""Validating, loading and merging newly landed candle CSV files."""

from pyspark.sql import DataFrame, SparkSession

from pricecast.functions.numbers import mid_price
from pricecast.functions.times import epoch_seconds
from pricecast.jobs.archive import CandleLoad, CandleStore
from pricecast.sources import candle_csv
from pricecast.sources.datasets import read_candle_lines, read_table
from pricecast.sources.headered_csv import parse_candles_by_header
from pricecast.sources.scratch import new_scratch_path
from pricecast.streaming.candles import CsvCandleJob


def candle_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed lines into a typed table, quarantining those that fail schema validation."""
    return CandleLoad(spark, new_scratch_path(spark, "load")).replace(
        read_candle_lines(spark, data_dir)
    )


def candle_csv_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse times and prices from landed files, resolving columns by each file's header."""
    candles_df = parse_candles_by_header(read_candle_lines(spark, data_dir))
    time_col = epoch_seconds("open_time").alias("time")
    price_col = mid_price().alias("price")
    return candles_df.select(
        "line_id", "symbol", time_col, "high_price", "low_price", price_col
    )


def candle_csv_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed file's line counts by kind and the time range it covers."""
    lines_df = read_candle_lines(spark, data_dir)
    return candle_csv.build_file_report(candle_csv.parse_lines(lines_df))


def candle_csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's field types to detect drift from the declared schema."""
    return candle_csv.infer_types(read_candle_lines(spark, data_dir))


def candle_file_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed lines and upsert the latest candle per symbol and minute."""
    job = CsvCandleJob(spark, new_scratch_path(spark, "landed-candles"))
    return job.catch_up(read_candle_lines(spark, data_dir, streaming=True))


def candle_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge landed files into the stored archive and return each row with its merge action."""
    store = CandleStore(spark, new_scratch_path(spark, "candle-store"))
    store.rebuild(read_table(spark, data_dir, "candles"))
    return store.merge(read_candle_lines(spark, data_dir))
