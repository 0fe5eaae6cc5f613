"""Streaming jobs that maintain a table of one-minute candles from CSV lines or trades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.functions.times import minute_start
from pricecast.operators.candles import (
    MINUTE_KEY,
    latest_version_aggs,
    filter_valid_trades,
)
from pricecast.schemas import OHLCV, columns_to_ddl
from pricecast.sources.candle_csv import (
    QUARANTINE_SCHEMA,
    select_malformed_lines,
    select_valid_candles,
    is_bad,
    parse_lines,
)
from pricecast.sources.tables import KeyedTable, Table
from pricecast.streaming.job import StreamJob, drop_local_duplicates

_STORED_FIELDS = ("open_time", *OHLCV)


class CsvCandleJob(StreamJob):
    """Upserts the latest version of each candle from a CSV stream. Late data is never dropped."""

    counts_batches = False

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.quarantine = Table(spark, f"{self.folder}/quarantine", QUARANTINE_SCHEMA)
        self.candles = KeyedTable(
            spark,
            f"{self.folder}/candles",
            f"symbol string, time bigint, line_id bigint, {columns_to_ddl(OHLCV, 'double')}, "
            "deliveries bigint",
            MINUTE_KEY,
            merge=[
                *latest_version_aggs("line_id", OHLCV),
                F.sum("deliveries").alias("deliveries"),
            ],
        )

    def prepare(self, lines_df: DataFrame) -> DataFrame:
        # The batch is cached for two writes, so keep raw text and location only for malformed lines.
        source_columns = (
            F.when(is_bad(), F.col(name)).alias(name)
            for name in ("file_name", "line_no", "line_text")
        )
        return parse_lines(lines_df).select(
            "kind", "line_id", "symbol", *_STORED_FIELDS, *source_columns
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.append(select_malformed_lines(batch_df), batch_id)
        updates_df = select_valid_candles(batch_df, _STORED_FIELDS).withColumns(
            {"time": minute_start("open_time"), "deliveries": F.lit(1)}
        )
        self.candles.upsert(updates_df, batch_id)

    def result(self) -> DataFrame:
        return self.candles.read()


class TradeCandleJob(StreamJob):
    """Aggregates candles from a trade stream that may contain late and duplicate events.

    Trade ids are tracked in Spark's state store. By default they never expire, so each trade counts
    once however late it arrives. Setting `max_delay`, such as "2 days", adds a watermark that
    evicts older ids and drops trades arriving later than that.
    """

    def __init__(self, spark: SparkSession, folder: str, max_delay: str | None = None):
        super().__init__(spark, folder)
        self.max_delay = max_delay
        trade_ddl = "struct<trade_time timestamp, trade_id bigint, price double>"
        self.candles = KeyedTable(
            spark,
            f"{self.folder}/candles",
            f"symbol string, time bigint, first_trade {trade_ddl}, last_trade {trade_ddl}, "
            "high_price double, low_price double, volume double, trade_count bigint",
            MINUTE_KEY,
            merge=[
                F.min("first_trade").alias("first_trade"),
                F.max("last_trade").alias("last_trade"),
                F.max("high_price").alias("high_price"),
                F.min("low_price").alias("low_price"),
                F.sum("volume").alias("volume"),
                F.sum("trade_count").alias("trade_count"),
            ],
        )

    def prepare(self, trades_df: DataFrame) -> DataFrame:
        trades_df = drop_local_duplicates(
            filter_valid_trades(trades_df).drop("taker_buy")
        )
        if self.max_delay is None:
            return trades_df.dropDuplicates(["trade_id"])
        watermarked_df = trades_df.withWatermark("trade_time", self.max_delay)
        return watermarked_df.dropDuplicates(["trade_id", "trade_time"])

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        trade = F.struct("trade_time", "trade_id", "price")
        candle_columns = {
            "time": minute_start("trade_time"),
            "first_trade": trade,
            "last_trade": trade,
            "high_price": F.col("price"),
            "low_price": F.col("price"),
            "volume": F.col("quantity"),
            "trade_count": F.lit(1),
        }
        self.candles.upsert(batch_df.withColumns(candle_columns), batch_id)

    def result(self) -> DataFrame:
        price_columns = {
            "open_price": F.col("first_trade.price"),
            "close_price": F.col("last_trade.price"),
        }
        return (
            self.candles.read()
            .withColumns(price_columns)
            .select(*MINUTE_KEY, *OHLCV, "trade_count")
        )
