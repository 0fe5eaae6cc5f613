"""Repair the candle archive before training: keep one valid candle per minute and quarantine invalid ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.functions.times import minute_start
from pricecast.operators.candles import MINUTE_KEY, build_minute_candles
from pricecast.schemas import CANDLES_SCHEMA, OHLC, OHLCV, columns_to_ddl
from pricecast.sources.tables import Table

REPAIRED_SCHEMA = f"symbol string, time bigint, candle_id bigint, {columns_to_ddl(OHLCV, 'double')}, action string"


def first_violated_rule() -> Column:
    """Return the name of the first validation rule a candle violates, or null if it is valid."""
    low = F.col("low_price")
    high = F.col("high_price")
    rules = {
        "no_time": F.isnull("open_time"),
        "missing_price": F.greatest(*(F.isnull(name) for name in OHLC)),
        "missing_volume": F.isnull("volume"),
        "low_not_positive": low <= 0,
        "high_below_low": high < low,
        "open_out_of_range": ~F.col("open_price").between(low, high),
        "close_out_of_range": ~F.col("close_price").between(low, high),
        "negative_volume": F.col("volume") < 0,
    }
    return F.coalesce(
        *(F.when(is_violated, reason) for reason, is_violated in rules.items())
    )


def repair_candles(archive: DataFrame, trades: DataFrame) -> DataFrame:
    """Return one candle per symbol and minute that has a valid candle or a trade, in REPAIRED_SCHEMA.

    The latest valid candle is `kept`, even if the trades disagree. Otherwise the candle is built from
    the trades: `rebuilt` if the archive has only invalid candles for the minute, `added` if it has none.

    Both inputs are aggregated by minute before the join, so they are already partitioned by the join key.
    """
    valid_id = F.when(first_violated_rule().isNull(), F.col("candle_id"))
    archive_candles = (
        archive.filter(F.isnotnull("open_time"))
        .select(
            "symbol",
            minute_start("open_time").alias("time"),
            valid_id.alias("id"),
            *OHLCV,
        )
        .groupBy(*MINUTE_KEY)
        .agg(
            F.max("id").alias("candle_id"),
            *(F.max_by(name, "id").alias(name) for name in OHLCV),
        )
        .withColumn("archived", F.lit(True))
    )
    trade_candles = build_minute_candles(trades).select(
        *MINUTE_KEY, F.struct(*OHLCV).alias("traded")
    )
    has_valid_candle = F.isnotnull("candle_id")
    ohlcv_cols = (
        F.when(has_valid_candle, F.col(c)).otherwise(F.col("traded")[c]).alias(c)
        for c in OHLCV
    )
    action = (
        F.when(has_valid_candle, "kept")
        .when(F.col("archived"), "rebuilt")
        .otherwise("added")
    )
    return (
        archive_candles.join(trade_candles, list(MINUTE_KEY), "full")
        .filter(has_valid_candle | F.isnotnull("traded"))
        .select(*MINUTE_KEY, "candle_id", *ohlcv_cols, action.alias("action"))
    )


class ArchiveRepair:
    """Writes a repaired copy of the archive and a quarantine table of invalid candles with their `reason`.

    Each run overwrites both tables and does not modify its input. The quarantine table is written
    first, so that no candle is ever missing from the repaired table without being accounted for.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.candles = Table(spark, f"{folder}/candles", REPAIRED_SCHEMA)
        self.quarantine = Table(
            spark, f"{folder}/quarantine", f"{CANDLES_SCHEMA}, reason string"
        )

    def run(self, archive: DataFrame, trades: DataFrame) -> DataFrame:
        """Repair `archive` using `trades` and return the stored result."""
        self.quarantine.replace(
            archive.withColumn("reason", first_violated_rule()).dropna(
                subset=["reason"]
            )
        )
        self.candles.replace(repair_candles(archive, trades))
        return self.candles.read()
