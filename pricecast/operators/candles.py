"""Build candles from trades, and deduplicate and maintain the candle archive."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.functions.numbers import mid_price, price_change
from pricecast.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    epoch_seconds,
    floor_to,
    minute_close,
    minute_start,
)
from pricecast.operators.series import Series, with_previous_values
from pricecast.schemas import OHLC, OHLCV
from pricecast.sources.scratch import materialize

MINUTE_KEY = ("symbol", "time")
TRADE_TOTAL_COLUMNS = (
    "volume",
    "quote_volume",
    "trade_count",
    "taker_buy_volume",
    "taker_buy_quote_volume",
)
ROLLUP_PERIODS = {"hour": HOUR, "day": DAY}

# Trading gaps are filled in spans of this length, so a long gap can be split across tasks.
FILL_SPAN_SECONDS = 30 * DAY

# Epoch seconds for the years 1 to 9999. A bound outside them prunes nothing and could overflow.
_VALID_EPOCH_SECONDS = range(-62_135_596_800, 253_402_300_800)


def filter_valid_trades(trades: DataFrame) -> DataFrame:
    """Return the trades with a positive price and a positive quantity."""
    return trades.filter((F.col("price") > 0) & (F.col("quantity") > 0))


def build_minute_candles(trades: DataFrame) -> DataFrame:
    """Build one candle per symbol and traded minute, ignoring duplicate and invalid trades."""
    # Using min/max on a struct instead of min_by/max_by lets Spark skip the deduplication when a
    # caller selects only the price columns.
    ordered_trade = F.struct("trade_time", "trade_id", "price")
    quantity = F.col("quantity")
    turnover = F.col("price") * F.col("quantity")

    def sum_taker_buys(amount: Column) -> Column:
        return F.sum(F.when(F.col("taker_buy"), amount).otherwise(0.0))

    return (
        filter_valid_trades(trades)
        .distinct()
        .groupBy("symbol", minute_start("trade_time").alias("time"))
        .agg(
            F.min(ordered_trade)["price"].alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max(ordered_trade)["price"].alias("close_price"),
            F.sum(quantity).alias("volume"),
            F.sum(turnover).alias("quote_volume"),
            F.count("*").alias("trade_count"),
            sum_taker_buys(quantity).alias("taker_buy_volume"),
            sum_taker_buys(turnover).alias("taker_buy_quote_volume"),
        )
    )


def with_candle_times(minute_candles: DataFrame) -> DataFrame:
    """Add `open_time` and `close_time` to candles keyed by epoch `time`."""
    time = F.col("time")
    return minute_candles.withColumns(
        {"open_time": F.timestamp_seconds(time), "close_time": minute_close(time)}
    )


def with_previous_prices(minute_candles: DataFrame, series: Series) -> DataFrame:
    """Add the previous candle's time, close and open. A series' first candle uses its own prices."""
    lag_columns = {
        "previous_close_price": "close_price",
        "previous_open_price": "open_price",
    }
    lagged_df = with_previous_values(
        minute_candles, series, {"previous_time": "time", **lag_columns}
    )
    is_first = F.col("previous_time").isNull()
    return lagged_df.withColumns(
        {
            name: F.when(is_first, F.col(source)).otherwise(F.col(name))
            for name, source in lag_columns.items()
        }
    )


def fill_missing_minutes(minute_candles: DataFrame, series: Series) -> DataFrame:
    """Fill the gaps between traded minutes with the forward-filled close and zero totals.

    Every row also gets the previous minute's close and open. The result is partitioned by series
    and spans of FILL_SPAN_SECONDS, so neither a long series nor a long gap ends up in one task.
    """
    traded_time = F.col("_traded")
    time = F.col("time")
    span_start = F.col("_span")
    fill_start = F.coalesce(F.col("previous_time") + MINUTE, traded_time)
    spans = F.sequence(
        floor_to(fill_start, FILL_SPAN_SECONDS),
        floor_to(traded_time, FILL_SPAN_SECONDS),
        F.lit(FILL_SPAN_SECONDS),
    )
    times = F.sequence(
        F.greatest(fill_start, span_start),
        F.least(traded_time, span_start + FILL_SPAN_SECONDS - MINUTE),
        F.lit(MINUTE),
    )
    exploded_df = (
        with_previous_prices(minute_candles, series)
        .withColumnRenamed("time", "_traded")
        .withColumn("_span", F.explode(spans))
        .repartition(*series.by, "_span")
        .withColumn("time", F.explode(times))
    )

    def fill_if_gap(name: str, fill_value: Column) -> Column:
        return F.when(time < traded_time, fill_value).otherwise(F.col(name))

    last_close = F.col("previous_close_price")
    fill_exprs = {name: fill_if_gap(name, last_close) for name in OHLC}
    fill_exprs |= {
        name: fill_if_gap(name, F.lit(0))
        for name in TRADE_TOTAL_COLUMNS
        if name in exploded_df.columns
    }
    fill_exprs["previous_open_price"] = F.when(time > fill_start, last_close).otherwise(
        F.col("previous_open_price")
    )
    return exploded_df.withColumns(fill_exprs).drop("_traded", "_span", "previous_time")


def to_export_layout(filled_candles: DataFrame) -> DataFrame:
    """Map `fill_missing_minutes` output to the CSV export schema, keeping its mislabeled columns."""
    return with_candle_times(filled_candles).select(
        "symbol",
        "open_time",
        *OHLCV,
        "close_time",
        F.col("quote_volume").alias("quote_asset_volume"),
        F.col("trade_count").cast("double").alias("taker_buy_asset_volume"),
        F.col("taker_buy_volume").alias("taker_buy_quote_volume"),
        F.col("taker_buy_quote_volume").alias("number_of_trades"),
        F.col("previous_close_price").alias("privious_close_price"),
        F.col("previous_open_price").alias("privious_open_price"),
        mid_price().alias("price"),
        price_change().alias("price_change"),
    )


def latest_version_aggs(id_column: str, columns: Sequence[str]) -> list[Column]:
    """Build aggregates that take the id and `columns` from the highest-id row, even if null."""
    value_aggs = (F.max_by(name, id_column).alias(name) for name in columns)
    return [F.max(id_column).alias(id_column), *value_aggs]


def get_latest_per_minute(
    candles: DataFrame,
    id_column: str = "candle_id",
    columns: Sequence[str] = OHLCV,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return the latest version of the candle for each symbol and minute.

    `also` holds extra aggregates, which are computed over all versions.
    """
    return (
        candles.filter(F.col("open_time").isNotNull())
        .groupBy("symbol", minute_start("open_time").alias("time"))
        .agg(*latest_version_aggs(id_column, columns), *also)
    )


def deduplicate(candles: DataFrame) -> DataFrame:
    """Keep the latest candle per symbol and minute, with a version count and whether any differ."""

    def has_conflicting_values(name: str) -> Column:
        has_nulls = F.count(name) < F.count("*")
        return (F.count(name) > 0) & (has_nulls | (F.min(name) < F.max(name)))

    is_corrected = F.greatest(*(has_conflicting_values(name) for name in OHLCV)).alias(
        "corrected"
    )
    return get_latest_per_minute(
        candles, also=[F.count("*").alias("deliveries"), is_corrected]
    )


def roll_up(
    minute_candles: DataFrame, periods: Mapping[str, int] = ROLLUP_PERIODS
) -> DataFrame:
    """Aggregate candles into `periods` (name to seconds), skipping nulls and negative volumes."""

    def minute_if_not_null(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.col("minute"))

    period_starts = (
        F.struct(
            F.lit(name).alias("period"),
            floor_to(F.col("minute"), seconds).alias("time"),
        )
        for name, seconds in periods.items()
    )
    return (
        minute_candles.withColumnRenamed("time", "minute")
        .select("*", F.inline(F.array(*period_starts)))
        .groupBy("symbol", "period", "time")
        .agg(
            F.min_by("open_price", minute_if_not_null("open_price")).alias(
                "open_price"
            ),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", minute_if_not_null("close_price")).alias(
                "close_price"
            ),
            F.sum(F.when(F.col("volume") >= 0, F.col("volume"))).alias("volume"),
            F.count("*").alias("minute_count"),
        )
    )


def classify_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Label each change with its upsert `action` on `stored`: inserted, unchanged or updated."""
    existing_df = stored.select(*MINUTE_KEY, F.struct(*OHLCV).alias("_old"))
    action = (
        F.when(F.col("_old").isNull(), "inserted")
        .when(F.col("_old") == F.struct(*OHLCV), "unchanged")
        .otherwise("updated")
    )
    return changes.join(existing_df, list(MINUTE_KEY), "left").select(
        *MINUTE_KEY, *OHLCV, action.alias("action")
    )


def get_latest_prices(prices: DataFrame, series: Series) -> DataFrame:
    """Return each series' latest row and its lag in seconds behind the latest row of any series."""
    value_columns = [
        name for name in prices.columns if name not in (*series.by, *series.order)
    ]
    latest_df = prices.groupBy(*series.by).agg(
        F.max(F.struct(*series.order, *value_columns)).alias("last")
    )
    latest_df = materialize(latest_df)
    max_time = latest_df.select(F.max("last.time")).scalar()
    return (
        latest_df.filter(F.col("last").isNotNull())
        .select(*series.by, "last.*")
        .withColumn("seconds_behind", max_time - F.col("time"))
    )


def filter_by_open_time_range(
    candles: DataFrame,
    bounds_df: DataFrame,
    start_time: Column | None,
    end_time: Column,
) -> DataFrame:
    """Keep candles that open between the min `start_time` and max `end_time` of `bounds_df`.

    The bounds are inclusive epoch seconds, collected as literals so that predicate pushdown can
    skip the rest of the archive. If `start_time` is None, there is no lower bound. If `bounds_df`
    has no non-null `end_time`, the result is empty.
    """
    start = F.lit(None) if start_time is None else F.min(start_time)
    start, end = bounds_df.agg(
        start.alias("start"), F.max(end_time).alias("end")
    ).first()
    if end is None:
        return candles.limit(0)
    if start is not None and start in _VALID_EPOCH_SECONDS:
        candles = candles.filter(
            F.col("open_time") >= F.timestamp_seconds(F.lit(start))
        )
    if end in _VALID_EPOCH_SECONDS:
        candles = candles.filter(
            F.col("open_time") < F.timestamp_seconds(F.lit(end + 1))
        )
    return candles


def get_actual_prices(candles: DataFrame) -> DataFrame:
    """Return one `actual` price per symbol and second, from the latest version that has a price."""
    return (
        candles.dropna(subset=["open_time", "high_price", "low_price"])
        .groupBy("symbol", epoch_seconds("open_time").alias("time"))
        .agg(F.max_by(mid_price(), "candle_id").alias("actual"))
    )
