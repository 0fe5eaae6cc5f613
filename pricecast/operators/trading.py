"""Backtest of trading on the logged forecasts, excluding fees."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast.functions.times import DAY, epoch_seconds, utc_date
from pricecast.operators.accuracy import join_actuals
from pricecast.operators.series import Series, with_preceding_max
from pricecast.sources.scratch import materialize

# Order by negated time, so a max over preceding rows finds each run's next price (forward as-of join).
_REVERSE_TIME_SERIES = Series(("symbol",), ("back", "run_id"), period=DAY)


def simulate_trades(log_df: DataFrame, actuals_df: DataFrame) -> DataFrame:
    """Simulate one trade per run on its longest-horizon prediction, with `entry` price and `gain`.

    A trade enters at the first price at or after the second of issue and exits at the target time.
    Runs that lack a positive entry or exit price, or that predict no change, are skipped.
    """
    last_prediction = F.max(
        F.struct("step", F.col("target_time").alias("time"), "prediction")
    )
    negated_time = (-epoch_seconds("issued_at")).alias("back")
    runs_df = log_df.filter(F.isnotnull("prediction")).groupBy(
        "run_id", "symbol", "model_name", negated_time
    )
    runs_df = (
        runs_df.agg(last_prediction.alias("last")).select("*", "last.*").drop("last")
    )
    actuals_df = materialize(actuals_df)
    prices_df = actuals_df.select(
        "symbol", (-F.col("time")).alias("back"), F.col("actual").alias("quote")
    )
    events_df = materialize(runs_df.unionByName(prices_df, allowMissingColumns=True))
    quote = F.when(F.isnull("run_id"), F.struct("back", "quote"))
    entries_df = with_preceding_max(events_df, _REVERSE_TIME_SERIES, "next", quote)
    entries_df = entries_df.filter(
        F.isnotnull("run_id") & (-F.col("next.back") < F.col("time"))
    )

    entry_price = F.col("entry")
    direction = F.signum(F.col("prediction") - F.col("entry"))
    positions_df = join_actuals(
        entries_df.withColumn("entry", F.col("next.quote")), actuals_df
    )
    trades_df = positions_df.filter(
        (entry_price > 0) & (F.col("actual") > 0) & (direction != 0)
    )
    gain = (direction * (F.col("actual") - entry_price) / entry_price).alias("gain")
    return trades_df.select("run_id", "symbol", "model_name", "time", "entry", gain)


def compute_daily_returns(trades_df: DataFrame) -> DataFrame:
    """Compute the trade count, return, cumulative return and drawdown per model and UTC date."""
    daily_df = trades_df.groupBy(
        "model_name", utc_date(F.col("time")).alias("date")
    ).agg(F.count("*").alias("trade_count"), F.sum("gain").alias("day_return"))
    cumulative_window = Window.partitionBy("model_name").orderBy("date")
    peak_return = F.greatest(F.max("total_return").over(cumulative_window), F.lit(0.0))
    cumulative_df = daily_df.withColumn(
        "total_return", F.sum("day_return").over(cumulative_window)
    )
    return cumulative_df.withColumn("drawdown", peak_return - F.col("total_return"))
