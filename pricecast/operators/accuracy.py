"""Evaluate logged and published forecasts against actual prices.

`actuals` is always the output of `candles.get_actual_prices`. It has one row per symbol and time,
so duplicate candles never cause join fan-out.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.functions.numbers import root_mean_square
from pricecast.functions.times import DAY, MINUTE, step_time, utc_date
from pricecast.operators.frames import join_null_safe
from pricecast.operators.series import Series, with_preceding_max, with_previous_values
from pricecast.sources.scratch import materialize

# Expected number of forecast steps per run, by model name.
PLANNED_STEPS = {"shallow": 20, "deep": 4}


def deduplicate_predictions(forecast_log: DataFrame) -> DataFrame:
    """Return distinct log rows with a non-null prediction, renaming `target_time` to `time`."""
    return _filter_non_null_predictions(forecast_log).distinct()


def join_actuals(
    forecasts: DataFrame, actuals: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each forecast to its `actual` price, allowing for skew when many runs target one time.

    Spark only splits a skewed join if it shuffles both sides for that join, which null-safe keys
    force. With plain keys, `actuals` would keep the partitioning from its aggregation.
    """
    return join_null_safe(forecasts, actuals, ["symbol", "time"], how)


def compute_error_by_symbol(forecast_log: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute RMSE and MAE per symbol and model."""
    return (
        join_actuals(deduplicate_predictions(forecast_log), actuals, "left")
        .groupBy("symbol", "model_name")
        .agg(
            F.count("*").alias("forecast_count"),
            F.count("actual").alias("matched_count"),
            root_mean_square(_error_expr()).alias("rmse"),
            F.avg(F.abs(_error_expr())).alias("mae"),
        )
    )


def compute_error_by_step(forecast_log: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute RMS relative error per model and step, alongside the naive last-price baseline."""
    return (
        _with_naive_baseline(forecast_log, actuals)
        .groupBy("model_name", "step")
        .agg(
            F.count("*").alias("forecast_count"),
            root_mean_square(_error_expr() / F.col("actual")).alias("model_error"),
            root_mean_square(_error_expr("naive") / F.col("actual")).alias(
                "naive_error"
            ),
        )
    )


def compute_direction_accuracy(
    forecast_log: DataFrame, actuals: DataFrame
) -> DataFrame:
    """Compute directional accuracy per model and step, relative to the last known price.

    Forecasts whose actual price equals the last known price are excluded.
    """
    predicted_sign, actual_sign = (
        F.signum(F.col(name) - F.col("naive")) for name in ("prediction", "actual")
    )
    return (
        _with_naive_baseline(forecast_log, actuals)
        .filter(actual_sign != 0)
        .groupBy("model_name", "step")
        .agg(
            F.count("*").alias("forecast_count"),
            F.avg((predicted_sign == actual_sign).cast("int")).alias("hit_rate"),
            F.avg((actual_sign > 0).cast("int")).alias("rise_rate"),
        )
    )


def compute_revisions(forecast_log: DataFrame) -> DataFrame:
    """Summarize how much forecasts change between consecutive runs, per symbol and model.

    Only forecasts with the same target time are compared.
    """
    series = Series(("symbol", "model_name", "time"), ("issued_at", "run_id", "step"))
    series = series.sized_by(_filter_non_null_predictions(forecast_log))
    lagged_df = with_previous_values(
        deduplicate_predictions(forecast_log), series, {"old": "prediction"}
    )
    abs_change = F.abs(F.col("prediction") - F.col("old"))
    return lagged_df.groupBy("symbol", "model_name").agg(
        F.count_if(F.isnull("old")).alias("target_count"),
        F.count("old").alias("revision_count"),
        F.avg(abs_change).alias("avg_change"),
        F.max(abs_change).alias("max_change"),
    )


def get_last_known_prices(lookup_times: DataFrame, actuals: DataFrame) -> DataFrame:
    """As-of join each distinct (symbol, time) to the latest actual price at or before it."""
    events_df = actuals.unionByName(lookup_times, allowMissingColumns=True)
    events_df = events_df.withColumn("_asks", F.col("actual").isNull())
    observation = F.when(~F.col("_asks"), F.struct("time", "actual"))
    return (
        with_preceding_max(
            events_df,
            Series(("symbol",), ("time", "_asks"), DAY),
            "_known",
            observation,
        )
        .filter("_asks")
        .select("symbol", "time", F.col("_known.actual").alias("last_price"))
    )


def compute_error_quantiles(
    forecast_log: DataFrame, actuals: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Compute p50, p90 and p99 relative error per model and step, within `1 / accuracy` in rank."""
    quantiles = F.percentile_approx(
        F.abs(_error_expr()) / F.col("actual"), [0.5, 0.9, 0.99], accuracy
    )
    return (
        _join_positive_actuals(forecast_log, actuals)
        .groupBy("model_name", "step")
        .agg(
            F.count("*").alias("forecast_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ),
        )
    )


def with_prediction_intervals(
    forecasts: DataFrame,
    outcomes: DataFrame,
    by: Sequence[str],
    coverage: float = 0.9,
    accuracy: int = 10_000,
) -> DataFrame:
    """Add an empirical prediction interval, `lower` to `upper`, with the given `coverage`.

    `outcomes` holds past predictions with their `actual` price. Each series and step gets its own
    interval, estimated from `outcome_count` residuals relative to the prediction. The bounds are
    null if there are no residuals.
    """
    if not 0 < coverage < 1:
        raise ValueError(f"Coverage must lie between 0 and 1, not {coverage}.")
    keys, scale = [*by, "step"], F.abs("prediction")
    relative_residual = F.try_divide(-_error_expr(), scale)
    quantiles = F.percentile_approx(
        relative_residual, [(1 - coverage) / 2, (1 + coverage) / 2], accuracy
    )
    intervals_df = outcomes.groupBy(*keys).agg(
        F.count(relative_residual).alias("_misses"), quantiles.alias("_ends")
    )
    return join_null_safe(forecasts, intervals_df, keys, "left").select(
        *forecasts.columns,
        (F.col("prediction") + scale * F.get("_ends", 0)).alias("lower"),
        (F.col("prediction") + scale * F.get("_ends", 1)).alias("upper"),
        F.coalesce("_misses", F.lit(0)).alias("outcome_count"),
    )


def compute_published_error(documents: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute RMSE of the distinct predictions in decoded messages, per symbol and target date."""
    predictions_df = (
        documents.select("symbol", "time", "prediction").dropna().distinct()
    )
    return (
        join_actuals(predictions_df, actuals, "left")
        .groupBy("symbol", utc_date(F.col("time")).alias("date"))
        .agg(
            F.count("*").alias("published_count"),
            F.count("actual").alias("matched_count"),
            root_mean_square(_error_expr()).alias("rmse"),
        )
    )


def audit_runs(
    forecast_log: DataFrame,
    planned_steps: Mapping[str, int] = PLANNED_STEPS,
    interval: int = MINUTE,
) -> DataFrame:
    """Report each run's duplicate, null and missing steps, and whether its stride was doubled."""
    step = F.col("step")
    planned_steps_map = F.create_map(
        *(F.lit(item) for entry in planned_steps.items() for item in entry)
    )
    expected_steps = F.try_element_at(planned_steps_map, F.col("model_name"))

    def matches_stride(stride: int) -> Column:
        expected_time = step_time(
            F.col("anchor_time"), step.cast("long"), interval, stride
        )
        return F.bool_and(F.col("target_time") == expected_time)

    stride_status = (
        F.when(matches_stride(interval), "regular")
        .when(matches_stride(2 * interval), "doubled")
        .otherwise("other")
    )
    distinct_steps_df = forecast_log.groupBy(*forecast_log.columns).agg(
        F.count("*").alias("copies")
    )
    return distinct_steps_df.groupBy("run_id", "symbol", "model_name").agg(
        F.count("*").alias("step_count"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        F.count_if(F.col("prediction").isNull()).alias("null_steps"),
        (expected_steps - F.count_if(step.between(1, expected_steps))).alias(
            "missing_steps"
        ),
        stride_status.alias("clock"),
    )


def _filter_non_null_predictions(forecast_log: DataFrame) -> DataFrame:
    return forecast_log.filter(F.col("prediction").isNotNull()).withColumnRenamed(
        "target_time", "time"
    )


def _error_expr(prediction_column: str = "prediction") -> Column:
    return F.col(prediction_column) - F.col("actual")


def _join_positive_actuals(forecast_log: DataFrame, actuals: DataFrame) -> DataFrame:
    return join_actuals(
        deduplicate_predictions(forecast_log), actuals.filter(F.col("actual") > 0)
    )


def _with_naive_baseline(forecast_log: DataFrame, actuals: DataFrame) -> DataFrame:
    """Join forecasts to a positive `actual` and to `naive`, the last price as of their anchor time.

    Forecasts missing either value are dropped.
    """
    actuals = materialize(actuals)
    anchors_df = forecast_log.select(
        "symbol", F.col("anchor_time").alias("time")
    ).distinct()
    baseline_df = get_last_known_prices(anchors_df, actuals).dropna(
        subset=["last_price"]
    )
    baseline_df = baseline_df.withColumnsRenamed(
        {"time": "anchor_time", "last_price": "naive"}
    )
    return _join_positive_actuals(forecast_log, actuals).join(
        baseline_df, ["symbol", "anchor_time"]
    )
