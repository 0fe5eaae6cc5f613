"""Recursive multi-step forecasting, where each prediction is fed back as the next step's latest price.

Forecast steps must run sequentially, but they need only the latest 10,000 prices. Spark selects
those per series, and each forecast runs its entire horizon in a single task. The number of Spark
jobs is therefore independent of the number of steps.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.functions.times import HOUR, MINUTE, step_time
from pricecast.models.trees import Ensemble, build_ensembles
from pricecast.operators.frames import spread
from pricecast.operators.groups import ColumnBatch, map_groups, to_matrix
from pricecast.operators.series import (
    BLOCK,
    OWN,
    ROW_NO,
    Series,
    get_latest_rows,
    split_into_overlapping_blocks,
)
from pricecast.schemas import FEATURES, MOVING_AVG_COLUMNS, WINDOW_SIZES, columns_to_ddl

HISTORY_ROWS = max(WINDOW_SIZES)
FORECAST_SCHEMA = f"model_name string, step int, time bigint, {columns_to_ddl(MOVING_AVG_COLUMNS, 'double')}, prediction double"


@dataclass(frozen=True)
class Horizon:
    """Forecast horizon: the first step is `interval` seconds ahead, and steps are `stride` seconds apart.

    `stride` defaults to `interval`.
    """

    steps: int = 20
    interval: int = MINUTE
    stride: int | None = None

    def __post_init__(self):
        if (
            min(self.steps, self.interval, 1 if self.stride is None else self.stride)
            < 1
        ):
            raise ValueError(f"Steps, interval and stride must be positive in {self}.")

    def time(self, origin_time, step):
        """Return the timestamp of `step` for a history that ends at `origin_time`."""
        return step_time(origin_time, step, self.interval, self.stride)


def forecast(
    prices: DataFrame,
    series: Series,
    models: Mapping[str, Ensemble],
    horizon: Horizon,
    numbered: bool = False,
) -> DataFrame:
    """Forecast every series with each of the shared `models`, returning series keys and FORECAST_SCHEMA.

    A series is skipped if its latest 100 prices are all null. If `numbered` is set, each step also
    gets a `row_no` that continues from the row number of the latest price.
    """
    history_df = _get_recent_history(prices, series, numbered)
    schema = _get_forecast_schema(numbered)
    return map_groups(
        history_df,
        series.by,
        lambda history: _forecast_series(history, models, horizon),
        schema,
    )


def forecast_with_own_models(
    prices: DataFrame,
    series: Series,
    nodes: DataFrame,
    horizon: Horizon,
    numbered: bool = False,
) -> DataFrame:
    """Like `forecast`, but use per-series models built from the tree node table `nodes`."""

    def forecast_group(
        history: pa.Table, series_nodes: pa.Table
    ) -> Iterator[ColumnBatch]:
        return _forecast_series(history, build_ensembles(series_nodes), horizon)

    history_df = _get_recent_history(prices, series, numbered)
    schema = _get_forecast_schema(numbered)
    return map_groups(
        history_df, series.by, forecast_group, schema, spread(nodes, series.by)
    )


def run_backtest(
    prices: DataFrame,
    series: Series,
    model: Ensemble,
    horizon: Horizon,
    period_seconds: int = HOUR,
) -> DataFrame:
    """Run a rolling-origin backtest, forecasting from the last row of each `period_seconds` period.

    Each block of a series includes the lookback for all of its forecast origins, so history is
    copied once per block rather than once per origin.
    """

    def backtest_block(block: pa.Table) -> Iterator[ColumnBatch]:
        block = block.sort_by([(name, "ascending") for name in series.order])
        times = block["time"].to_numpy()
        is_period_end = np.append(np.diff(times // period_seconds) != 0, True)
        origin_indices = np.flatnonzero(is_period_end & block[OWN].to_numpy())
        history = to_matrix([block["price"]]).ravel()
        yield _forecast_recursively(
            history, origin_indices + 1, times[origin_indices], model, horizon
        )

    projected_df = prices.select(
        *dict.fromkeys([*series.by, *series.order, "time", "price"])
    )
    blocks = split_into_overlapping_blocks(
        projected_df, series, before=HISTORY_ROWS - 1, after=1
    ).drop(ROW_NO)
    keys = [*series.by, BLOCK]
    schema = "origin_time bigint, step int, time bigint, prediction double"
    return map_groups(spread(blocks, keys), keys, backtest_block, schema).drop(BLOCK)


def forecast_moving_average(
    prices: DataFrame, series: Series, horizon: Horizon, width: int = 100
) -> DataFrame:
    """Forecast without a model, predicting each price as the mean of the previous `width` values."""

    def append_prediction(history: Column, _: Column) -> Column:
        non_null_prices = F.array_compact(
            F.slice(history, -F.least(F.size(history), F.lit(width)), width)
        )
        total = F.aggregate(non_null_prices, F.lit(0.0), lambda acc, price: acc + price)
        return F.array_append(history, total / F.size(non_null_prices))

    oldest_first = F.sort_array(F.collect_list(F.struct("recency", "price")), asc=False)
    history_df = (
        get_latest_rows(prices, series, width)
        .groupBy(*series.by)
        .agg(
            F.max("time").alias("anchor"),
            F.count("price").alias("known"),
            oldest_first["price"].alias("history"),
        )
    )
    extended_history = F.aggregate(
        F.array_repeat(F.lit(0), horizon.steps), "history", append_prediction
    )
    predictions = F.slice(extended_history, -horizon.steps, horizon.steps)
    step = F.col("index") + 1
    return (
        history_df.filter(F.col("known") > 0)
        .select(*series.by, "anchor", F.posexplode(predictions).alias("index", "price"))
        .select(
            *series.by,
            step.alias("step"),
            horizon.time(F.col("anchor"), step.cast("long")).alias("time"),
            "price",
        )
    )


def generate_future_times(
    prices: DataFrame, series: Series, horizon: Horizon
) -> DataFrame:
    """Generate one row per series and forecast step, with the step number and its timestamp."""
    latest_times_df = prices.groupBy(*series.by).agg(F.max("time").alias("anchor"))
    origins_df = latest_times_df.dropna(subset=["anchor"])
    steps_df = origins_df.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(horizon.steps)))
    )
    time = horizon.time(F.col("anchor"), F.col("step").cast("long"))
    return steps_df.select(*series.by, "step", time.alias("time"))


def append_forecasts(history: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Union `history` (as step 0) with `forecasts`, renaming `prediction` to `price`.

    Columns are matched by name, and those missing from either side are filled with null.
    """
    future_df = forecasts.withColumnRenamed("prediction", "price")
    return history.withColumn("step", F.lit(0)).unionByName(
        future_df, allowMissingColumns=True
    )


def _get_recent_history(prices: DataFrame, series: Series, numbered: bool) -> DataFrame:
    columns = ("time", "price", ROW_NO) if numbered else ("time", "price")
    return get_latest_rows(prices, series, HISTORY_ROWS).select(
        *series.by, "recency", *columns
    )


def _get_forecast_schema(numbered: bool) -> str:
    return f"{FORECAST_SCHEMA}, {ROW_NO} bigint" if numbered else FORECAST_SCHEMA


def _forecast_series(
    history: pa.Table, models: Mapping[str, Ensemble], horizon: Horizon
) -> Iterator[ColumnBatch]:
    if history.num_rows == 0:
        return
    history = history.sort_by([("recency", "descending")])
    prices = to_matrix([history["price"]]).ravel()
    origin_times = history["time"].to_numpy()[-1:]
    for name, model in models.items():
        batch = _forecast_recursively(
            prices, np.array([len(prices)]), origin_times, model, horizon
        )
        if ROW_NO in history.column_names:
            batch = {**batch, ROW_NO: history[ROW_NO][-1].as_py() + batch["step"]}
        yield {**batch, "model_name": name}


def _forecast_recursively(
    prices: np.ndarray,
    end_indices: np.ndarray,
    origin_times: np.ndarray,
    model: Ensemble,
    horizon: Horizon,
) -> ColumnBatch:
    """Forecast from each history `prices[:end]` that has a non-NaN price in its smallest window."""
    is_valid = ~np.isnan(prices)
    counts = [
        _compute_frame_sums(is_valid, end_indices, width, horizon.steps)
        for width in WINDOW_SIZES
    ]
    has_price = counts[0][:, 0] > 0
    end_indices, origin_times, counts = (
        end_indices[has_price],
        origin_times[has_price],
        [count[has_price] for count in counts],
    )
    filled_prices = np.where(is_valid, prices, 0.0)
    sums = [
        _compute_frame_sums(filled_prices, end_indices, width, horizon.steps)
        for width in WINDOW_SIZES
    ]

    steps = np.arange(1, horizon.steps + 1)
    times = horizon.time(origin_times[:, None], steps)
    features = np.empty((*times.shape, len(FEATURES)))
    features[:, :, 0] = times
    predictions = np.empty(times.shape)
    for step_idx in range(horizon.steps):
        for col_idx, (width, total, count) in enumerate(
            zip(WINDOW_SIZES, sums, counts), start=1
        ):
            prior_predictions = predictions[:, max(step_idx - width, 0) : step_idx]
            num_values = count[:, step_idx] + prior_predictions.shape[1]
            features[:, step_idx, col_idx] = (
                total[:, step_idx] + prior_predictions.sum(axis=1)
            ) / num_values
        predictions[:, step_idx] = model.predict(features[:, step_idx])
    return {
        "origin_time": origin_times.repeat(horizon.steps),
        "step": np.tile(steps, len(origin_times)),
        "time": times.ravel(),
        **{
            name: features[:, :, col_idx].ravel()
            for col_idx, name in enumerate(MOVING_AVG_COLUMNS, start=1)
        },
        "prediction": predictions.ravel(),
    }


def _compute_frame_sums(
    values: np.ndarray, end_indices: np.ndarray, width: int, num_steps: int
) -> np.ndarray:
    """Sum the historical values still inside the sliding window, for each forecast origin and step."""
    padded = np.concatenate([np.zeros(width), values, [0.0]])
    num_evicted = min(num_steps, width)
    totals = np.zeros((len(end_indices), num_steps))
    totals[:, :num_evicted] = padded[end_indices[:, None] + np.arange(num_evicted)]
    if num_evicted < width and len(end_indices):
        retained_bounds = np.column_stack(
            [end_indices + num_evicted, end_indices + width]
        ).ravel()
        totals[:, -1] += np.add.reduceat(padded, retained_bounds)[::2]
    return totals[:, ::-1].cumsum(axis=1)[:, ::-1]
