"""Check training queries against reference SQL for exact outputs and accuracy thresholds for models."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricecast.models import evaluation
from pricecast.models.boosting import DEEP, SHALLOW
from pricecast.models.scoring import load_models
from pricecast.models.store import ModelStore
from pricecast.models.training import EmptyTrainingSetError
from pricecast.models.trees import Ensemble
from pricecast.operators.features import TICK_SERIES, get_tick_prices
from pricecast.plans import candles_sql, features_sql, shared_sql, training
from pricecast.schemas import FEATURES, MOVING_AVG_COLUMNS
from pricecast.sources.datasets import read_table
from tests import brute_force
from tests.support import assert_rows_equal, assert_tables_equal, data_dir, run_sql

LINE_FEATURES_SQL = f"""WITH {shared_sql.LINES_CTE}
    SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY time, line_id) AS row_no,
        0 AS step, time, price, {shared_sql.trailing_means_sql("PARTITION BY symbol ORDER BY time, line_id")}
    FROM (
        SELECT symbol, line_id, {shared_sql.seconds("open_time")} AS time,
            (high_price + low_price) / 2 AS price FROM good
    ) ORDER BY symbol, row_no"""
TICKS_SQL = f"""SELECT tick_id, {shared_sql.seconds("tick_time")} AS time, price,
    {shared_sql.trailing_means_sql("ORDER BY tick_time, tick_id", end=1)}
    FROM index_ticks WHERE tick_time IS NOT NULL ORDER BY tick_time, tick_id"""
PRICED_TICKS_SQL = (
    f"FROM ({features_sql.SINGLE_SERIES_MOVING_AVERAGES}) WHERE price IS NOT NULL"
)
PRICED_CANDLES_SQL = f"FROM ({features_sql.PRICE_FEATURES}) WHERE price IS NOT NULL"


@pytest.fixture(params=["provided", "odd"])
def folder(request, odd_dir) -> str:
    """Return the provided data directory, or the edge-case one with limits that split every long series."""
    if request.param == "provided":
        return data_dir("sf0.01")
    request.getfixturevalue("tiny_limits")
    return odd_dir


def sql_to_pandas(sql: str, folder: str) -> pd.DataFrame:
    return run_sql(sql, folder).to_pandas()


def spark_to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def rms(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def nan_to_none(prices: pd.Series) -> list:
    return [None if np.isnan(price) else price for price in prices]


def assert_forecast_continues_history(
    history: pd.DataFrame,
    forecast: pd.DataFrame,
    value_col: str,
    num_steps: int,
    interval: int = 60,
    in_band: bool = True,
) -> None:
    """Assert that the forecast extends the history and feeds each prediction into later steps' features."""
    forecast = forecast.sort_values("step")
    times = [history.time.max() + interval * step for step in range(1, num_steps + 1)]
    values = iter(forecast[value_col])
    expected = brute_force.forecast_recursively(
        nan_to_none(history.price), times, lambda _: next(values)
    )
    assert_rows_equal(
        list(
            forecast[["step", "time", *MOVING_AVG_COLUMNS, value_col]].itertuples(
                False, None
            )
        ),
        expected,
    )
    if in_band:
        assert is_in_band(history, forecast[value_col])


def is_in_band(history: pd.DataFrame, values: pd.Series) -> bool:
    """Return whether forecasts stay within the historical price range, widened by 5% at each end."""
    low = history.price.min()
    high = history.price.max()
    return values.between(low - 0.05 * abs(low), high + 0.05 * abs(high)).all()


def assert_symbol_forecasts(
    folder: str,
    forecasts: pd.DataFrame,
    value_col: str,
    num_steps: int,
    in_band: bool = True,
) -> None:
    histories = {
        symbol: history
        for symbol, history in sql_to_pandas(LINE_FEATURES_SQL, folder).groupby(
            "symbol"
        )
        if history.price.tail(100).notna().any()
    }
    assert set(forecasts.symbol) == set(histories)
    relative_deviations = []
    for symbol, forecast in forecasts.groupby("symbol"):
        assert_forecast_continues_history(
            histories[symbol], forecast, value_col, num_steps, in_band=in_band
        )
        prices = histories[symbol].price.dropna()
        estimates = np.array(
            [forecast[forecast.step == 1][value_col].item(), prices.mean()]
        )
        relative_deviations.append(np.abs(estimates / prices.iloc[-1] - 1))
    model_deviation, baseline_deviation = np.mean(relative_deviations, axis=0)
    assert model_deviation <= baseline_deviation / 2


def assert_messages(forecasts: pd.DataFrame, fields: list[str]) -> None:
    assert forecasts.msg_key.isna().all()
    assert [json.loads(payload) for payload in forecasts.msg_value] == forecasts[
        fields
    ].to_dict("records")


def test_publish_job(spark, folder, odd_dir, caplog):
    forecasts = spark_to_pandas(training.forecast_publish_job(spark, folder))
    assert_symbol_forecasts(
        folder, forecasts, "prediction", 20, in_band=folder != odd_dir
    )
    # Ensemble predictions are not clipped, so extreme spikes may push up to 5% of symbols out of the band.
    histories = sql_to_pandas(LINE_FEATURES_SQL, folder).groupby("symbol")
    by_symbol = forecasts.groupby("symbol")
    outliers = [
        s
        for s, forecast in by_symbol
        if not is_in_band(histories.get_group(s), forecast.prediction)
    ]
    assert len(outliers) <= np.ceil(0.05 * len(by_symbol))
    assert_messages(forecasts, ["symbol", "time", "prediction"])
    malformed_sql = f"WITH {shared_sql.LINES_CTE} FROM lines WHERE kind NOT IN ('good', 'blank', 'header')"
    assert f"Skipped {run_sql(malformed_sql, folder).num_rows} bad lines" in caplog.text


def test_extend_job(spark, folder, capsys):
    extended_df = training.forecast_extend_job(spark, folder)
    assert capsys.readouterr().out.count("avg_of_last_100_price") == 2
    assert_tables_equal(
        extended_df.where("step = 0"), run_sql(LINE_FEATURES_SQL, folder)
    )
    pdf = spark_to_pandas(extended_df).sort_values(["symbol", "step", "row_no"])
    assert (pdf.row_no == pdf.groupby("symbol").cumcount() + 1).all()
    assert_symbol_forecasts(folder, pdf[pdf.step > 0], "price", 4)


def test_hourly_job(spark, folder):
    hourly_sql = f"""SELECT symbol, time, (high_price + low_price) / 2 AS price
        FROM ({candles_sql.CANDLE_ROLLUP}) WHERE period = 'hour' ORDER BY time"""
    histories = {
        symbol: history
        for symbol, history in sql_to_pandas(hourly_sql, folder).groupby("symbol")
        if history.price.tail(100).notna().any()
    }
    forecasts = spark_to_pandas(training.hourly_forecast_job(spark, folder))
    assert set(forecasts.symbol) == set(histories)
    for symbol, forecast in forecasts.groupby("symbol"):
        assert_forecast_continues_history(
            histories[symbol], forecast, "prediction", 24, interval=3_600
        )


def test_single_series_job(spark, folder):
    forecasts = spark_to_pandas(training.single_series_forecast_job(spark, folder))
    history = sql_to_pandas(TICKS_SQL, folder)
    assert_forecast_continues_history(history, forecasts, "prediction", 20)
    assert_messages(forecasts, ["time", "prediction"])
    first_step = forecasts[forecasts.step == 1].iloc[0]
    deviation = abs(first_step.prediction - first_step[MOVING_AVG_COLUMNS[0]])
    assert history.price.count() < 10_000 or deviation <= history.price.std() / 2


@pytest.mark.parametrize(
    ("query", "sql", "bar"),
    [
        (training.train_gbt_shallow, PRICED_TICKS_SQL, 0.5),
        (training.train_gbt_stochastic, PRICED_TICKS_SQL, 0.25),
    ],
    ids=["shallow", "stochastic"],
)
def test_index_models_fit_training_data(spark, folder, query, sql, bar):
    result_df = query(spark, folder)
    assert_tables_equal(
        result_df.drop("prediction"),
        run_sql(sql, folder).select(result_df.columns[:-1]),
    )
    pdf = spark_to_pandas(result_df)
    assert rms(pdf.prediction - pdf.price) <= bar * pdf.price.std()


def test_mllib_model_exports_all_trees_and_fits_training_data(spark):
    folder = data_dir("sf0.001")
    model = Ensemble.from_nodes(training.train_gbt_mllib(spark, folder).toArrow())
    assert len(model.roots) == 100 and model.depth == 2
    pdf = sql_to_pandas(PRICED_TICKS_SQL, folder)
    errors = model.predict(pdf[list(FEATURES)].to_numpy(float)) - pdf.price
    assert rms(errors) <= pdf.price.std() / 2


def test_pooled_model_fits_all_symbols(spark):
    folder = data_dir("sf0.01")
    result_df = training.train_pooled_model(spark, folder)
    expected = run_sql(PRICED_CANDLES_SQL, folder).select(result_df.columns[:-1])
    assert_tables_equal(result_df.drop("prediction"), expected)
    pdf = spark_to_pandas(result_df)
    assert rms(pdf.prediction - pdf.price) <= pdf.price.std() / 4


def test_symbol_models_contain_all_trees_and_fit_training_data(spark):
    folder = data_dir("sf0.01")
    nodes = training.train_symbol_models(spark, folder).toArrow()
    histories = dict(list(sql_to_pandas(PRICED_CANDLES_SQL, folder).groupby("symbol")))
    assert set(nodes["symbol"].to_pylist()) == set(histories)
    normalized_rmses = []
    for symbol, history in histories.items():
        model = Ensemble.from_nodes(nodes.filter(np.array(nodes["symbol"]) == symbol))
        assert model.tree_nos.tolist() == list(range(100)) and model.depth <= 2
        errors = model.predict(history[list(FEATURES)].to_numpy(float)) - history.price
        if history.price.nunique() == 1:
            assert rms(errors) <= 1e-12 * history.price.max()
        elif len(history) >= 30:
            normalized_rmses.append(rms(errors) / history.price.std())
    assert np.median(normalized_rmses) <= 0.5


def test_shortest_moving_average_has_highest_feature_importance(spark):
    report = spark_to_pandas(
        training.feature_importance(spark, data_dir("sf0.01"))
    ).sort_values("feature_no")
    assert tuple(report.feature_name) == FEATURES
    assert 0 < report.split_count.sum() <= 300
    assert report.importance.sum() == pytest.approx(1)
    assert report.importance.argmax() == 1


def test_holdout_evaluates_latest_20_percent(spark, folder):
    results = spark_to_pandas(training.holdout_rmse(spark, folder))
    features = sql_to_pandas(
        f"{features_sql.LEAK_FREE_FEATURES} ORDER BY time, candle_id", folder
    ).dropna()
    expected, beats_baseline = [], []
    for symbol, history in features.groupby("symbol"):
        split_idx = 4 * len(history) // 5
        if split_idx:
            train_pdf = history[:split_idx]
            test_pdf = history[split_idx:]
            scored_pdf = results[results.symbol == symbol]
            expected += test_pdf[["candle_id", "symbol", "time", "price"]].itertuples(
                False, None
            )
            assert scored_pdf.rmse.to_numpy() == pytest.approx(
                rms(scored_pdf.prediction - scored_pdf.price)
            )
            if test_pdf.price.nunique() > 1:
                beats_baseline.append(
                    scored_pdf.rmse.max()
                    < 0.75 * rms(test_pdf.price - train_pdf.price.mean())
                )
    assert_rows_equal(list(results.iloc[:, :4].itertuples(False, None)), expected)
    assert folder != data_dir("sf0.01") or np.mean(beats_baseline) >= 0.25


def test_walk_forward(spark, folder):
    report = spark_to_pandas(training.walk_forward_validation(spark, folder))
    pdf = sql_to_pandas(TICKS_SQL, folder).dropna()
    expected = []
    for fold in range(1, 5):
        split_idx, end_idx = (len(pdf) * i // 5 for i in (fold, fold + 1))
        train_pdf = pdf[:split_idx]
        test_pdf = pdf[split_idx:end_idx]
        baseline_rmse = rms(test_pdf.price - train_pdf.price.mean())
        expected.append(
            (
                fold,
                split_idx,
                end_idx - split_idx,
                test_pdf.time.min(),
                test_pdf.time.max(),
                baseline_rmse,
            )
        )
    assert_rows_equal(
        list(report.drop(columns="rmse").itertuples(False, None)), expected
    )
    assert len(pdf) < 10_000 or (report.rmse < report.baseline_rmse).all()


def test_future_data_does_not_leak_into_earlier_folds(spark, odd_dir):
    prices_df = get_tick_prices(read_table(spark, odd_dir, "index_ticks"))
    perturbed_price = F.when(F.col("tick_id") > 1_700, F.col("price") * 50).otherwise(
        F.col("price")
    )
    expected_df, actual_df = (
        evaluation.evaluate_walk_forward(df, TICK_SERIES, SHALLOW).where("fold < 4")
        for df in (prices_df, prices_df.withColumn("price", perturbed_price))
    )
    assert_tables_equal(actual_df, expected_df)


def test_hyperparameter_search(spark, folder):
    report = spark_to_pandas(training.model_settings_search(spark, folder))
    pdf = sql_to_pandas(TICKS_SQL, folder).dropna()
    split_idx = 4 * len(pdf) // 5
    baseline_rmse = rms(pdf.price[split_idx:] - pdf.price[:split_idx].mean())
    grid = [
        (depth, trees, percent)
        for depth in (2, 6)
        for trees in (50, 100)
        for percent in (80, 100)
    ]
    assert_rows_equal(
        list(report.iloc[:, :5].itertuples(False, None)),
        [(*params, len(pdf) - split_idx, baseline_rmse) for params in grid],
    )
    ranked = report.sort_values(["rmse", "max_depth", "rounds", "sample_percent"])
    assert ranked.is_best.tolist() == [True] + [False] * 7
    assert len(pdf) < 10_000 or report.rmse.min() < baseline_rmse / 2


def test_best_model_is_saved_and_promoted(spark, folder, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    prices_df = get_tick_prices(read_table(spark, folder, "index_ticks"))
    existing_models = load_models(read_table(spark, folder, "tree_nodes"))
    report = spark_to_pandas(
        evaluation.run_champion_challenger(
            prices_df, TICK_SERIES, existing_models, store, DEEP
        )
    )
    report = report.set_index("model_name")
    pdf = sql_to_pandas(TICKS_SQL, folder).dropna()
    split_idx = 4 * len(pdf) // 5
    test_pdf = pdf[split_idx:]
    assert (report.test_rows == len(test_pdf)).all()
    models = {**existing_models, **load_models(store.nodes())}
    assert set(report.index) == set(models) == {"shallow", "deep", "retrained"}
    for name, model in models.items():
        errors = (
            model.predict(test_pdf[list(FEATURES)].to_numpy(float)) - test_pdf.price
        )
        assert report.rmse[name] == pytest.approx(rms(errors))
    assert (
        report.index[report.promoted].tolist()
        == [report.rmse.idxmin()]
        == [store.serving()]
    )
    assert len(pdf) < 10_000 or report.rmse["retrained"] < rms(
        test_pdf.price - pdf.price[:split_idx].mean()
    )


def test_no_model_is_promoted_when_save_fails(spark, odd_dir, tmp_path, monkeypatch):
    store = ModelStore(spark, str(tmp_path))
    monkeypatch.setattr(store, "save", lambda _: 1 / 0)
    prices_df = get_tick_prices(read_table(spark, odd_dir, "index_ticks"))
    with pytest.raises(ZeroDivisionError):
        evaluation.run_champion_challenger(prices_df, TICK_SERIES, {}, store, SHALLOW)
    assert store.serving() is None


@pytest.mark.parametrize(
    "query",
    [
        training.forecast_publish_job,
        training.forecast_extend_job,
        training.single_series_forecast_job,
        training.train_gbt_shallow,
        training.train_pooled_model,
    ],
)
def test_training_raises_on_empty_input(spark, empty_dir, query):
    with pytest.raises(EmptyTrainingSetError):
        query(spark, empty_dir)


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (training.train_symbol_models, 0),
        (training.holdout_rmse, 0),
        (training.walk_forward_validation, 0),
        (training.model_settings_search, 0),
        (training.retrain_and_promote, 0),
        (training.online_retrain_stream, 0),
        (training.feature_importance, 4),
    ],
)
def test_report_row_counts_on_empty_input(spark, empty_dir, query, rows):
    assert query(spark, empty_dir).count() == rows
