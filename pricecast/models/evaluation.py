"""Out-of-time model evaluation: test rows always come after the training rows.

All functions take prices and compute means that exclude the current row. Otherwise the target
price would leak into its own features.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricecast.functions.numbers import root_mean_square
from pricecast.models.boosting import BoostSettings
from pricecast.models.scoring import (
    compute_staged_errors,
    load_model,
    load_models,
    score,
    score_with_own_models,
)
from pricecast.models.store import ModelStore
from pricecast.models.training import WHOLE_TABLE, train
from pricecast.models.trees import Ensemble
from pricecast.operators.features import filter_trainable_rows
from pricecast.operators.means import compute_block_means
from pricecast.operators.series import BLOCK, OWN, Series, SeriesLookup
from pricecast.schemas import LABEL_COLUMN
from pricecast.sources.scratch import materialize

# Number of chronological splits per series. The last split is the holdout set.
N_SPLITS = 5


def build_feature_splits(
    prices_df: DataFrame, series: Series, n_splits: int = N_SPLITS
) -> DataFrame:
    """Return the trainable feature rows with their split number `part` and the series' `row_count`.

    For a series with n trainable rows, split k ends at row floor(n * k / n_splits).
    """
    features_df = filter_trainable_rows(
        compute_block_means(prices_df, series, include_current=False).filter(OWN)
    )
    numbered_df = materialize(
        features_df.withColumn("_place", F.row_number().over(series.window(BLOCK)))
    )
    block_keys = [*series.by, BLOCK]
    series_window = Window.partitionBy(*series.by)
    offsets_df = (
        numbered_df.groupBy(*block_keys)
        .count()
        .select(
            *block_keys,
            (F.sum("count").over(series_window.orderBy(BLOCK)) - F.col("count")).alias(
                "_before"
            ),
            F.sum("count").over(series_window).alias("row_count"),
        )
    )
    split_no = F.expr(
        f"int(((_before + _place) * {n_splits} + row_count - 1) div row_count)"
    )
    splits_df = (
        SeriesLookup(offsets_df, block_keys)
        .attach(numbered_df)
        .withColumn("part", split_no)
    )
    return splits_df.drop("_before", "_place", BLOCK, OWN)


def holdout(prices_df: DataFrame, series: Series) -> tuple[DataFrame, DataFrame]:
    """Split each series' feature rows into training and test sets, holding out the latest split.

    Series with only one trainable row are excluded from both.
    """
    splits_df = build_feature_splits(prices_df, series).filter(F.col("row_count") > 1)
    return splits_df.filter(F.col("part") < N_SPLITS), splits_df.filter(
        F.col("part") == N_SPLITS
    )


def predict_holdout(
    prices_df: DataFrame, series: Series, settings: BoostSettings
) -> DataFrame:
    """Train a model per series and return the test rows with `prediction` and the series' `rmse`."""
    series = series.sized_by(prices_df)
    train_df, test_df = holdout(prices_df, series)
    nodes_df = train(train_df, series, {"holdout": settings})
    scored_df = materialize(score_with_own_models(test_df, nodes_df, series.by))
    errors_df = scored_df.groupBy(*series.by).agg(_rmse().alias("rmse"))
    return SeriesLookup(errors_df, series.by).attach(scored_df)


def measure_range_drift(prices_df: DataFrame, series: Series) -> DataFrame:
    """Count the test prices that fall outside the range of the training prices, per series.

    Trees do not extrapolate, so no model fitted on the training set can predict those prices.
    """
    train_df, test_df = holdout(prices_df, series)
    ranges_df = train_df.groupBy(*series.by).agg(
        F.min(LABEL_COLUMN).alias("lowest_trained"),
        F.max(LABEL_COLUMN).alias("highest_trained"),
    )
    return (
        SeriesLookup(ranges_df, series.by)
        .attach(test_df)
        .groupBy(*ranges_df.columns)
        .agg(
            F.count("*").alias("test_rows"),
            F.count_if(F.col(LABEL_COLUMN) < F.col("lowest_trained")).alias(
                "below_range"
            ),
            F.count_if(F.col(LABEL_COLUMN) > F.col("highest_trained")).alias(
                "above_range"
            ),
        )
    )


def evaluate_walk_forward(
    prices_df: DataFrame, series: Series, settings: BoostSettings, n_folds: int = 4
) -> DataFrame:
    """Run walk-forward validation, testing each fold with a model trained on all earlier splits."""
    splits_df = build_feature_splits(prices_df, series, n_folds + 1).filter(
        F.col("row_count") > n_folds
    )
    train_df = splits_df.filter(F.col("part") <= n_folds).withColumn(
        "fold", F.explode(F.sequence("part", F.lit(n_folds)))
    )
    test_df = splits_df.filter(F.col("part") > 1).withColumn("fold", F.col("part") - 1)
    baselines_df = train_df.groupBy("fold").agg(
        F.count("*").alias("train_rows"), F.avg(LABEL_COLUMN).alias("baseline")
    )
    nodes_df = train(train_df, Series(("fold",)), {"fold": settings})
    scored_df = score_with_own_models(test_df, nodes_df, ["fold"])
    return (
        SeriesLookup(baselines_df, ["fold"])
        .attach(scored_df)
        .groupBy("fold", "train_rows")
        .agg(
            F.count("*").alias("test_rows"),
            F.min("time").alias("test_start"),
            F.max("time").alias("test_end"),
            _rmse("baseline").alias("baseline_rmse"),
            _rmse().alias("rmse"),
        )
    )


def grid_search_settings(
    prices_df: DataFrame,
    series: Series,
    depths: Sequence[int] = (2, 6),
    tree_counts: Sequence[int] = (50, 100),
    sample_percents: Sequence[int] = (80, 100),
) -> DataFrame:
    """Compute the holdout error for every hyperparameter combination and flag the best one.

    All models are trained together. A model with fewer trees is a prefix of
    the one with more, so it does not need to be trained separately.
    """
    train_df, test_df = holdout(prices_df, series)
    base_settings = BoostSettings(max_depth=0, trees=max(tree_counts))
    param_grid = {
        f"{depth}/{percent}": replace(
            base_settings,
            max_depth=depth,
            row_share=percent / 100,
            feature_share=percent / 100,
        )
        for depth, percent in product(depths, sample_percents)
    }
    errors_df = compute_staged_errors(
        test_df, load_models(train(train_df, WHOLE_TABLE, param_grid))
    )
    mean_price = train_df.select(F.avg(LABEL_COLUMN)).scalar()
    baseline_rmse = (
        test_df.withColumn("baseline", mean_price).select(_rmse("baseline")).scalar()
    )
    name_parts = F.split("model_name", "/")
    results_df = errors_df.filter((F.col("tree_no") + 1).isin(*tree_counts)).select(
        name_parts[0].cast("int").alias("max_depth"),
        (F.col("tree_no") + 1).alias("rounds"),
        name_parts[1].cast("int").alias("sample_percent"),
        F.col("row_count").alias("test_rows"),
        baseline_rmse.alias("baseline_rmse"),
        "rmse",
    )
    return _flag_best(
        results_df, "is_best", ["rmse", "max_depth", "rounds", "sample_percent"]
    )


def run_champion_challenger(
    prices_df: DataFrame,
    series: Series,
    incumbents: Mapping[str, Ensemble],
    store: ModelStore,
    settings: BoostSettings,
    challenger_name: str = "retrained",
) -> DataFrame:
    """Train and save a challenger, then promote the model with the lowest holdout error.

    The challenger is reloaded from the store before evaluation, so the promotion record never
    references a partially saved model. Incumbents win ties.
    """
    if challenger_name in incumbents:
        raise ValueError(
            f"A model named {challenger_name!r} already competes; choose another name."
        )
    train_df, test_df = holdout(prices_df, series)
    models = dict(incumbents)
    if not train_df.isEmpty():
        store.save(train(train_df, WHOLE_TABLE, {challenger_name: settings}))
        models[challenger_name] = load_model(store.nodes(), challenger_name)
    errors_df = (
        score(test_df, models)
        .groupBy("model_name")
        .agg(F.count("*").alias("test_rows"), _rmse().alias("rmse"))
    )
    results_df = _flag_best(
        errors_df,
        "promoted",
        ["rmse", F.col("model_name") == challenger_name, "model_name"],
    )
    winner = results_df.filter("promoted").first()
    if winner is not None:
        store.promote(winner.model_name)
    return results_df


def _rmse(prediction_column: str = "prediction") -> Column:
    return root_mean_square(F.col(prediction_column) - F.col(LABEL_COLUMN))


def _flag_best(
    results_df: DataFrame, flag_column: str, order_by: Sequence[Column | str]
) -> DataFrame:
    results_df = materialize(results_df)
    sort_key = F.struct(*order_by)
    return results_df.withColumn(
        flag_column, sort_key == results_df.select(F.min(sort_key)).scalar()
    )
