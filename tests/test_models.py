"""Test tree ensemble training, validation, persistence and scoring."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pricecast.models import mllib, scoring, store
from pricecast.models.boosting import (
    DEEP,
    SHALLOW,
    BoostSettings,
    TrainingRows,
    fit_trees,
)
from pricecast.models.scoring import (
    load_model,
    load_models,
    score_with_own_models,
    with_prediction,
)
from pricecast.models.store import ModelStore
from pricecast.models.training import WHOLE_TABLE, train
from pricecast.models.trees import InvalidModelError, Ensemble, build_ensembles
from pricecast.operators.series import Series
from pricecast.schemas import (
    FEATURES,
    MOVING_AVG_COLUMNS,
    NODE_COLUMNS,
    TREE_NODES_SCHEMA,
    columns_to_ddl,
)
from tests import brute_force, odd_data
from tests.odd_data import make_arrow_table, make_stump
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    create_df,
    to_sorted_rows,
)

SAMPLE_SCHEMA = f"symbol string, row_no bigint, time bigint, {columns_to_ddl(MOVING_AVG_COLUMNS, 'double')}, price double"
BY_SYMBOL = Series(("symbol",))
FEW_TREES = BoostSettings(max_depth=2, trees=6)


def make_samples(
    count: int, levels: int = 1_000_000, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Generate four features with at most `levels` distinct values each, and labels that depend on all four."""
    rng = np.random.default_rng(seed)
    features = rng.integers(levels, size=(count, 4)).astype(float)
    signal = (
        np.sin(6 * features[:, 1] / levels) + features @ [0.5, 0, 0.3, 0.2] / levels
    )
    return features, 100 + 10 * signal + rng.normal(size=count)


def make_samples_df(spark, rows_per_symbol: dict[str, int], levels: int = 1_000_000):
    rows = []
    for seed, (symbol, count) in enumerate(rows_per_symbol.items()):
        for row_no, (values, label) in enumerate(
            zip(*make_samples(count, levels, seed))
        ):
            rows.append(
                (symbol, row_no, int(values[0]), *values[1:], label * (1 + seed))
            )
    return create_df(spark, SAMPLE_SCHEMA, rows)


def fit(features: np.ndarray, labels: np.ndarray, params: BoostSettings) -> pa.Table:
    sampling_keys = np.random.default_rng(0).integers(-(2**63), 2**63, len(labels))
    nodes = pa.table(fit_trees(TrainingRows(features, labels, sampling_keys), params))
    return nodes.select(NODE_COLUMNS).cast(
        make_arrow_table(TREE_NODES_SCHEMA, []).schema.remove(0)
    )


def test_boosting_matches_exhaustive_split_search():
    features, labels = make_samples(40)
    expected = brute_force.fit_boosted_trees(
        features.tolist(), labels.tolist(), depth=2, trees=6
    )
    assert Ensemble.from_nodes(fit(features, labels, FEW_TREES)).predict(
        features
    ) == pytest.approx(expected)


def test_trees_respect_max_depth_and_feature_subsampling():
    nodes = fit(*make_samples(2_000), DEEP)
    assert Ensemble.from_nodes(nodes).depth == 6
    splits_by_tree = nodes.filter(pa.compute.field("feature_no") >= 0).group_by(
        "tree_no"
    )
    feature_counts = splits_by_tree.aggregate([("feature_no", "count_distinct")])[
        "feature_no_count_distinct"
    ]
    assert len(feature_counts) == 100 and max(feature_counts.to_pylist()) == 3


def test_sampling_is_determined_by_seed():
    features, labels = make_samples(200)
    by_seed = [
        fit(features, labels, BoostSettings(3, 5, row_share=0.8, seed=s))
        for s in (1, 1, 2)
    ]
    assert by_seed[0] == by_seed[1] != by_seed[2]


@pytest.mark.parametrize("count", [1, 300])
def test_constant_price_produces_single_leaf_trees(count):
    features, _ = make_samples(count)
    nodes = fit(features, np.full(count, 0.1), DEEP)
    assert nodes.num_rows == 100
    assert Ensemble.from_nodes(nodes).predict(features) == pytest.approx(0.1, rel=1e-12)


def test_scoring_slowly_varying_features_matches_brute_force():
    nodes = fit(*make_samples(500), BoostSettings(max_depth=4, trees=10))
    model = Ensemble.from_nodes(nodes)
    node_rows = to_sorted_rows(nodes)
    random_walk = (
        np.abs(np.random.default_rng(1).normal(0, 2_000, (1_500, 4)).cumsum(axis=0))
        + 400_000
    )
    expected = np.array(
        [brute_force.predict_from_nodes(node_rows, row) for row in random_walk]
    )
    assert model.predict(random_walk) == pytest.approx(expected)
    labels = random_walk[:, 0] / 4_000
    assert model.squared_errors(random_walk, labels)[-1] == pytest.approx(
        np.square(expected - labels).sum()
    )


@pytest.mark.parametrize(
    ("problem", "change"),
    [
        ("listed twice", lambda nodes: [*nodes, nodes[1]]),
        ("no root", lambda nodes: nodes[1:]),
        ("child is missing", lambda nodes: nodes[:2]),
        (
            "feature is unknown",
            lambda nodes: [("m", 0, 0, 1.0, 4, 0.0, 1, 2, 0.0), *nodes[1:]],
        ),
        ("cycle", lambda nodes: [*nodes[:2], ("m", 0, 2, 1.0, 1, 0.0, 0, 1, 0.0)]),
        (
            "not finite",
            lambda nodes: [*nodes[:2], ("m", 0, 2, 1.0, -1, 0.0, -1, -1, None)],
        ),
    ],
)
def test_invalid_models_are_rejected(problem, change):
    with pytest.raises(InvalidModelError, match=f"'m'.*{problem}"):
        build_ensembles(
            make_arrow_table(
                TREE_NODES_SCHEMA, change(make_stump("m", 0, 1.0, (1, 5.0), (1.0, 2.0)))
            )
        )


def test_loading_validates_model_name_and_node_count(spark, monkeypatch):
    nodes_df = create_df(spark, TREE_NODES_SCHEMA, odd_data.tree_nodes())
    with pytest.raises(LookupError, match="no model named 'other'"):
        load_model(nodes_df, "other")
    monkeypatch.setattr(scoring, "MAX_SHARED_NODES", 5)
    with pytest.raises(ValueError, match="too many to share"):
        load_models(nodes_df)


def test_value_at_threshold_goes_left_and_null_feature_predicts_null(spark):
    model = build_ensembles(
        make_arrow_table(
            TREE_NODES_SCHEMA, make_stump("m", 0, 0.5, (1, 5.0), (2.0, 4.0))
        )
    )["m"]
    df = create_df(
        spark,
        SAMPLE_SCHEMA,
        [("A", i, 0, mean, 0.0, 0.0, None) for i, mean in enumerate([5.0, 5.1, None])],
    )
    assert_rows_equal(
        with_prediction(df, model).select("row_no", "prediction"),
        [(0, 1.0), (1, 2.0), (2, None)],
    )


def fit_and_predict(df, params: BoostSettings = FEW_TREES) -> pa.Table:
    scored_df = score_with_own_models(
        df, train(df, BY_SYMBOL, {"m": params}), ["symbol"]
    )
    return scored_df.select("symbol", "row_no", "prediction").toArrow()


def test_prediction_equals_sum_of_leaf_contributions(spark):
    df = make_samples_df(spark, {"A": 300})
    nodes_df = train(df, WHOLE_TABLE, {"m": SHALLOW})
    node_rows = to_sorted_rows(nodes_df.select(*NODE_COLUMNS))
    extreme_features = np.array(np.meshgrid(*[[-1e7, 1e7]] * 4)).reshape(4, -1).T
    expected = [
        brute_force.predict_from_nodes(node_rows, row) for row in extreme_features
    ]
    assert load_model(nodes_df, "m").predict(extreme_features) == pytest.approx(
        expected
    )


def test_model_does_not_depend_on_partitioning(spark, either_limits):
    df = make_samples_df(spark, {"long": 2_000, "short": 60})
    params = BoostSettings(max_depth=4, trees=10, row_share=0.8, feature_share=0.8)
    assert_tables_equal(
        fit_and_predict(df.repartition(3), params),
        fit_and_predict(df.orderBy(F.desc("time")), params),
    )


def test_exported_mllib_trees_match_pipeline_predictions(spark):
    df = make_samples_df(spark, {"A": 300})
    pipeline = mllib.fit_pipeline(
        df, BoostSettings(3, 4, row_share=0.8, feature_share=0.8)
    )
    model = Ensemble.from_nodes(mllib.pipeline_to_nodes(spark, pipeline).toArrow())
    assert len(model.roots) == 4
    assert_tables_equal(
        with_prediction(df, model), pipeline.transform(df).drop("features")
    )


def test_mllib_fits_same_trees_on_preaggregated_rows(spark, monkeypatch):
    def fit_and_export():
        pipeline = mllib.fit_pipeline(df, FEW_TREES)
        return pipeline, mllib.pipeline_to_nodes(spark, pipeline).toArrow()

    # One feature has more distinct values than bins, one is constant, and many rows share each bin combination.
    df = make_samples_df(spark, {"A": 3_000}).withColumns(
        {
            "time": F.expr("time % 2"),
            MOVING_AVG_COLUMNS[1]: F.lit(7.0),
            MOVING_AVG_COLUMNS[2]: F.floor(F.col(MOVING_AVG_COLUMNS[2]) / 5e5),
        }
    )
    _, expected = fit_and_export()
    row_counts = []
    original_fit = mllib.GBTRegressor.fit
    monkeypatch.setattr(mllib, "MERGE_ROWS", 0, raising=False)
    monkeypatch.setattr(
        mllib.GBTRegressor,
        "fit",
        lambda self, train_df: row_counts.append(train_df.count())
        or original_fit(self, train_df),
    )
    pipeline, nodes = fit_and_export()
    assert row_counts[0] <= 4 * mllib.MAX_BINS
    assert_tables_equal(nodes, expected)

    model = Ensemble.from_nodes(nodes)
    thresholds = [
        node["threshold"] for node in nodes.to_pylist() if node["feature_no"] == 1
    ]
    test_df = df.unionByName(
        df.limit(5).withColumn(MOVING_AVG_COLUMNS[0], F.explode(F.lit(thresholds)))
    )
    expected_df = pipeline.transform(test_df).select(*df.columns, "prediction")
    assert_tables_equal(with_prediction(test_df, model), expected_df)


def test_save_overwrites_matching_model_and_preserves_others(spark, tmp_path):
    model_store = ModelStore(spark, str(tmp_path), ["symbol"])
    initial_df = train(
        make_samples_df(spark, {"A": 50, "B": 50}), BY_SYMBOL, {"m": SHALLOW}
    )
    retrained_df = train(make_samples_df(spark, {"A": 60}), BY_SYMBOL, {"m": FEW_TREES})
    model_store.save(initial_df)
    model_store.save(retrained_df)
    assert_tables_equal(
        model_store.nodes(), initial_df.filter("symbol = 'B'").union(retrained_df)
    )


def test_reload_preserves_predictions_and_validates_feature_order(
    spark, tmp_path, monkeypatch
):
    df = make_samples_df(spark, {"A": 200})
    nodes_df = train(df, WHOLE_TABLE, {"m": FEW_TREES})
    ModelStore(spark, str(tmp_path)).save(nodes_df)
    reloaded = load_model(ModelStore(spark, str(tmp_path)).nodes(), "m")
    assert_tables_equal(
        with_prediction(df, reloaded), with_prediction(df, load_model(nodes_df, "m"))
    )
    monkeypatch.setattr(store, "FEATURES", FEATURES[::-1])
    with pytest.raises(PySparkException, match="other features"):
        ModelStore(spark, str(tmp_path)).nodes().collect()


def test_boost_settings_reject_zero_subsampling_rate():
    with pytest.raises(ValueError, match="Cannot train"):
        BoostSettings(max_depth=2, row_share=0)
