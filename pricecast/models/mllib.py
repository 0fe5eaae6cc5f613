"""Training with MLlib, for users who need an MLlib pipeline.

MLlib gives the first tree weight 1, so its models differ from those produced by `train`. This
module is never used as a fallback.

MLlib scans its input several times per tree. Rows in the same bins follow the same splits, so large
tables are pre-aggregated into one weighted row per cell (combination of bins). With squared error
loss, this gives the same splits, gains and leaves as training on all the binned rows.
"""

import sys

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.models.boosting import EDGE_ROWS, MAX_BINS, BoostSettings
from pricecast.operators.groups import to_matrix
from pricecast.schemas import FEATURES, LABEL_COLUMN
from pricecast.sources.scratch import materialize, new_scratch_path, get_scratch_root

# Up to this many rows, job startup dominates MLlib's runtime and pre-aggregation would save little.
MERGE_ROWS = 500_000

_BINS = [f"{name}_bin" for name in FEATURES]


def build_assembler() -> VectorAssembler:
    """Return an assembler that combines FEATURES, in order, into the vector column `features`."""
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features")


def fit_pipeline(rows: DataFrame, settings: BoostSettings) -> PipelineModel:
    """Fit an assembler and gradient-boosted trees on rows with no missing features or price.

    If the rows are pre-aggregated, the pipeline starts with a `Bucketizer` that bins the features.
    """
    # MLlib needs a checkpoint directory to truncate the lineage of its residuals.
    get_scratch_root(rows.sparkSession)
    regressor = GBTRegressor(
        labelCol=LABEL_COLUMN,
        lossType="squared",
        maxIter=settings.trees,
        maxDepth=settings.max_depth,
        maxBins=MAX_BINS,
        # MLlib fits trees after the first to twice the residual, so halve the rate to compensate.
        stepSize=settings.learning_rate / 2,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(settings.features_per_tree(len(FEATURES))),
        seed=settings.seed,
    )
    # Skip pre-aggregation when subsampling, since MLlib would sample whole cells instead of rows.
    if settings.row_share < 1 or (count := rows.count()) <= MERGE_ROWS:
        return Pipeline(stages=[build_assembler(), regressor]).fit(rows)
    bucketizer = _fit_bucketizer(rows, count, settings.seed)
    # Drop the column metadata so that MLlib treats the bins as ordered rather than categorical.
    group_keys = (F.col(name).cast("int").alias(name, metadata={}) for name in _BINS)
    aggregations = F.avg(LABEL_COLUMN).alias(LABEL_COLUMN), F.count("*").alias("rows")
    cells_df = materialize(
        bucketizer.transform(rows).groupBy(*group_keys).agg(*aggregations)
    )
    model = Pipeline(
        stages=[build_assembler().setInputCols(_BINS), regressor.setWeightCol("rows")]
    ).fit(cells_df)
    return PipelineModel([bucketizer, *model.stages])


def pipeline_to_nodes(spark: SparkSession, pipeline: PipelineModel) -> DataFrame:
    """Convert the trees of a fitted pipeline to a node table, including each split's `gain`."""
    gbt_model = pipeline.stages[-1]
    model_path = new_scratch_path(spark, "mllib-model")
    gbt_model.save(model_path)
    nodes_df = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
    is_leaf = F.col("leftChild") < 0
    # MLlib reports gain per row, and computes it on doubled residuals after the first tree.
    gain = (
        F.col("gain")
        * F.col("impurityStats")[0]
        / F.when(F.col("treeID") > 0, 4).otherwise(1)
    )
    threshold = F.get("split.leftCategoriesOrThreshold", 0)
    if isinstance(pipeline.stages[0], Bucketizer):
        threshold = _bin_upper_edge(
            pipeline.stages[0], F.col("split.featureIndex"), threshold
        )
    return nodes_df.select(
        F.col("treeID").alias("tree_no"),
        F.col("id").alias("node_no"),
        F.get(F.lit(list(gbt_model.treeWeights)), "treeID").alias("weight"),
        F.col("split.featureIndex").alias("feature_no"),
        F.when(is_leaf, 0.0).otherwise(threshold).alias("threshold"),
        F.col("leftChild").alias("left_no"),
        F.col("rightChild").alias("right_no"),
        F.when(is_leaf, F.col("prediction")).otherwise(0.0).alias("leaf_value"),
        F.when(is_leaf, 0.0).otherwise(gain).alias("gain"),
    )


def _fit_bucketizer(rows: DataFrame, count: int, seed: int) -> Bucketizer:
    """Fit equal-frequency bins. As in MLlib, the edges are computed from a bounded sample."""
    sample = rows.select(*FEATURES).sample(min(EDGE_ROWS / count, 1.0), seed).toArrow()
    # Buckets exclude their upper bound, whereas trees send values equal to the threshold left.
    upper_bounds = (
        np.nextafter(_edges(values), np.inf).tolist()
        for values in to_matrix(sample.columns).T
    )
    # Bucketizer requires at least two buckets, even for a constant feature.
    splits = [
        [-np.inf, *(bounds or [sys.float_info.max]), np.inf] for bounds in upper_bounds
    ]
    return Bucketizer(splitsArray=splits, inputCols=list(FEATURES), outputCols=_BINS)


def _edges(values: np.ndarray) -> np.ndarray:
    """Return equal-frequency bin edges, placed at midpoints between adjacent distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    edges = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) > MAX_BINS:
        edge_indices = []
        rows_per_bin = len(values) / MAX_BINS
        for index, cumulative_count in enumerate(
            (counts.cumsum() - counts / 2)[1:].tolist()
        ):
            if cumulative_count > rows_per_bin * (len(edge_indices) + 1):
                edge_indices.append(index)
        edges = edges[edge_indices]
    return np.unique(edges)


def _bin_upper_edge(
    bucketizer: Bucketizer, feature_no: Column, threshold: Column
) -> Column:
    """Return the largest feature value whose bin index is at most `threshold`."""
    edges = (
        F.lit(np.nextafter(splits[1:], -np.inf))
        for splits in bucketizer.getSplitsArray()
    )
    return F.get(F.get(F.array(*edges), feature_no), threshold.cast("int"))
