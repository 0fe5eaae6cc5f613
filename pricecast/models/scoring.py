"""Score feature rows with tree ensembles."""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricecast import settings
from pricecast.models.trees import Ensemble, build_ensembles
from pricecast.operators.frames import collect_rows_by_key
from pricecast.operators.groups import ColumnBatch, map_groups, to_matrix
from pricecast.operators.series import ROW_NO, SeriesLookup
from pricecast.schemas import FEATURES, LABEL_COLUMN
from pricecast.sources.scratch import materialize

# Conservative estimate of the size of one node in a table or an Ensemble.
NODE_BYTES = 100

# Shared models are sent to every task. This allows for about 150 models of 100 full depth-6 trees.
MAX_SHARED_NODES = 2_000_000


def load_models(nodes: DataFrame) -> dict[str, Ensemble]:
    """Collect and validate the models shared by all series, keyed by `model_name`."""
    table = nodes.limit(MAX_SHARED_NODES + 1).toArrow()
    if table.num_rows > MAX_SHARED_NODES:
        raise ValueError(
            f"More than {MAX_SHARED_NODES:,} nodes are too many to share. Load fewer models at a "
            "time, or keep them in a table per series and use score_with_own_models."
        )
    return build_ensembles(table)


def load_model(nodes: DataFrame, name: str) -> Ensemble:
    """Collect and validate a single model from a node table."""
    models = load_models(nodes.filter(F.col("model_name") == name))
    if name not in models:
        raise LookupError(f"There is no model named {name!r}.")
    return models[name]


def with_prediction(
    features: DataFrame, model: Ensemble, name: str = "prediction"
) -> DataFrame:
    """Add the model's prediction to each row, or null if any feature is null."""

    @F.arrow_udf("double")
    def predict(*columns: pa.Array) -> pa.Array:
        return pa.array(model.predict(to_matrix(columns)))

    has_all_features = F.expr(
        " AND ".join(f"{feature} IS NOT NULL" for feature in FEATURES)
    )
    return features.withColumn(name, F.when(has_all_features, predict(*FEATURES)))


def score(features: DataFrame, models: Mapping[str, Ensemble]) -> DataFrame:
    """Return one row per input row and model, with `model_name` and `prediction` added."""
    scored_df, map_args = features, []
    for index, (name, model) in enumerate(models.items()):
        scored_df = with_prediction(scored_df, model, f"_output_{index}")
        map_args += [F.lit(name), F.col(f"_output_{index}")]
    prediction_map = F.create_map(*map_args).cast("map<string, double>")
    return scored_df.select(
        *features.columns, F.explode(prediction_map).alias("model_name", "prediction")
    )


def score_with_own_models(
    features: DataFrame, nodes: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Score each series with its own models from `nodes`. Series without a model are dropped.

    The output has the same columns as `score`. Models are not collected to the driver: each is
    cogrouped with the rows of its series, one `row_no` block at a time.
    """
    keys = [*by, "_chunk"]
    chunk_size = settings.block_rows(features.sparkSession)
    chunked_df = features.withColumn("_chunk", F.floor(F.col(ROW_NO) / chunk_size))
    models = materialize(collect_rows_by_key(nodes, by, "nodes"))
    max_nodes = models.agg(F.max(F.size("nodes"))).first()[0] or 0
    chunk_models_df = SeriesLookup(models, by, max_nodes * NODE_BYTES).attach(
        chunked_df.select(*keys).distinct()
    )
    passthrough_fields = [field for field in features.schema if field.name not in by]

    def predict(rows: pa.Table, series_nodes: pa.Table) -> Iterator[ColumnBatch]:
        rows = rows.sort_by(ROW_NO)
        feature_matrix = to_matrix(rows[name] for name in FEATURES)
        for name, model in build_ensembles(series_nodes).items():
            columns = {field.name: rows[field.name] for field in passthrough_fields}
            yield {
                **columns,
                "model_name": name,
                "prediction": model.predict(feature_matrix),
            }

    schema = (
        StructType(list(passthrough_fields))
        .add("model_name", "string")
        .add("prediction", "double")
    )
    chunk_nodes_df = chunk_models_df.select(*keys, F.inline("nodes"))
    return map_groups(chunked_df, keys, predict, schema, chunk_nodes_df).drop("_chunk")


def compute_staged_errors(rows: DataFrame, models: Mapping[str, Ensemble]) -> DataFrame:
    """Compute each model's RMSE on `rows` after each boosting stage.

    Each task reduces its rows to one sum per tree, so no per-row prediction is ever shuffled.
    """
    arrow_schema = pa.schema(
        {
            "model_name": pa.string(),
            "tree_no": pa.int32(),
            "rows": pa.int64(),
            "sum": pa.float64(),
        }
    )

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_count = 0
        error_sums = {name: 0.0 * model.tree_nos for name, model in models.items()}
        for batch in batches:
            values = to_matrix(batch.columns)
            row_count += len(values)
            for name, model in models.items():
                error_sums[name] += model.squared_errors(values[:, :-1], values[:, -1])
        for name, model in models.items():
            num_trees = len(model.tree_nos)
            columns = [
                [name] * num_trees,
                model.tree_nos,
                [row_count] * num_trees,
                error_sums[name],
            ]
            yield pa.record_batch(columns, arrow_schema)

    # Union in zero sums so that every tree appears in the result even when the input is empty.
    zero_sums_df = rows.sparkSession.createDataFrame(
        pa.Table.from_batches(compute_partial_sums([]), arrow_schema)
    )
    return (
        rows.select(*FEATURES, LABEL_COLUMN)
        .mapInArrow(compute_partial_sums, zero_sums_df.schema)
        .unionByName(zero_sums_df)
        .groupBy("model_name", "tree_no")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sqrt(F.try_divide(F.sum("sum"), F.sum("rows"))).alias("rmse"),
        )
    )
