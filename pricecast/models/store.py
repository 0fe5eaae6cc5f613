"""Persist trained models and track which one serves forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricecast.models.training import TRAINED_NODE
from pricecast.operators.frames import collect_rows_by_key
from pricecast.schemas import FEATURES
from pricecast.sources.tables import KeyedTable, Table


class ModelStore:
    """A store of trained models, keyed by name and optionally by series.

    Each model is stored as one row, so an upsert replaces it entirely without affecting the others.
    """

    def __init__(self, spark: SparkSession, path: str, by: Sequence[str] = ()):
        self.spark = spark
        self.keys = [*by, "model_name"]
        keys_ddl = ", ".join(f"{key} string" for key in self.keys)
        schema = f"{keys_ddl}, feature_names array<string>, nodes array<struct<{TRAINED_NODE}>>"
        self._models = KeyedTable(spark, f"{path}/models", schema, self.keys)
        self._serving = Table(spark, f"{path}/serving", "model_name string")

    def save(self, nodes: DataFrame, version: int | None = None) -> None:
        """Upsert the output of `train`, together with its ordered feature names."""
        node_columns = StructType.fromDDL(TRAINED_NODE).fieldNames()
        models_df = collect_rows_by_key(
            nodes.select(*self.keys, *node_columns), self.keys, "nodes"
        )
        self._models.upsert(
            models_df.withColumn("feature_names", F.lit(list(FEATURES))), version
        )

    def drop(self, keys: DataFrame) -> None:
        """Soft-delete the models matching `keys` by upserting them with an empty node array."""
        empty_nodes = F.array().cast(self._models.schema["nodes"].dataType)
        tombstone_columns = {
            "nodes": empty_nodes,
            "feature_names": F.lit(list(FEATURES)),
        }
        self._models.upsert(keys.withColumns(tombstone_columns))

    def nodes(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the stored models as a node table, optionally filtered to `keys`.

        Reading fails if a model was saved with different features or a different feature order.
        """
        features_match = F.col("feature_names") == F.lit(list(FEATURES))
        error_message = F.concat(
            F.lit("Model was trained on other features: "), "model_name"
        )
        nodes = F.when(features_match, F.col("nodes")).otherwise(
            F.raise_error(error_message)
        )
        models_df = self._models.read() if keys is None else self._models.lookup(keys)
        return models_df.select(*self.keys, F.inline(nodes))

    def promote(self, model_name: str) -> None:
        """Set `model_name` as the serving model."""
        serving_df = self.spark.range(1, numPartitions=1).select(
            F.lit(model_name).alias("model_name")
        )
        self._serving.replace(serving_df)

    def serving(self) -> str | None:
        """Return the name of the most recently promoted model, or None if there is none."""
        row = self._serving.read().first()
        return None if row is None else row.model_name
