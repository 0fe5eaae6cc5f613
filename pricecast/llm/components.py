"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return `node` and `label` for every node in `input_edges` (a, b). Connected nodes share a label.

    Each iteration relabels every node with whichever of itself and its neighbours has the lowest
    hash. This shrinks any graph by a constant fraction, so the number of iterations is logarithmic in
    its size. A label is one of the component's own nodes. Adjacency lists are never collected.
    """
    edges = materialize(_to_undirected_edges(input_edges))
    labels, iteration = None, 0
    while labels is None or not edges.isEmpty():
        mapping = materialize(_find_min_hash_neighbours(edges, iteration))
        edges = materialize(
            _to_undirected_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
            )
        )
        labels = mapping if labels is None else _relabel_nodes(labels, "label", mapping)
        iteration += 1
    return labels.select("node", "label")


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str):
        return F.xxhash64(F.lit(seed), column)

    min_hash_node = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_node.alias("label")
    )
    return candidates.groupBy("node").agg(
        F.min_by("label", hash_node("label")).alias("label")
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    mapping = mapping.select(F.col("node").alias(column), F.col("label").alias("new"))
    joined = df.join(mapping, column, "left")
    return joined.withColumn(column, F.coalesce("new", column)).drop("new")
