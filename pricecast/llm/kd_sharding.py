"""Partition documents into size-balanced shards by metadata, using only DataFrame functions.

A k-d tree splits each bounding box along its widest dimension at the byte-weighted median, until
every leaf reaches the target size. Similar documents are co-located, so readers can prune shards.
"""

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from pricecast.llm.rows import identity, unique_column_name, with_offsets
from pricecast.llm.words import whole_text
from pricecast.sources.scratch import materialize

# The tree is embedded in the query plan, and each collected histogram has at most _MAX_BINS rows.
MAX_SHARDS = 1 << 17
_MAX_BINS, _BINS_PER_NODE = 1 << 19, 1024

# A split key is a grid coordinate followed by hash bits that break ties on that coordinate.
_GRID_BITS = _TIE_BITS = 31
_MAX_CUT = 1 << (_GRID_BITS + _TIE_BITS)


@dataclass
class _KdTree:
    """K-d tree stored in level order. Node n routes keys above its cut to 2n + 2, others to 2n + 1."""

    dimensions: list[int] = field(default_factory=list)
    cuts: list[int] = field(default_factory=list)

    def key(self, node: Column, keys: Column) -> Column:
        return keys[_lookup_constant(self.dimensions, node).cast("int")]

    def child(self, node: Column, keys: Column) -> Column:
        return (
            2 * node
            + 1
            + (self.key(node, keys) > _lookup_constant(self.cuts, node)).cast("int")
        )

    def leaf(self, keys: Column) -> Column:
        # Use a fold: one column per level would be inlined into filters and grow exponentially.
        keys_per_level = F.array_repeat(keys, len(self.cuts).bit_length())
        return F.aggregate(keys_per_level, F.lit(0), self.child)


@dataclass
class _MedianSearch:
    """Search state for a node's median: the remaining key range and the bytes needed from it."""

    low: int
    high: int
    wanted: float


def shard_documents(
    docs: DataFrame,
    dimensions: Sequence[str],
    n_shards: int | None = None,
    target_bytes: int | None = None,
    *,
    size: Column | None = None,
    tie: Column | None = None,
) -> DataFrame:
    """Add `size` (UTF-8 bytes plus one), `shard` and `slot` (contiguous 0-based index per shard).

    Pass either `n_shards` or `target_bytes` per shard. Each split is within half a document of its
    target byte count. `dimensions` are min-max scaled over the corpus; numeric and temporal values
    keep their order, and other types are treated as categorical. A hash of id and text breaks ties,
    so heavily skewed values are split like any other. Slots are ordered by that hash, which
    randomizes row order within each shard. To shard a narrow projection without `text`, pass a
    `size` column and a `tie` column to hash.

    A null text has size 1, and null dimension values sort first. Rows with equal id, text and
    dimensions get adjacent slots in the same shard. Other columns are preserved unless they share a
    name with an output column. Empty input returns an empty result.
    """
    if (n_shards is None) == (target_bytes is None) or not dimensions:
        raise ValueError("Give some dimensions, and either n_shards or target_bytes.")
    hash_col, keys_col, node_col = (
        unique_column_name(docs, name) for name in ("draw", "keys", "node")
    )
    coordinates = F.array(*(_coordinate(docs, name) for name in dimensions))
    size = stored_size() if size is None else size
    tie = identity() if tie is None else tie
    hashed_df = docs.withColumns(
        {hash_col: F.xxhash64(tie), keys_col: coordinates, "size": size}
    )
    metadata_df = materialize(hashed_df.select(hash_col, "size", keys_col))

    axes = [F.col(keys_col)[axis] for axis in range(len(dimensions))]
    stats = metadata_df.agg(
        F.sum("size"), *(F.array(F.min(x), F.max(x)) for x in axes)
    ).first()
    if n_shards is None:
        n_shards = max(math.ceil((stats[0] or 0) / target_bytes), 1)
    if not 0 < n_shards <= MAX_SHARDS:
        raise ValueError(
            f"Between 1 and {MAX_SHARDS} shards are supported, not {n_shards}."
        )
    split_keys = F.array(
        *(_split_key(x, *bounds, F.col(hash_col)) for x, bounds in zip(axes, stats[1:]))
    )

    tree, shard_counts = _KdTree(), [n_shards]
    points_df = metadata_df.select(
        F.lit(0).alias("node"), "size", split_keys.alias("keys"), hash_col
    )
    while max(shard_counts) > 1:
        _split_level(tree, points_df, shard_counts, len(dimensions))
        points_df = materialize(
            points_df.withColumn("node", tree.child(F.col("node"), F.col("keys")))
        )
        shard_counts = [
            child_count
            for count in shard_counts
            for child_count in (count - count // 2, count // 2)
        ]

    keyed_df = hashed_df.withColumn(keys_col, split_keys)
    slotted_df = with_offsets(
        keyed_df.withColumn(node_col, F.coalesce(tree.leaf(F.col(keys_col)), F.lit(0))),
        points_df.withColumnRenamed("node", node_col),
        "slot",
        group=node_col,
        draw=hash_col,
        ties=[F.col("doc_id"), F.col(keys_col)],
        weight=F.lit(1).cast("long"),
        group_rows=[
            row["count"] for row in points_df.groupBy("node").count().collect()
        ],
    )
    shard = _lookup_constant(
        [0, *accumulate(shard_counts)], F.col(node_col) - len(tree.cuts)
    ).cast("int")
    return slotted_df.withColumn("shard", shard).drop(hash_col, keys_col, node_col)


def stored_size() -> Column:
    """Return a document's size in a shard: the UTF-8 bytes of its text plus one separator byte."""
    return F.octet_length(whole_text()).cast("long") + 1


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `shard_documents` as Parquet, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _coordinate(docs: DataFrame, name: str) -> Column:
    column = docs[name]
    data_type = docs.select(name).schema[0].dataType
    if isinstance(data_type, NumericType):
        value = column.cast("double")
    elif isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        value = column.cast("timestamp").cast("double")
    else:
        value = F.when(column.isNotNull(), F.xxhash64(column).cast("double"))
    return F.when(F.abs(value) < math.inf, value)


def _split_key(
    value: Column, low: float | None, high: float | None, tie_hash: Column
) -> Column:
    normalized = (
        F.lit(0.0) if low == high else (value / 2 - low / 2) / (high / 2 - low / 2)
    )
    cell = F.when(
        value.isNotNull(), F.floor(normalized * (2**_GRID_BITS - 2)) + 1
    ).otherwise(0)
    return F.shiftleft(cell, _TIE_BITS) + F.shiftrightunsigned(tie_hash, 64 - _TIE_BITS)


def _lookup_constant(values: list[int], index: Column) -> Column:
    """Index into a constant array, encoded as JSON so that even a large one is a single literal."""
    return F.from_json(F.lit(json.dumps(values)), "array<long>")[index]


def _split_level(
    tree: _KdTree, points_df: DataFrame, shard_counts: list[int], n_dimensions: int
) -> None:
    """Add a tree level, splitting each node in proportion to the shards assigned to each child."""
    axes = [F.col("keys")[axis] for axis in range(n_dimensions)]
    bounds = F.array(*(F.array(F.min(key), F.max(key)) for key in axes))
    first_node, searches = len(tree.cuts), {}
    tree.dimensions += [0] * len(shard_counts)
    for node, size, bounding_box in (
        points_df.groupBy("node").agg(F.sum("size"), bounds).collect()
    ):
        if (count := shard_counts[node - first_node]) > 1:
            widths = [high - low for low, high in bounding_box]
            tree.dimensions[node] = widest_axis = widths.index(max(widths))
            searches[node] = _MedianSearch(
                *bounding_box[widest_axis], size * (count - count // 2) / count
            )
    key = tree.key(F.col("node"), F.col("keys")).alias("key")
    cuts = _find_weighted_medians(
        points_df.select("node", "size", key), searches, len(tree.dimensions)
    )
    tree.cuts += [
        cuts.get(node, _MAX_CUT) for node in range(first_node, len(tree.dimensions))
    ]


def _find_weighted_medians(
    points_df: DataFrame, searches: dict[int, _MedianSearch], n_nodes: int
) -> dict[int, int]:
    """Find exact weighted medians by repeatedly narrowing to the histogram bin containing each."""
    cuts = {}
    key = F.col("key")
    empty_range = _MedianSearch(1, 0, 0)
    while searches:
        n_bins = min(_BINS_PER_NODE, _MAX_BINS // len(searches))
        ranges = [searches.get(node, empty_range) for node in range(n_nodes)]
        low = _lookup_constant([search.low for search in ranges], F.col("node"))
        high = _lookup_constant([search.high for search in ranges], F.col("node"))
        bin_width = F.call_function("div", high - low, F.lit(n_bins)) + 1
        bin_index = F.call_function("div", key - low, bin_width)
        grouped_by_bin = points_df.filter(key.between(low, high)).groupBy(
            "node", bin_index.alias("bin")
        )
        histograms = defaultdict(list)
        for node, _, *bin_stats in grouped_by_bin.agg(
            F.min(key), F.max(key), F.sum("size")
        ).collect():
            histograms[node].append(bin_stats)

        for node, histogram in histograms.items():
            search = searches[node]
            for search.low, search.high, size in sorted(histogram):
                if search.wanted <= size:
                    break
                search.wanted -= size
            if search.low == search.high:
                cuts[node] = search.low if 2 * search.wanted >= size else search.low - 1
                del searches[node]
    return cuts
