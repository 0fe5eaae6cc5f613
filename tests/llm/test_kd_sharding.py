"""Tests that shards are balanced by bytes, form axis-aligned boxes in metadata space, and have contiguous slots."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pricecast.llm.kd_sharding import shard_documents, write_shards
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    documents,
    create_df,
    sort_rows,
    make_edge_case_texts,
    with_conflicting_columns,
)


def group_by_shard(rows) -> dict[int, list]:
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return shards


def reference_leaves(
    points: list[tuple], n_shards: int, axis: int | None = None
) -> list[set[int]]:
    """Return the ids in each leaf of a k-d tree over (id, size, coordinates), using exhaustive split search."""
    if n_shards == 1:
        return [{doc_id for doc_id, _, _ in points}]
    if axis is None:
        widths = [
            max(values) - min(values)
            for values in zip(*(coords for _, _, coords in points))
        ]
        axis = widths.index(max(widths))
    points = sorted(points, key=lambda point: point[2][axis])
    sizes = [size for _, size, _ in points]
    n_left = n_shards - n_shards // 2
    imbalances = [
        abs(sum(sizes[:split]) * n_shards - sum(sizes) * n_left)
        for split in range(len(sizes) + 1)
    ]
    split = max(
        split
        for split, imbalance in enumerate(imbalances)
        if imbalance == min(imbalances)
    )
    return reference_leaves(points[:split], n_left) + reference_leaves(
        points[split:], n_shards - n_left
    )


@pytest.mark.parametrize("n_shards", [7, 16])
def test_shards_match_reference_kd_tree(spark, n_shards):
    rng = random.Random(n_shards)
    all_coords = [
        (0.0, 0.0),
        (1.0, 1.0),
        *((rng.random() ** 2, rng.random()) for _ in range(500)),
    ]
    points = [
        (n, rng.choice([1, 9, 40, 333]), coords) for n, coords in enumerate(all_coords)
    ]
    rows = [(n, "x" * (size - 1), 1e6 * x - 5, y / 1e3) for n, size, (x, y) in points]
    docs = create_df(
        spark, "doc_id long, text string, wide double, narrow double", rows
    ).repartition(3)
    shards = group_by_shard(
        shard_documents(docs, ["wide", "narrow"], n_shards).collect()
    )
    actual = [{row.doc_id for row in shards[shard]} for shard in range(n_shards)]
    # After range normalization both dimensions are equally wide, so the root may split on either.
    assert actual in [reference_leaves(points, n_shards, axis) for axis in (0, 1)]


def test_skewed_source_and_text_are_split_evenly(spark):
    texts = [(n, "copy" * 10 if n % 3 == 0 else "x" * (n % 97)) for n in range(3000)]
    docs = documents(spark, texts, sources=("hot", "hot", "hot", "a", None))
    sharded = shard_documents(docs, ["source", "lang", "n_chars"], n_shards=5)
    assert_no_python_udfs(sharded)
    sizes = [
        sum(row.size for row in shard_rows)
        for shard_rows in group_by_shard(sharded.collect()).values()
    ]
    assert len(sizes) == 5 and all(abs(size - sum(sizes) / 5) <= 97 for size in sizes)


def test_splits_widest_dimension_at_weighted_median(spark, tmp_path):
    docs = documents(
        spark, [(n, "x" * (29 if n < 100 else 9)) for n in range(400)]
    ).withColumn("flat", F.lit(1))
    sharded = shard_documents(docs, ["flat", "doc_id"], target_bytes=1500).cache()
    ranges = {
        shard: (min(r.doc_id for r in rows), len(rows))
        for shard, rows in group_by_shard(sharded.collect()).items()
    }
    assert ranges == {0: (0, 50), 1: (50, 50), 2: (100, 150), 3: (250, 150)}
    write_shards(sharded, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards")).select(
        "doc_id", "shard", "slot"
    )
    assert sort_rows(written.collect()) == sort_rows(
        sharded.select("doc_id", "shard", "slot").collect()
    )


def test_shards_edge_case_rows_deterministically(spark):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_texts())
    ).withColumn("slot", F.lit("old"))
    first_run = shard_documents(docs, ["lang", "n_chars"], 3).cache()
    expected = [
        (doc_id, len((text or "").encode()) + 1)
        for doc_id, text in make_edge_case_texts()
    ]
    assert sort_rows(first_run.select("doc_id", "size").collect()) == sort_rows(
        expected
    )
    assert set(group_by_shard(first_run.collect())) <= {0, 1, 2}
    assert_conflicting_columns_preserved(first_run)
    assert sort_rows(
        shard_documents(docs.repartition(5), ["lang", "n_chars"], 3).collect()
    ) == sort_rows(first_run.collect())


def test_empty_table_and_invalid_arguments(spark):
    assert shard_documents(documents(spark, []), ["source"], 2).count() == 0
    with pytest.raises(ValueError):
        shard_documents(documents(spark, []), ["source"])
