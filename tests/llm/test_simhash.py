"""Tests that SimHash clusters match a brute-force pairwise comparison."""

import random

import pytest
import xxhash

from pricecast.llm.components import connected_components
from pricecast.llm.simhash import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_spanning_edges,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    create_df,
    sort_rows,
    make_edge_case_texts,
    generate_prose,
    with_conflicting_columns,
    split_words,
)

MASK_64 = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    words = split_words(
        "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes: set[int], edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def find_near_duplicate_pairs(fingerprints: set[int]) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) & MASK_64).bit_count() <= 3
    ]


def corpus() -> list[tuple]:
    near_duplicates = [
        (10 + edit, generate_prose(1, 900) + f" tail{edit}" * (edit % 4))
        for edit in range(30)
    ]
    return [
        (1, generate_prose(2)),
        (2, generate_prose(2).upper().replace("Ç", "ç")),
        (None, generate_prose(2)),
        *near_duplicates,
        *make_edge_case_texts(),
    ]


def test_clusters_match_pairwise_comparison(spark):
    texts = corpus()
    fingerprints = [reference_fingerprint(text) for _, text in texts]
    components = find_connected_components(
        set(fingerprints), find_near_duplicate_pairs(set(fingerprints))
    )
    docs_with_ids = [
        (doc_id, fp)
        for (doc_id, _), fp in zip(texts, fingerprints)
        if doc_id is not None
    ]
    expected = [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in docs_with_ids
                    if other_fp in components[fp]
                ),
                default=None,
            ),
        )
        for (doc_id, _), fp in zip(texts, fingerprints)
    ]
    actual = cluster_near_duplicates(
        with_conflicting_columns(documents(spark, texts))
    ).collect()
    assert sort_rows(
        (r.doc_id, r.fingerprint & MASK_64, r.component_id) for r in actual
    ) == sort_rows(expected)
    assert len(components[fingerprints[3]]) > 1


def test_splitting_oversized_buckets_preserves_connectivity(spark):
    rng = random.Random(0)
    fingerprints = {
        sum(1 << bit for bit in rng.sample(range(0, 63, 2), rng.randint(2, 6))) - 2**63
        for _ in range(250)
    }
    fingerprints_df = create_df(
        spark, "fingerprint long", [(fp,) for fp in fingerprints]
    )
    edges = find_spanning_edges(fingerprints_df, 3, bucket_size=40).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )


def test_connected_components_of_path_and_star_graphs(spark):
    edges = (
        [(node, node + 1) for node in range(40)]
        + [(100, node) for node in range(101, 140)]
        + [(200, 200)]
    )
    labels = dict(
        connected_components(create_df(spark, "a long, b long", edges)).collect()
    )
    assert {labels[node] for node in range(41)} == {labels[0]} and labels[0] <= 40
    assert {labels[node] for node in range(100, 140)} == {labels[100]} and len(
        labels
    ) == 81


def test_keeps_one_row_per_cluster(spark):
    texts = [
        (3, generate_prose(1)),
        (2, generate_prose(1)),
        (2, generate_prose(1)),
        (None, generate_prose(1)),
        (None, generate_prose(2)),
        (7, None),
        (8, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, texts))
    ).cache()
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        [texts[1], texts[4], texts[5]]
    )
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_table_and_invalid_bucket_size(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        cluster_near_duplicates(documents(spark, []), bucket_size=4)
