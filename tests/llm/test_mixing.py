"""Tests that source mixing matches its weights to within one block using Sainte-Laguë quotas."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricecast.llm.mixing import (
    apportion,
    compute_capped_targets,
    mix_sources,
    mix_documents,
)
from pricecast.llm.queries import cycling_weights
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    sort_rows,
    make_edge_case_texts,
    generate_prose,
    with_conflicting_columns,
    split_words,
)


def test_apportionment_matches_sequential_seat_allocation():
    rng = random.Random(0)
    for _ in range(200):
        votes = [
            rng.choice([0, 1, 2, 3, 50, rng.random() * 100])
            for _ in range(rng.randint(1, 6))
        ]
        caps, seats = [rng.choice([2, 1000]) for _ in votes], rng.randint(0, 80)
        allocated = [0] * len(votes)
        for _ in range(seats):
            if eligible := [
                party
                for party, vote in enumerate(votes)
                if vote and allocated[party] < caps[party]
            ]:
                allocated[
                    max(
                        eligible,
                        key=lambda party: votes[party] / (2 * allocated[party] + 1),
                    )
                ] += 1
        assert apportion(votes, seats, caps) == allocated


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    assert compute_capped_targets([1, 2, 3, 0], [1000, 35, 3, 50], 60) == pytest.approx(
        [22, 35, 3, 0]
    )
    assert compute_capped_targets([1, 1], [5, 0], 60) == [5, 0]


def test_sources_reach_their_targets_in_every_shard(spark):
    texts = [
        (n, generate_prose(n, 5 if n % 4 == 3 else 40 + n % 50)) for n in range(400)
    ]
    docs = documents(spark, texts, sources=("b", "é", "B", None))
    rows = mix_sources(
        docs, lambda names: [1, 2, 3, 3], block_words=16, n_shards=4
    ).collect()
    targets = {row.source: row.target for row in rows}
    remaining = sum(row.size for row in rows) - 1500
    assert targets == pytest.approx(
        {"B": remaining / 6, "b": remaining / 3, "é": remaining / 2, None: 1500}
    )
    word_counts = Counter()
    for row in rows:
        assert (
            row.taken
            == sum(span.end - span.start for span in row.pieces)
            <= 3 * row.size
        )
        for span in row.pieces:
            word_counts[row.source, span.shard] += span.end - span.start
    for source, target in targets.items():
        assert abs(sum(word_counts[source, shard] for shard in range(4)) - target) <= 16
        assert all(
            abs(word_counts[source, shard] - target / 4) <= 32 for shard in range(4)
        )


def test_mix_matches_sequential_block_allocation(spark, either_limits):
    texts = [(n, "word " * (n % 3 if n % 4 == 2 else n % 41)) for n in range(500)] + [
        (500, None)
    ]
    sources = ("a", "b", "scarce", None)
    block_words = 16
    n_shards = 5
    mix_df = mix_sources(
        documents(spark, texts, sources), cycling_weights, 1.0, 3, block_words, n_shards
    )
    rows = mix_df.orderBy(F.xxhash64(F.lit(0), "identity")).collect()
    targets = {row.source: row.target for row in rows}
    remaining_words = {
        source: 3
        * [
            (r.doc_id, word)
            for r in rows
            if r.source == source
            for word in range(r.size)
        ]
        for source in sources
    }
    n_blocks = round(sum(len(split_words(text)) for _, text in texts) / block_words)
    allocated, expected = Counter(), Counter()
    for shard in range(n_shards):
        while allocated.total() < n_blocks * (shard + 1) // n_shards:
            source = max(
                filter(remaining_words.get, sources),
                key=lambda s: targets[s] / (2 * allocated[s] + 1),
            )
            expected.update(
                (shard, *word) for word in remaining_words[source][:block_words]
            )
            del remaining_words[source][:block_words]
            allocated[source] += 1
    spans = [(row.doc_id, *span) for row in rows for span in row.pieces]
    assert expected == Counter(
        (shard, doc_id, word)
        for doc_id, shard, start, end in spans
        for word in range(start, end)
    )


def test_mix_handles_edge_cases_and_is_deterministic_per_seed(spark):
    texts = make_edge_case_texts() + [(n, generate_prose(n, 900)) for n in range(30)]
    docs = with_conflicting_columns(documents(spark, texts))
    baseline = mix_sources(docs, cycling_weights).collect()
    assert sort_rows((r.doc_id, r.size) for r in baseline) == sort_rows(
        (n, len(split_words(t))) for n, t in texts
    )
    assert sort_rows(
        mix_sources(docs.repartition(5), cycling_weights).collect()
    ) == sort_rows(baseline)
    assert sort_rows(mix_sources(docs, cycling_weights, seed=1).collect()) != sort_rows(
        baseline
    )


def test_whole_documents_are_upsampled_or_dropped(spark):
    texts = [(n, generate_prose(n, 10)) for n in range(20)] + [
        (0, generate_prose(0, 10)),
        (1, generate_prose(50, 10)),
        (2, None),
    ]
    mixed_df = mix_documents(
        with_conflicting_columns(documents(spark, texts, ("even", "odd"))),
        {"even": 1},
        block_words=1,
    ).cache()
    assert Counter(row.doc_id for row in mixed_df.collect()) == {0: 4} | dict.fromkeys(
        range(2, 20, 2), 2
    )
    assert_conflicting_columns_preserved(mixed_df)


def test_empty_table(spark):
    assert mix_documents(documents(spark, []), cycling_weights).count() == 0
