"""Tests that substring deduplication matches a brute-force n-gram lookup regardless of sharding."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricecast.llm import substring_dedup
from pricecast.llm.fm_index import FMIndex, WaveletTree
from pricecast.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    sort_rows,
    make_edge_case_texts,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import spark_settings


def reference_substring_dedup(texts: list[tuple], length: int) -> list[tuple]:
    doc_words = [(doc_id, split_words(text)) for doc_id, text in texts]
    first_doc_by_ngram, results = {}, []
    for doc_id, words in sorted(row for row in doc_words if row[0] is not None):
        for i in range(len(words) - length + 1):
            first_doc_by_ngram.setdefault(tuple(words[i : i + length]), doc_id)
    for doc_id, words in doc_words:
        starts = range(len(words) - length + 1) if doc_id is not None else ()
        removed_positions = {
            i + offset
            for i in starts
            if first_doc_by_ngram[tuple(words[i : i + length])] < doc_id
            for offset in range(length)
        }
        results.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                [word for i, word in enumerate(words) if i not in removed_positions],
            )
        )
    return results


def corpus() -> list[tuple]:
    rng = random.Random(0)
    shared_passage = generate_prose(7, 40)
    overlapping_texts = [
        (
            n,
            f"{generate_prose(n, n % 9)} {shared_passage}\t{generate_prose(n + 1, n % 20)}",
        )
        for n in range(100, 160)
    ]
    small_vocab_texts = [
        (n, " ".join(rng.choices("ab", k=150))) for n in range(200, 230)
    ]
    boundary_cases = [
        (1, generate_prose(1, 13)),
        (2, generate_prose(1, 13).replace(" ", "\n ")),
        (3, generate_prose(1, 12)),
        (None, shared_passage),
    ]
    return (
        overlapping_texts
        + small_vocab_texts
        + boundary_cases
        + [
            (950, generate_prose(907)),
            (951, "echo " * 20),
            (907, shared_passage),
            *make_edge_case_texts(),
        ]
    )


def test_wavelet_rank():
    rng = np.random.default_rng(0)
    symbols = rng.integers(0, 37, 640)
    query_symbols = rng.integers(0, 37, 300)
    positions = rng.integers(0, 641, 300)
    expected = [
        (symbols[:pos] == symbol).sum() for symbol, pos in zip(query_symbols, positions)
    ]
    assert WaveletTree(symbols, 37).rank(query_symbols, positions).tolist() == expected


def test_matching_statistics():
    rng = np.random.default_rng(1)
    passages = [rng.integers(0, 3, 25) for _ in range(8)]
    query = rng.choice(5, 200, p=[0.31] * 3 + [0.035] * 2)
    index = FMIndex(np.concatenate(passages), np.full(8, 25), np.arange(8), 6)
    ends = np.arange(6, 201)
    doc_id_limits = rng.integers(0, 9, 195)
    for end, limit, length, first_doc_id in zip(
        ends, doc_id_limits, *index.matching_statistics(query, ends, doc_id_limits)
    ):
        matching_doc_ids = [
            [
                doc_id
                for doc_id in range(limit)
                if bytes(query[end - n : end].tolist())
                in bytes(passages[doc_id].tolist())
            ]
            for n in range(1, 7)
        ]
        assert length == sum(map(bool, matching_doc_ids))
        assert not length or first_doc_id == matching_doc_ids[length - 1][0]


@pytest.mark.parametrize(
    "length, options",
    [(13, {}), (13, {"shard_words": 200, "hot_words": 50}), (4, {"hot_words": 60})],
)
def test_passage_removal_matches_reference(spark, length, options):
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 17}):
        rows = remove_repeated_passages(
            documents(spark, corpus()), length, **options
        ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, split_words(r.kept_text)) for r in rows
    ]
    assert sort_rows(actual) == sort_rows(reference_substring_dedup(corpus(), length))


def test_long_repetitive_texts_do_not_exceed_shard_size_limit(spark):
    phrase = "again and again it goes "
    texts = [(-n, f"own{n} {phrase * (400 + n)}") for n in range(300)]
    texts += [
        (n, " ".join(f"{phrase * 2} w{n}x{i % 90}" for i in range(100)))
        for n in range(1, 20)
    ]
    docs = documents(spark, texts).select("doc_id", "text")
    limits = (13, 10_000, 1_000)
    word_count = F.sum(F.size(F.split(F.col("passage").cast("string"), " +")))
    shard_sizes = (
        substring_dedup._shard_candidate_passages(docs, *limits)
        .groupBy("shard")
        .agg(word_count)
        .collect()
    )
    assert max(size or 0 for _, size in shard_sizes) <= 10_000
    rows = remove_repeated_passages(docs, *limits).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, split_words(r.kept_text)) for r in rows
    ]
    assert sort_rows(actual) == sort_rows(reference_substring_dedup(texts, 13))


def test_preserves_whitespace_offsets_and_extra_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, "a b c"), (2, "é\n\n😀 a  b c\nrest \n")])
    )
    deduplicated_df = remove_repeated_passages(docs, 3).cache()
    row = deduplicated_df.filter("doc_id = 2").first()
    assert row.kept_text == "é\n\n😀 rest \n"
    assert [row.text[span.start : span.end] for span in row.removed] == ["a  b c"]
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
