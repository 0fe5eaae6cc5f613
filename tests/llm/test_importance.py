"""Tests that importance resampling matches a reference implementation for any vocabulary head."""

import hashlib
import math
import re
import tracemalloc
import zlib
from collections import Counter
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricecast.llm import hashed_features
from pricecast.llm.hashed_features import (
    MAX_HEAD_FEATURES,
    Vocabulary,
    find_frequent_features,
)
from pricecast.llm.importance import resample, resample_documents
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    create_df,
    sort_rows,
    make_edge_case_texts,
    generate_prose,
    with_conflicting_columns,
)


def extract_ngrams(text: str | None) -> list[bytes]:
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    return words + [b" ".join(pair) for pair in zip(words, words[1:])]


def hash_ngrams(text: str | None, n_buckets: int) -> list[int]:
    return [zlib.crc32(feature) % n_buckets for feature in extract_ngrams(text)]


def reference_sample(
    texts: list[tuple], target: list, n_buckets: int, percent: int, seed: int
) -> list:
    source_counts = Counter(
        bucket for _, text in texts for bucket in hash_ngrams(text, n_buckets)
    )
    target_counts = Counter(
        bucket for text in target for bucket in hash_ngrams(text, n_buckets)
    )
    source_total = source_counts.total() + n_buckets
    target_total = target_counts.total() + n_buckets
    rows = []
    for doc_id, text in texts:
        buckets = hash_ngrams(text, n_buckets)
        ratios = (
            (target_counts[b] + 1)
            * source_total
            / ((source_counts[b] + 1) * target_total)
            for b in buckets
        )
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios) // max(
            len(buckets), 1
        )
        hash_key = "" if doc_id is None else doc_id
        hash_value = int(
            hashlib.sha256(f"{seed}:{hash_key}".encode()).hexdigest()[:8], 16
        )
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((hash_value + 0.5) / 2**32))
        )
        rows.append([doc_id, len(buckets), weight, weight + gumbel_noise, None])
    eligible = [row for row in rows if row[1] >= 2 * 20 - 1]
    eligible.sort(key=lambda row: (-row[3], -math.inf if row[0] is None else row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], start=1):
        row[4] = rank
    return sort_rows(rows)


def make_target_df(spark, texts: list):
    return create_df(spark, "text string", [(text,) for text in texts])


TEXTS = st.lists(st.text("abAZ9_ ,\né€", max_size=30), min_size=1, max_size=4)


@settings(deadline=None)
@given(TEXTS, TEXTS, st.integers(1, 3))
def test_head_and_tail_features_match_reference_crc(texts, other_texts, stride):
    head = [
        feature for text in texts + other_texts for feature in extract_ngrams(text)
    ][::stride]
    for vocabulary in (Vocabulary(97, head), Vocabulary(97)):
        actual = vocabulary.features(pa.array([text.encode() for text in texts]))
        for text_index, text in enumerate(texts):
            assert actual.bucket[actual.text == text_index].tolist() == hash_ngrams(
                text, 97
            )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 9))
def test_chunking_preserves_feature_counts(texts, chunk_bytes):
    actual = [Counter() for _ in texts]
    with patch.object(hashed_features, "PIECE_BYTES", chunk_bytes):
        for row_slice, features in Vocabulary(97).scan(
            pa.array([text.encode() for text in texts])
        ):
            for text_index, bucket in zip(features.text, features.bucket):
                actual[row_slice][text_index][bucket] += 1
    assert actual == [Counter(hash_ngrams(text, 97)) for text in texts]


def test_long_text_scan_has_bounded_memory_overhead(monkeypatch):
    monkeypatch.setattr(hashed_features, "PIECE_BYTES", 2_000)
    vocabulary = Vocabulary(97, [b"a b", b"b a"])
    texts = pa.array([b"a b " * 250_000])
    next(vocabulary.scan(texts))
    tracemalloc.start()
    n_features = sum(len(features.bucket) for _, features in vocabulary.scan(texts))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_features == 999_999 and peak_bytes < 3 * texts.nbytes


def test_multi_chunk_texts_match_reference(spark):
    texts = [
        (1, generate_prose(1)),
        (2, generate_prose(2, 1_000) * 350),
        (3, " " * 1_100_000),
        (4, generate_prose(4)),
    ]
    resampled = resample(
        documents(spark, texts).coalesce(1),
        make_target_df(spark, [generate_prose(2)]),
        50,
        n_buckets=503,
    )
    actual = resampled.select(
        "doc_id", "n_features", "weight", "score", "rank"
    ).collect()
    assert sort_rows(actual) == reference_sample(texts, [generate_prose(2)], 503, 50, 0)


def test_head_features_skip_crc_computation(monkeypatch):
    vocabulary = Vocabulary(97, [b"a b", b"b a"])
    crc_inputs = []
    crc32 = zlib.crc32
    monkeypatch.setattr(
        zlib,
        "crc32",
        lambda data, *state: crc_inputs.append(data) or crc32(data, *state),
    )
    vocabulary.features(pa.array([b"A b a b"]))
    assert not crc_inputs
    vocabulary.features(pa.array([b"a a"]))
    assert crc_inputs == [b"a"]


def test_head_contains_most_frequent_short_features(spark):
    docs = documents(
        spark,
        [
            (n, f"the end, The End the once{n} " + ("x" * 40 + " ") * 9)
            for n in range(30)
        ],
    )
    assert find_frequent_features(docs, 4) == [b"the", b"end", b"end the", b"the end"]
    with pytest.raises(ValueError, match="up to"):
        find_frequent_features(docs, MAX_HEAD_FEATURES + 1)


@pytest.mark.parametrize(
    "target",
    [[generate_prose(1), None, "echo ECHO One", ""], []],
    ids=["target", "none"],
)
def test_resample_matches_reference(spark, either_limits, target):
    texts = [
        (n, generate_prose(n % 70, 15 + n % 9)) for n in range(400)
    ] + make_edge_case_texts()
    docs = with_conflicting_columns(documents(spark, texts))
    resampled = resample(
        docs, make_target_df(spark, target), percent=60, n_buckets=503, seed=3
    )
    actual = sort_rows(
        resampled.select("doc_id", "n_features", "weight", "score", "rank").collect()
    )
    assert actual == reference_sample(texts, target, 503, 60, 3)
    scores = [row[3] for row in actual if row[4]]
    assert len(set(scores)) < len(scores)


def test_sample_is_biased_towards_target_and_preserves_columns(spark):
    def generate_target_text(seed: int) -> str:
        return (
            generate_prose(seed)
            .replace("a", "aa")
            .replace("o", "oo")
            .replace("e", "ee")
        )

    docs = documents(
        spark,
        [
            (n, generate_target_text(n) if n % 5 == 0 else generate_prose(n))
            for n in range(5_000)
        ],
    )
    target = make_target_df(
        spark, [generate_target_text(seed) for seed in range(1_000, 1_300)]
    )
    odds = F.exp(F.col("weight") / 1_000)
    is_target_like = F.col("doc_id") % 5 == 0
    weighted = resample(docs, target, head=[])
    (expected_fraction,) = weighted.agg(
        F.sum(F.when(is_target_like, odds)) / F.sum(odds)
    ).first()
    sampled = resample_documents(
        with_conflicting_columns(docs), target, percent=10, head=[]
    ).cache()
    assert sampled.count() == 500 and expected_fraction > 0.3
    assert sampled.filter(is_target_like).count() / 500 == pytest.approx(
        expected_fraction, abs=0.06
    )
    assert_conflicting_columns_preserved(sampled)


def test_empty_table_and_invalid_arguments(spark):
    docs = documents(spark, [])
    target = make_target_df(spark, ["word"])
    assert resample(docs, target).isEmpty()
    with pytest.raises(ValueError, match="Cannot draw"):
        resample(docs, target, percent=101)
