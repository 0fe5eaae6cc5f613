"""Select documents similar to a target dataset by importance resampling (Xie et al., 2023).

The corpus and the target are each aggregated into exact counts of hashed unigrams and bigrams. A
document's weight is the mean log ratio of the two distributions over its features. Taking the top
weights after adding Gumbel noise samples without replacement. Logarithms are stored as fixed-point
integers (thousandths), so sums are exact and the sample is independent of partitioning.

Texts are scanned but never shuffled. Each task emits at most one count per bucket, and the size of
its feature arrays is bounded regardless of text length.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.llm.hashed_features import Vocabulary, find_frequent_features
from pricecast.llm.rows import identity, with_row_number, repeated
from pricecast.llm.words import text_bytes
from pricecast.sources.scratch import materialize

SCALE = 1_000

# Counts are collected to the driver and log ratios are sent to every task, at 8 bytes per bucket.
MAX_BUCKETS = 1 << 22

_METRIC_COLUMNS = ("n_words", "n_features", "weight")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    n_buckets: int = 10_000,
    seed: int = 0,
    head: Sequence[bytes] | None = None,
) -> DataFrame:
    """Return `doc_id`, `identity`, `n_words`, `n_features`, `weight`, `score` and `rank` per row.

    Samples `percent` percent (rounded down) of the documents with at least `min_words` words and
    ranks them from 1 by descending score. All other rows have a null rank. `target` only needs a
    `text` column. Passing a precomputed `head` from `find_frequent_features` skips one of the three
    scans without changing the result.

    Texts are not truncated. A null or empty text has no features and a weight of 0. Ties are broken
    by ascending id, nulls first. Duplicate rows are counted and ranked separately. An empty target
    is treated as a uniform distribution over the buckets. Other columns are ignored, and empty
    input returns no rows.
    """
    if not 0 <= percent <= 100 or n_buckets > MAX_BUCKETS:
        raise ValueError(f"Cannot draw {percent}% by {n_buckets:,} buckets.")
    vocabulary = Vocabulary(
        n_buckets, find_frequent_features(docs) if head is None else head
    )
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
    log_ratios = compute_bucket_log_ratios(
        count_features_by_bucket(docs, vocabulary_bc),
        count_features_by_bucket(target, vocabulary_bc),
    )

    metrics_df = docs.select(
        "doc_id",
        identity().alias("identity"),
        _document_metrics(vocabulary_bc, log_ratios),
    )
    score = F.col("measures.weight") + _gumbel_noise(seed)
    # A unique row id is the final tiebreaker, so many identical rows cannot skew one partition.
    row_id = F.monotonically_increasing_id().alias("serial")
    scored_df = metrics_df.select(
        "doc_id", "identity", "measures.*", score.alias("score"), row_id
    )
    scored_df = materialize(scored_df)

    is_eligible = F.col("n_words") >= min_words
    sample_size = percent * scored_df.filter(is_eligible).count() // 100
    sort_keys = [is_eligible.desc(), F.desc("score"), "identity", "serial"]
    rank = F.when(F.col("place") < sample_size, F.col("place") + 1)
    return (
        with_row_number(scored_df, [], sort_keys, "place")
        .withColumn("rank", rank)
        .drop("place", "serial")
    )


def resample_documents(docs: DataFrame, target: DataFrame, **options) -> DataFrame:
    """Return the full rows sampled by `resample`. Rows with equal id and text are interchangeable."""
    sampled_df = resample(docs, target, **options).filter(F.isnotnull("rank"))
    return repeated(
        docs,
        sampled_df.groupBy("identity").agg(F.count("*").cast("int").alias("copies")),
    )


def count_features_by_bucket(texts: DataFrame, vocabulary: Broadcast) -> np.ndarray:
    """Count the features of all texts in each bucket of a broadcast `Vocabulary`."""
    n_buckets = vocabulary.value.n_buckets

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for _, features in vocabulary.value.scan(batch[0]):
                counts += np.bincount(features.bucket, minlength=n_buckets)
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], ["bucket", "n"]
        )

    partial_counts_df = texts.select(text_bytes()).mapInArrow(
        count_partition, "bucket long, n long"
    )
    bucket_counts = (
        partial_counts_df.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    totals = np.zeros(n_buckets, np.int64)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["n"].to_numpy()
    return totals


def compute_bucket_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's scaled log ratio of target to corpus frequency, with add-one smoothing."""
    corpus_total, target_total = (
        float(counts.sum() + len(counts)) for counts in (corpus_counts, target_counts)
    )
    ratios = (target_counts + 1) * corpus_total / ((corpus_counts + 1) * target_total)
    return np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios.tolist()])


def _document_metrics(vocabulary: Broadcast, log_ratios: np.ndarray) -> Column:
    @F.arrow_udf(", ".join(f"{name} long" for name in _METRIC_COLUMNS))
    def compute_metrics(texts: pa.Array) -> pa.Array:
        n_words, n_features, log_ratio_sums = np.zeros((3, len(texts)), np.int64)
        for rows, (text_indices, buckets, word_counts) in vocabulary.value.scan(texts):
            n_words[rows] += word_counts
            n_features[rows] += np.bincount(text_indices, minlength=len(word_counts))
            log_ratio_sums[rows] += np.bincount(
                text_indices, log_ratios[buckets], len(word_counts)
            ).astype(np.int64)
        weights = log_ratio_sums // np.maximum(n_features, 1)
        return pa.StructArray.from_arrays(
            [n_words, n_features, weights], _METRIC_COLUMNS
        )

    return compute_metrics(text_bytes()).alias("measures")


def _gumbel_noise(seed: int) -> Column:
    """Return deterministic Gumbel noise that depends only on the seed and `doc_id`."""
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-SCALE * F.log(-F.log(uniform)))
