"""Feature hashing for unigrams and bigrams, with precomputed hashes for the most frequent ones.

A feature's bucket is the CRC-32 of its UTF-8 bytes, modulo the number of buckets. Most of a text
consists of frequent unigrams and bigrams (the head). Their CRC states and buckets are computed once
and broadcast, and only the remaining features (the tail) are hashed on the fly. Both paths are
exact, so the choice of head never changes a bucket.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
"""

import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.llm.rows import with_row_number
from pricecast.llm.words import PIECE_BYTES, Words, pieces, text_bytes

# The head is broadcast. These limits keep it below about 50 MB.
MAX_HEAD_FEATURES = 500_000
MAX_HEAD_WORD_BYTES = 32

_NORMALIZED = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else 0x20 for byte in range(256)
).lower()


class HashedFeatures(NamedTuple):
    """The text index and bucket of each feature in a batch, and the word count of each text."""

    text: np.ndarray
    bucket: np.ndarray
    n_words: np.ndarray


class TextChunk(NamedTuple):
    """The `texts` of a slice of `rows`, or part of one row's text. `bridge` is the bigram spanning a split."""

    rows: slice
    texts: pa.Array
    bridge: bytes | None = None


def iter_text_chunks(texts: pa.Array) -> Iterator[TextChunk]:
    """Yield a batch in chunks of bounded size. Long texts are split at word boundaries, never truncated."""
    for rows in pieces(texts):
        last_row = rows.stop - 1
        if texts[last_row].as_buffer().size <= PIECE_BYTES:
            yield TextChunk(rows, texts[rows])
            continue
        if rows.start < last_row:
            yield TextChunk(slice(rows.start, last_row), texts[rows.start : last_row])
        for segment, boundary_bigram in _split_long_text(
            texts[last_row].as_py().translate(_NORMALIZED)
        ):
            yield TextChunk(
                slice(last_row, rows.stop), pa.array([segment]), boundary_bigram
            )


class Vocabulary:
    """Maps any text to hash buckets. `head` lists the words and space-joined bigrams to precompute."""

    def __init__(self, n_buckets: int, head: Sequence[bytes] = ()):
        if n_buckets < 1:
            raise ValueError(f"There must be at least one bucket, not {n_buckets}.")
        self.n_buckets = n_buckets
        words = sorted({word for feature in head for word in feature.split(b" ")})
        self._words = pa.array(words, pa.large_binary())
        self._states = _compute_crc_states(words)

        word_ids = {word: word_id for word_id, word in enumerate(words)}
        bigram_buckets = {}
        for feature in head:
            first, _, second = feature.partition(b" ")
            if second:
                bigram_buckets[word_ids[first] * len(words) + word_ids[second]] = (
                    zlib.crc32(feature) % n_buckets
                )
        # Append a sentinel key larger than all others so that searchsorted always returns a valid index.
        entries = [*sorted(bigram_buckets.items()), (len(words) ** 2, 0)]
        self._pair_keys, self._pair_buckets = np.array(entries, np.int64).T.copy()

    def scan(self, texts: pa.Array) -> Iterator[tuple[slice, HashedFeatures]]:
        """Yield the row slice and `features` of each chunk of a batch of any size. Long texts span several chunks."""
        for rows, chunk_texts, boundary_bigram in iter_text_chunks(texts):
            text, bucket, n_words = self.features(chunk_texts)
            if boundary_bigram:
                text = np.append(text, 0)
                bucket = np.append(bucket, zlib.crc32(boundary_bigram) % self.n_buckets)
            yield rows, HashedFeatures(text, bucket, n_words)

    def features(self, texts: pa.Array) -> HashedFeatures:
        """Hash a small batch of UTF-8 texts, returning all unigrams followed by all bigrams."""
        words = _tokenize_normalized(texts)
        codes, distinct_words = words.codes()
        word_bytes = distinct_words.to_numpy(zero_copy_only=False)
        head_ids = (
            pc.index_in(distinct_words, self._words)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        in_head = head_ids >= 0
        states = np.empty((len(distinct_words), 2), np.int64)
        states[in_head] = self._states[head_ids[in_head]]
        states[~in_head] = _compute_crc_states(word_bytes[~in_head])

        bigram_text_indices, starts = words.windows(2)
        first, second = codes[starts], codes[starts + 1]
        keys = head_ids[first] * len(self._words) + head_ids[second]
        keys[~(in_head[first] & in_head[second])] = -1
        key_indices = np.searchsorted(self._pair_keys, keys)
        bigram_buckets = self._pair_buckets[key_indices]
        in_tail = self._pair_keys[key_indices] != keys
        tail_crcs = map(
            zlib.crc32, word_bytes[second[in_tail]], states[first[in_tail], 1].tolist()
        )
        bigram_buckets[in_tail] = np.fromiter(tail_crcs, np.int64) % self.n_buckets

        return HashedFeatures(
            np.concatenate([words.windows(1)[0], bigram_text_indices]),
            np.concatenate([(states[:, 0] % self.n_buckets)[codes], bigram_buckets]),
            np.diff(words.first_words),
        )


def find_frequent_features(docs: DataFrame, size: int = 50_000) -> list[bytes]:
    """Return approximately the `size` most frequent unigrams and bigrams, for use as a `Vocabulary` head.

    Each task keeps counts for a bounded number of features that repeat within a chunk of its text.
    The partial counts are summed and ranked on the cluster. A plain top-k would send `size`
    candidates from every partition to a single task.
    """
    if not 0 <= size <= MAX_HEAD_FEATURES:
        raise ValueError(
            f"A head can have up to {MAX_HEAD_FEATURES:,} features, not {size:,}."
        )
    counts = docs.select(text_bytes()).mapInArrow(
        partial(_count_top_features, size), "feature binary, n long"
    )
    totals = counts.groupBy("feature").agg(F.sum("n").alias("n"))
    head = with_row_number(totals, [], [F.desc("n"), "feature"], "place").filter(
        F.col("place") < size
    )
    return head.toArrow().sort_by("place")["feature"].to_pylist()


def _split_long_text(normalized: bytes) -> Iterator[tuple[bytes, bytes | None]]:
    """Yield each non-empty segment of a long text, with the bigram linking it to the previous segment."""
    start, last_word = 0, None
    while start < len(normalized):
        next_space = normalized.find(b" ", start + PIECE_BYTES)
        end = len(normalized) if next_space < 0 else next_space
        if segment := normalized[start:end].strip(b" "):
            yield segment, last_word and last_word + b" " + segment.partition(b" ")[0]
            last_word = segment.rpartition(b" ")[2]
        start = end


def _tokenize_normalized(texts: pa.Array) -> Words:
    return Words.of([text.translate(_NORMALIZED) for text in texts.to_pylist()])


def _compute_crc_states(words: Iterable[bytes]) -> np.ndarray:
    """Return each word's CRC and its CRC with a trailing space, which is the initial value for bigram CRCs."""
    crcs = list(map(zlib.crc32, words))
    return np.array([crcs, [zlib.crc32(b" ", crc) for crc in crcs]], np.int64).T


def _count_top_features(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def merge_top_k(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by("feature", use_threads=False)
        totals = groups.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})
        return totals.take(np.argsort(-totals["n"].to_numpy())[:size]).select(
            ["feature", "n"]
        )

    partial_counts = []
    for batch in batches:
        for chunk in iter_text_chunks(batch[0]):
            partial_counts.append(_count_repeated_features(chunk.texts))
            if sum(map(len, partial_counts)) > 4 * size:
                partial_counts = [merge_top_k(partial_counts)]
    if partial_counts:
        yield from merge_top_k(partial_counts).to_batches()


def _count_repeated_features(texts: pa.Array) -> pa.Table:
    """Count the unigrams and bigrams that occur more than once in a small batch, skipping long words."""
    words = _tokenize_normalized(texts)
    codes, distinct_words = words.codes()
    distinct_words, counts = distinct_words.cast(pa.binary()), np.bincount(codes)
    is_candidate = (counts > 1) & (
        pc.binary_length(distinct_words).to_numpy() <= MAX_HEAD_WORD_BYTES
    )
    starts = words.windows(2)[1]
    starts = starts[is_candidate[codes[starts]] & is_candidate[codes[starts + 1]]]
    keys, bigram_counts = np.unique(
        codes[starts] << 32 | codes[starts + 1], return_counts=True
    )
    bigram_words = (
        distinct_words.take(word_ids)
        for word_ids in np.divmod(keys[bigram_counts > 1], 1 << 32)
    )
    features = [
        distinct_words.filter(is_candidate),
        pc.binary_join_element_wise(*bigram_words, b" "),
    ]
    totals = np.concatenate([counts[is_candidate], bigram_counts[bigram_counts > 1]])
    return pa.table({"feature": pa.concat_arrays(features), "n": totals})
