"""Substring deduplication: remove passages found in an earlier document, using an FM-index per shard.

Searching every shard for every document would cost documents x shards, so the data is partitioned
by content instead. Each window of words is routed by its anchor (minimizer), the smallest hash among
its shorter word n-grams. Identical windows have the same anchor, so they land in the same shard.

1. Count anchors. A window whose anchor occurs in only one document cannot be a duplicate and is not
   sent to a shard.
2. Shuffle the remaining windows as passages. Each shard indexes its passages, runs backward search
   over them, and emits an interval wherever a full window matches an earlier document.
3. Join the intervals back to their documents and remove them.

Hashes are used only for partitioning. Duplicates are confirmed by comparing the actual words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from pricecast.llm.fm_index import FMIndex
from pricecast.llm.rows import unique_column_name
from pricecast.llm.words import (
    Words,
    byte_to_code_point_offsets,
    expand_group_indices,
    merged,
    pieces,
    text_bytes,
)
from pricecast.operators.frames import get_shuffle_partitions
from pricecast.sources.scratch import materialize

# Maximum number of skewed anchors whose windows are routed individually. Their hashes are broadcast.
MAX_HOT_ANCHORS = 1_000_000

_ANCHOR_BUFFER_BYTES = 16 << 20
_MAX_CACHED_WINDOWS = 250_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A run of windows to remove. A nonzero `lag` is a back-reference: each window is removed only if
# the window `lag` words earlier is.
_INTERVAL_COLUMNS = ["doc_id", "text_hash", "first_word", "end_word", "lag"]
_INTERVAL_SCHEMA = ", ".join(f"{name} long" for name in _INTERVAL_COLUMNS)
_SPAN_SCHEMA = "struct<first_word: long, end_word: long, start: long, end: long>"
_REMOVAL_SCHEMA = f"struct<n_words: long, n_removed: long, kept: binary, removed: array<{_SPAN_SCHEMA}>>"


@dataclass(frozen=True)
class _Windows:
    """Sliding windows over a batch of texts, with each window's text index, first word and anchor."""

    words: Words
    hashes: np.ndarray
    text: np.ndarray
    first: np.ndarray
    anchor: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, length: int) -> "_Windows":
        words = Words.of(texts.to_pylist())
        codes, vocabulary = words.codes()
        hashes = map(xxhash.xxh3_64_intdigest, vocabulary.to_pylist())
        hashes = np.fromiter(hashes, np.uint64, len(vocabulary))[codes]
        text_idx, first = words.windows(length)
        ngram_size = max(length // 2, 1)
        ngram_hashes = _rolling_hashes(hashes, ngram_size)
        min_hashes = ngram_hashes.copy()
        for shift in range(1, length - ngram_size + 1):
            np.minimum(
                min_hashes[:-shift], ngram_hashes[shift:], out=min_hashes[:-shift]
            )
        return cls(words, hashes, text_idx, first, min_hashes[first])

    def opening(self) -> np.ndarray:
        """Flag the windows that start a passage: a run of one text's windows with the same anchor."""
        is_start = np.ones(len(self.text), bool)
        is_start[1:] = (self.text[1:] != self.text[:-1]) | (
            self.anchor[1:] != self.anchor[:-1]
        )
        return is_start


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 13,
    shard_words: int = 400_000,
    hot_words: int = 40_000,
) -> DataFrame:
    """Add `n_words`, `n_removed`, `kept_text` and `removed` to each document.

    A word is removed if it lies in a window of `window_words` words that also occurs in a document
    with a smaller integer `doc_id`. Windows are matched against the original input. `kept_text` is
    the text without those words and otherwise unchanged. `removed` lists the removed spans, as word
    and code point offsets.

    Each shard indexes about `shard_words` words. If an anchor's passages total more than `hot_words`
    words, its windows are spread across shards to avoid skew. Neither setting affects the result.

    Texts are not truncated, and a null text is treated as empty. Duplicates within a document, or
    between rows with the same id, are kept. Rows with a null id are excluded from matching: they are
    left intact and cause no removals elsewhere. Other columns are preserved unless their names clash
    with the new ones. Empty input returns an empty result.
    """
    passages = _shard_candidate_passages(
        docs.select("doc_id", "text"), window_words, shard_words, hot_words
    )
    duplicates = passages.groupBy("shard").applyInArrow(
        lambda t: _find_duplicate_intervals(window_words, t), _INTERVAL_SCHEMA
    )

    intervals_col = unique_column_name(docs, "intervals")
    removal_col = unique_column_name(docs, "cut")
    duplicates = duplicates.groupBy("doc_id").agg(
        F.collect_set(F.struct(*_INTERVAL_COLUMNS[1:])).alias(intervals_col)
    )
    with_intervals = docs.join(duplicates, "doc_id", "left")
    result = with_intervals.withColumn(
        removal_col, _remove_intervals(window_words, F.col(intervals_col))
    )
    fields = {
        name: F.col(removal_col)[name] for name in ("n_words", "n_removed", "removed")
    }
    fields["kept_text"] = F.col(removal_col)["kept"].cast("string")
    return result.withColumns(fields).drop(intervals_col, removal_col)


def _shard_candidate_passages(
    texts: DataFrame, length: int, shard_words: int, hot_words: int
) -> DataFrame:
    """Return candidate duplicate intervals with their `shard` and `passage` (null if resolved)."""
    n_tasks = 4 * get_shuffle_partitions(texts)
    anchor_counts = _find_shared_anchors(texts, length, n_tasks)
    shared_anchors = materialize(anchor_counts)
    # Delete the count's shuffle files, which would otherwise stay on disk during the larger shuffles.
    anchor_counts.rdd.cleanShuffleDependencies(blocking=True)
    anchor_words = shared_anchors.select(F.inline(F.arrays_zip("anchors", "words")))
    anchor_totals = anchor_words.groupBy(F.col("anchors").alias("anchor")).agg(
        F.sum("words").alias("words")
    )
    hot = anchor_totals.where(F.col("words") > hot_words).orderBy(
        F.desc("words"), "anchor"
    )
    hot = hot.limit(MAX_HOT_ANCHORS).toArrow()
    # Hot windows are shuffled individually, so each one carries all `length` of its words.
    total_words = (anchor_words.agg(F.sum("words")).first()[0] or 0) + length * hot[
        "words"
    ].to_numpy().sum()
    n_shards = max(math.ceil(total_words / shard_words), n_tasks)

    # This join and the later join with the intervals shuffle the same rows, so Spark reuses the exchange.
    candidates = texts.join(shared_anchors.drop("words"), "doc_id", "left").select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        text_bytes().alias("text"),
        "anchors",
    )
    hot_anchors = texts.sparkSession.sparkContext.broadcast(
        np.sort(hot["anchor"].to_numpy())
    )
    route_passages = partial(_extract_passages, length, n_shards, hot_anchors)
    return candidates.mapInArrow(
        route_passages, f"{_INTERVAL_SCHEMA}, shard int, passage binary"
    )


def _rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length` words starting at each position. The last `length` - 1 values are invalid."""
    mixed = hashes.copy()
    for shift in range(1, length):
        mixed *= _HASH_MULTIPLIER
        mixed[:-shift] += hashes[shift:]
    mixed ^= mixed >> np.uint64(32)
    return (mixed * _HASH_MULTIPLIER).view(np.int64)


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def _find_shared_anchors(texts: DataFrame, length: int, n_tasks: int) -> DataFrame:
    """For each id, return the `anchors` it shares with another id and its `words` count for each."""
    valid_docs = texts.where(F.col("doc_id").isNotNull())
    valid_docs = valid_docs.select(
        F.col("doc_id").cast("long"), text_bytes().alias("text")
    )
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(math.ceil(total_bytes / _ANCHOR_BUFFER_BYTES), n_tasks)
    bucketed = valid_docs.mapInArrow(
        partial(_emit_anchor_buckets, length, n_buckets),
        "bucket int, known boolean, entries binary",
    )
    shared = bucketed.groupBy("bucket").applyInArrow(
        _filter_shared_anchors, "doc_id long, anchor long, words long"
    )
    word_count = F.least("words", F.lit(2**31 - 1)).cast("int").alias("words")
    entries = F.collect_list(F.struct("anchor", word_count))
    # An id's anchors are spread over all buckets, so map-side aggregation would not combine anything.
    by_id = shared.repartition("doc_id").groupBy("doc_id")
    return by_id.agg(
        entries["anchor"].alias("anchors"), entries["words"].alias("words")
    )


def _sort_and_flag_anchors(
    anchors: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchors' sort order and two masks in that order: first occurrence, and shared."""
    order = np.argsort(anchors)
    anchors, ids = anchors[order], ids[order]
    is_first = np.ones(len(order), bool)
    is_first[1:] = anchors[1:] != anchors[:-1]
    group = np.cumsum(is_first) - 1
    is_shared = np.zeros(len(order), bool)
    is_shared[group[ids != ids[is_first][group]]] = True
    return order, is_first, is_shared[group]


def _emit_anchor_buckets(
    length: int, n_buckets: int, batches: Iterator[pa.RecordBatch]
):
    """Pack the anchor, id and word count of each passage, grouped by bucket.

    An anchor found in several documents of a batch is already `known` to be shared. One of its
    entries goes to the anchor's own bucket, and the rest are salted across buckets to avoid skew.
    """
    for batch in batches:
        parts = []
        for chunk in pieces(batch[1]):
            windows = _Windows.of(batch[1][chunk], length)
            passage_starts = np.flatnonzero(windows.opening())
            ids = batch[0][chunk].to_numpy()[windows.text[passage_starts]]
            word_counts = np.diff(passage_starts, append=len(windows.text)) + length - 1
            parts.append([windows.anchor[passage_starts], ids, word_counts])
        if not parts or not len((entries := np.concatenate(parts, axis=1))[0]):
            continue
        order, is_first, is_shared = _sort_and_flag_anchors(*entries[:2])
        keep_idx = np.flatnonzero(is_first | is_shared)
        entries = np.vstack(
            [entries[:2, order[keep_idx]], np.add.reduceat(entries[2, order], keep_idx)]
        )
        is_first = is_first[keep_idx]
        is_shared = is_shared[keep_idx]
        salt = np.where(is_first, 0, np.arange(len(is_first)))
        keys = (entries[0] % n_buckets + salt) % n_buckets * 2 + is_shared
        order = np.lexsort((entries[1], keys))
        keys, starts = np.unique(keys[order], return_index=True)
        packed = [
            _pack_entries(part)
            for part in np.split(entries[:, order], starts[1:], axis=1)
        ]
        columns = [
            (keys // 2).astype(np.int32),
            keys % 2 == 1,
            pa.array(packed, pa.binary()),
        ]
        yield pa.record_batch(columns, ["bucket", "known", "entries"])


def _pack_entries(entries: np.ndarray) -> bytes:
    """Serialize integers with their bytes transposed, so small values compress well in the shuffle."""
    return entries.ravel().view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack_entries(packed: bytes) -> np.ndarray:
    return (
        np.frombuffer(packed, np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view(np.int64)
        .reshape(3, -1)
    )


def _filter_shared_anchors(bucket: pa.Table) -> pa.Table:
    parts = [_unpack_entries(part) for part in bucket["entries"].to_pylist()]
    is_shared = np.repeat(bucket["known"].to_numpy(), [part.shape[1] for part in parts])
    anchors, ids, word_counts = np.concatenate(parts, axis=1)
    order, _, shared_in_bucket = _sort_and_flag_anchors(anchors, ids)
    is_shared[order[shared_in_bucket]] = True
    shared = pa.table(
        {
            "doc_id": ids[is_shared],
            "anchor": anchors[is_shared],
            "words": word_counts[is_shared],
        }
    )
    totals = shared.group_by(["doc_id", "anchor"], use_threads=False).aggregate(
        [("words", "sum")]
    )
    return totals.rename_columns({"words_sum": "words"})


def _extract_passages(
    length: int, n_shards: int, hot, batches: Iterator[pa.RecordBatch]
):
    """Extract the passages with shared anchors and assign each to a shard.

    Windows with a hot anchor are routed individually, by their own hash. Once a task has emitted such
    a window, its duplicates in later documents are emitted as resolved intervals without their text,
    so a shard receives few copies from each task. Duplicates within the same text are emitted as
    back-references (`lag`).
    """
    min_doc_id_by_window: dict[bytes, int] = {}
    for batch in batches:
        batch = batch.filter(batch[3].is_valid())
        for chunk in pieces(batch[2]):
            ids, text_hashes, texts, anchors = batch[chunk].columns
            windows = _Windows.of(texts, length)
            words, is_start = windows.words, windows.opening()
            passage_idx = np.cumsum(is_start) - 1
            is_hot = _isin_sorted(windows.anchor[is_start], hot.value)[passage_idx]
            starts = np.flatnonzero(is_start | is_hot)
            lasts = np.append(starts[1:], len(is_start))[: len(starts)] - 1
            is_shared = _isin_sorted(
                windows.anchor[starts], np.sort(anchors.flatten().to_numpy())
            )
            starts = starts[is_shared]
            lasts = lasts[is_shared]

            first, end = windows.first[starts], windows.first[lasts] + length
            text_idx, keys, is_hot = (
                windows.text[starts],
                windows.anchor[starts],
                is_hot[starts],
            )
            doc_ids = ids.to_numpy()[text_idx]
            bounds = zip(words.starts[first].tolist(), words.ends[end - 1].tolist())
            passages = [words.buffer[start:stop] for start, stop in bounds]
            if is_hot.any():
                keys[is_hot] = _rolling_hashes(windows.hashes, length)[first[is_hot]]
            is_resolved = np.zeros(len(starts), bool)
            lag = np.zeros(len(starts), np.int64)
            hot_idx, last_seen = np.flatnonzero(is_hot), {}
            hot_idx = hot_idx[np.argsort(doc_ids[hot_idx], kind="stable")]
            hot_columns = (
                values[hot_idx].tolist() for values in (doc_ids, text_idx, first)
            )
            for i, doc_id, text_no, position in zip(hot_idx.tolist(), *hot_columns):
                window = passages[i]
                if min_doc_id_by_window.get(window, doc_id) < doc_id:
                    is_resolved[i], passages[i] = True, None
                    continue
                if (prev_position := last_seen.get((text_no, window))) is not None:
                    is_resolved[i], passages[i], lag[i] = (
                        True,
                        None,
                        position - prev_position,
                    )
                min_doc_id_by_window[window], last_seen[text_no, window] = (
                    doc_id,
                    position,
                )
            if len(min_doc_id_by_window) > _MAX_CACHED_WINDOWS:
                min_doc_id_by_window.clear()

            # Merge adjacent resolved windows into one interval, which any shard can pass through.
            extends_prev = np.zeros(len(starts), bool)
            extends_prev[1:] = (
                is_resolved[1:] & is_resolved[:-1] & (first[1:] == first[:-1] + 1)
            )
            extends_prev[1:] &= (text_idx[1:] == text_idx[:-1]) & (lag[1:] == lag[:-1])
            end[~extends_prev] = end[~np.roll(extends_prev, -1)]
            keys[is_resolved] = doc_ids[is_resolved] + first[is_resolved]
            base = words.first_words[text_idx]
            columns = [
                doc_ids,
                text_hashes.to_numpy()[text_idx],
                first - base,
                end - base,
                lag,
            ]
            columns += [
                (keys % n_shards).astype(np.int32),
                pa.array(passages, pa.binary()),
            ]
            yield pa.record_batch(
                columns, [*_INTERVAL_COLUMNS, "shard", "passage"]
            ).filter(~extends_prev)


def _find_duplicate_intervals(length: int, shard: pa.Table) -> pa.Table:
    """Find the intervals in a shard's passages that match `length` words in an earlier document."""
    resolved = shard.filter(shard["passage"].is_null()).select(_INTERVAL_COLUMNS)
    shard = shard.filter(shard["passage"].is_valid())
    if not shard.num_rows:
        return resolved
    encoded = shard["passage"].combine_chunks().dictionary_encode()
    passage_idx = encoded.indices.to_numpy()
    _, doc_rank = np.unique(shard["doc_id"].to_numpy(), return_inverse=True)
    min_doc_rank = np.full(len(encoded.dictionary), len(doc_rank))
    max_doc_rank = np.zeros_like(min_doc_rank)
    np.minimum.at(min_doc_rank, passage_idx, doc_rank)
    np.maximum.at(max_doc_rank, passage_idx, doc_rank)

    # Index each distinct passage once, for its earliest document, and search it once, for its latest.
    words = Words.of(encoded.dictionary.to_pylist())
    codes = words.codes()[0]
    sizes = np.diff(words.first_words)
    index = FMIndex(codes, sizes, min_doc_rank, length)
    window_passage, window_start = words.windows(length)
    match_length, match_doc_rank = index.matching_statistics(
        codes, window_start + length, max_doc_rank[window_passage]
    )

    n_windows = sizes - length + 1
    row, position = expand_group_indices(n_windows[passage_idx])
    window = (np.cumsum(n_windows) - n_windows)[passage_idx[row]] + position
    is_duplicate = (match_length[window] >= length) & (
        match_doc_rank[window] < doc_rank[row]
    )
    row = row[is_duplicate]
    position = position[is_duplicate]
    is_start = np.ones(len(row), bool)
    is_start[1:] = (row[1:] != row[:-1]) | (position[1:] > position[:-1] + 1)
    matches = shard.select(_INTERVAL_COLUMNS[:3]).take(row[is_start])
    offset = matches["first_word"].to_numpy()
    first = offset + position[is_start]
    end = offset + position[np.roll(is_start, -1)] + length
    columns = [*matches.columns[:2], first, end, np.zeros_like(first)]
    return pa.concat_tables(
        [pa.table(columns, _INTERVAL_COLUMNS), resolved], promote_options="default"
    )


def _remove_intervals(length: int, intervals: Column) -> Column:
    @F.arrow_udf(_REMOVAL_SCHEMA)
    def remove_spans(
        texts: pa.Array, hashes: pa.Array, interval_lists: pa.Array
    ) -> pa.Array:
        # Rows that share an id are joined to each other's intervals, so filter by the text's hash.
        rows = pc.list_parent_indices(interval_lists).to_numpy()
        interval_hashes, *fields = (
            field.to_numpy() for field in interval_lists.flatten().flatten()
        )
        hash_matches = interval_hashes == hashes.to_numpy()[rows]
        row_intervals = np.array(fields)[:, hash_matches]
        offsets = np.searchsorted(rows[hash_matches], range(len(texts) + 1))
        results = []
        for chunk in pieces(texts):
            raw_texts = texts[chunk].to_pylist()
            words = Words.of(raw_texts)
            for text_idx, row in enumerate(range(chunk.start, chunk.stop)):
                removed = _resolve_lagged_intervals(
                    length, *row_intervals[:, offsets[row] : offsets[row + 1]]
                )
                results.append(
                    _build_removal_result(
                        raw_texts[text_idx], words, text_idx, *removed
                    )
                )
        return pa.array(results, arrow_type)

    arrow_type = to_arrow_type(remove_spans.returnType)
    return remove_spans(text_bytes(), F.xxhash64("text"), intervals)


def _resolve_lagged_intervals(
    length: int, first: np.ndarray, end: np.ndarray, lag: np.ndarray
) -> tuple:
    """Return the intervals to remove from one text, after resolving `lag` back-references."""
    if not lag.any():
        return first, end
    is_removed = np.zeros(end.max(), bool)
    for start, stop, distance in sorted(
        zip(first.tolist(), (end - length + 1).tolist(), lag.tolist())
    ):
        referenced = is_removed[start - distance : min(start, stop - distance)]
        is_removed[start:stop] |= (
            np.resize(referenced, stop - start) if distance else True
        )
    return np.flatnonzero(is_removed), np.flatnonzero(is_removed) + length


def _build_removal_result(
    text: bytes, words: Words, text_idx: int, first: np.ndarray, end: np.ndarray
) -> tuple:
    """Remove the given word intervals from one text and return the `_REMOVAL_SCHEMA` fields."""
    low, high = words.first_words[text_idx : text_idx + 2].tolist()
    if not len(first):
        return high - low, 0, text, []
    first, end = merged(first, end)
    starts = np.append(words.starts[low:high] - words.text_starts[text_idx], len(text))
    stops = words.ends[low + end - 1] - words.text_starts[text_idx]
    kept_slices = map(
        slice, [0, *starts[end].tolist()], [*starts[first].tolist(), len(text)]
    )
    spans = (
        first,
        end,
        *byte_to_code_point_offsets(text, np.array([starts[first], stops])),
    )
    spans = list(zip(*(column.tolist() for column in spans)))
    return (
        high - low,
        int((end - first).sum()),
        b"".join(text[part] for part in kept_slices),
        spans,
    )
