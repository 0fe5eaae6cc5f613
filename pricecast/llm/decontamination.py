"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Texts are normalised to lower-case words. All windows (word n-grams) of the benchmark's questions and
answers are indexed in one word-level automaton, which scans each document once. Matches are mapped
back to offsets in the original text.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from pricecast.llm.rows import identity, unique_column_name
from pricecast.llm.word_automaton import UNKNOWN, WordAutomaton
from pricecast.llm.words import (
    Words,
    byte_to_code_point_offsets,
    expand_group_indices,
    merged,
    pieces,
    text_bytes,
)
from pricecast.sources.scratch import materialize

# Words consist of digits, letters and all non-ASCII characters. Other bytes map to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20
    for byte in bytes(range(256)).lower()
)

_SPAN_SCHEMA = "struct<first_word: long, end_word: long, start: long, end: long>"
_FINDINGS_SCHEMA = f"struct<n_words: long, n_hit: long, item_ids: array<string>, spans: array<{_SPAN_SCHEMA}>>"


@dataclass(frozen=True)
class WindowIndex:
    """An automaton over benchmark windows. The window ending in state `states[k]` belongs to item `owners[k]`."""

    vocabulary: pa.Array
    automaton: WordAutomaton
    states: np.ndarray
    owners: np.ndarray
    item_ids: list[str]

    @classmethod
    def of(cls, items: Sequence[tuple[str, bytes]], window_words: int) -> "WindowIndex":
        """Build an index of every window in the given (item id, text) pairs."""
        words = _tokenize_normalized([bytes(text) for _, text in items])
        codes, vocabulary = words.codes()
        word_counts = np.diff(words.first_words)
        lengths = np.minimum(word_counts, window_words)
        item_indices, offsets = expand_group_indices(
            np.where(word_counts > 0, word_counts - lengths + 1, 0)
        )
        starts = words.first_words[item_indices] + offsets
        automaton, states = WordAutomaton.of(codes, starts, lengths[item_indices])
        states, item_indices = np.unique(
            np.stack([states, item_indices]).astype(np.int32), axis=1
        )
        return cls(
            vocabulary,
            automaton,
            states,
            item_indices,
            [item_id for item_id, _ in items],
        )

    def search(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, set[str]]]:
        """Yield the start and end word offsets of each text's matching windows, and their item ids."""
        codes = (
            pc.index_in(words.array(), self.vocabulary).fill_null(UNKNOWN).to_numpy()
        )
        delimited_codes = np.insert(codes, words.first_words[:-1], UNKNOWN)
        starts, ends, states = self.automaton.matches(delimited_codes)
        text_offsets = words.first_words + np.arange(len(words.first_words)) + 1
        boundaries = np.searchsorted(ends, text_offsets).tolist()
        for offset, match_slice in zip(
            text_offsets.tolist(), map(slice, boundaries, boundaries[1:])
        ):
            yield starts[match_slice] - offset, ends[match_slice] - offset, self._items(
                states[match_slice]
            )

    def _items(self, states: np.ndarray) -> set[str]:
        if not len(states):
            return set()
        states = np.unique(states).astype(self.states.dtype)
        starts, ends = (
            np.searchsorted(self.states, states, side) for side in ("left", "right")
        )
        window_indices, offsets = expand_group_indices(ends - starts)
        return {
            self.item_ids[i]
            for i in np.unique(self.owners[starts[window_indices] + offsets])
        }


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    text_columns: Sequence[str] = ("text",),
    automaton_bytes: int = 8 * 1024 * 1024,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `item_ids` and `spans` to each document.

    `benchmark` has an `item_id` and `text_columns`, such as a question and an answer. A window is
    `window_words` consecutive words of one of those texts, or the whole text if it is shorter.
    `n_hit` counts the document's words covered by any matching window, and `item_ids` lists those
    windows' items as sorted strings. `spans` holds the matched ranges, as word offsets and as code
    point offsets into the original text.

    The automaton is broadcast. It has at most `window_words` states per word, which for prose takes
    about 25 times the text size in memory. A benchmark larger than `automaton_bytes` is therefore
    split into shards, each of which costs another scan of the documents.

    Texts are not truncated. A null or empty text has no words, so as an item it matches nothing.
    Duplicate items count once, a null item id becomes "null", and duplicate documents each get their
    result. Other columns are preserved unless they share a name with an output column. Either input
    may be empty.
    """
    if window_words < 1 or automaton_bytes < 1:
        raise ValueError("window_words and automaton_bytes must be positive.")
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item")
    texts = F.explode(F.array(*map(text_bytes, text_columns))).alias("text")
    items = benchmark.select(item_id, texts)
    total_bytes = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_shards = max(math.ceil(total_bytes / automaton_bytes), 1)

    def scan_shard(shard: int, prior_results: Column) -> Column:
        rows = items.where(
            F.pmod(F.xxhash64("item", "text"), F.lit(n_shards)) == shard
        ).collect()
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            WindowIndex.of(rows, window_words)
        )
        return _make_scan_udf(broadcast_index)(text_bytes(), prior_results)

    result_col = unique_column_name(docs, "found")
    key_col = unique_column_name(docs, "identity")
    prior_results = F.lit(None).cast(f"array<{_FINDINGS_SCHEMA}>")
    if n_shards > 1:
        hits = None
        for shard in range(1, n_shards):
            shard_hits = docs.select(
                identity().alias(key_col),
                scan_shard(shard, prior_results).alias(result_col),
            )
            shard_hits = materialize(shard_hits.where(F.col(result_col)["n_hit"] > 0))
            hits = shard_hits if hits is None else hits.union(shard_hits)
        hits = (
            hits.distinct()
            .groupBy(key_col)
            .agg(F.collect_list(result_col).alias(result_col))
        )
        docs, prior_results = docs.join(
            hits, identity() == F.col(key_col), "left"
        ).drop(key_col), F.col(result_col)
    fields = {
        name: F.col(result_col)[name]
        for name in ("n_words", "n_hit", "item_ids", "spans")
    }
    return (
        docs.withColumn(result_col, scan_shard(0, prior_results))
        .withColumns(fields)
        .drop(result_col)
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows with no `find_contamination` matches, preserving all of their columns."""
    row_col = unique_column_name(docs, "row")
    nested_docs = docs.select("doc_id", "text", F.struct("*").alias(row_col))
    clean_docs = find_contamination(nested_docs, benchmark, **options).where(
        F.col("n_hit") == 0
    )
    return clean_docs.select(f"{row_col}.*")


def _tokenize_normalized(texts: list[bytes]) -> Words:
    return Words.of([text.translate(_NORMALIZATION_TABLE) for text in texts])


def _make_scan_udf(broadcast_index):
    @F.arrow_udf(_FINDINGS_SCHEMA)
    def scan(texts: pa.Array, prior_results: pa.Array) -> pa.Array:
        results = []
        for chunk in pieces(texts):
            results += _scan_texts(
                broadcast_index.value,
                texts[chunk].to_pylist(),
                prior_results[chunk].to_pylist(),
            )
        return pa.array(results, arrow_type)

    arrow_type = to_arrow_type(scan.returnType)
    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it a second time.
    return scan.asNondeterministic()


def _scan_texts(
    index: WindowIndex, texts: list[bytes], prior_results: list[list[dict] | None]
) -> Iterator[dict]:
    """Yield each text's matches, merged with its `prior_results` from other benchmark shards."""
    words = _tokenize_normalized(texts)
    word_counts = np.diff(words.first_words).tolist()
    for i, (starts, ends, item_ids) in enumerate(index.search(words)):
        for result in prior_results[i] or ():
            starts = np.append(starts, [span["first_word"] for span in result["spans"]])
            ends = np.append(ends, [span["end_word"] for span in result["spans"]])
            item_ids.update(result["item_ids"])
        if not item_ids:
            yield {"n_words": word_counts[i], "n_hit": 0, "item_ids": [], "spans": []}
            continue

        starts, ends = merged(starts, ends)
        word_offset = words.first_words[i]
        byte_offset = words.text_starts[i]
        char_starts = byte_to_code_point_offsets(
            texts[i], words.starts[word_offset + starts] - byte_offset
        )
        char_ends = byte_to_code_point_offsets(
            texts[i], words.ends[word_offset + ends - 1] - byte_offset
        )
        yield {
            "n_words": word_counts[i],
            "n_hit": int((ends - starts).sum()),
            "item_ids": sorted(item_ids),
            "spans": list(
                zip(
                    starts.tolist(),
                    ends.tolist(),
                    char_starts.tolist(),
                    char_ends.tolist(),
                )
            ),
        }
