"""Tokenization on ASCII whitespace, for Spark expressions and Arrow batches."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Text is tokenized in chunks of about this size, because the derived arrays are much larger.
PIECE_BYTES = 1 << 20


def whole_text(name: str = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(name), F.lit(""))


def text_bytes(name: str = "text") -> Column:
    """Return `whole_text` as UTF-8 bytes, which Python can read even if the encoding is invalid."""
    return whole_text(name).cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A to Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """Split text into an array of words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))


def pieces(texts: pa.Array) -> Iterator[slice]:
    """Return slices that divide a batch into chunks of about `PIECE_BYTES`, keeping texts whole."""
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    chunk_ids = (np.cumsum(sizes) - sizes) // PIECE_BYTES
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand consecutive group sizes into each element's group index and offset in that group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals, returning the new starts and ends."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = starts[1:] > max_ends[:-1]
    return starts[is_new_interval], max_ends[np.roll(is_new_interval, -1)]


def byte_to_code_point_offsets(text: bytes, offsets: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to code point offsets."""
    continuations = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80)
    return offsets - np.searchsorted(continuations, offsets)


@dataclass
class Words:
    """A batch of tokenized texts, stored as word offsets into one newline-delimited buffer."""

    buffer: bytes
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    first_words: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> "Words":
        """Tokenize the texts. `text_starts` and `first_words` each include a final end offset."""
        buffer = b"\n".join([b"", *texts, b""])
        data = np.frombuffer(buffer, np.uint8)
        is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 4)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        return cls(
            buffer,
            is_word_byte,
            starts,
            ends,
            text_starts,
            np.searchsorted(starts, text_starts),
        )

    def array(self) -> pa.Array:
        """Return all words in order as an Arrow binary array."""
        word_bytes = np.frombuffer(self.buffer, np.uint8)[self.inside]
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)])
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def codes(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning the word IDs and the vocabulary."""
        encoded = self.array().dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each `length`-word n-gram within a text."""
        text_indices, offsets = expand_group_indices(
            np.maximum(np.diff(self.first_words) - length + 1, 0)
        )
        return text_indices, self.first_words[text_indices] + offsets
