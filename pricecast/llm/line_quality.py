"""Score documents by line-level quality using a linear-chain CRF.

Each non-blank line (one with at least one word) has a latent label, good or bad, that depends on
its own features and on the features and labels of the adjacent lines. A document's score is the
length-weighted mean of its lines' probabilities of being good. Training uses document-level labels.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast.llm.chain_crf import ChainCrf, ChainBatch, fit_chain_crf
from pricecast.llm.rows import identity, unique_column_name
from pricecast.llm.words import WORD_PATTERN, Words, pieces, text_bytes, whole_text

# Character classes whose relative frequency in a line is used as a feature.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "#*$%&<>=@^_~{}\\",
    "|",
    "!?",
    ".,;:",
)
SENTENCE_TERMINATORS = b".!?\"')"

_BYTE_TO_CHARACTER_CLASS = np.array(
    [
        sum(
            class_id
            for class_id, chars in enumerate(CHARACTER_CLASSES, 1)
            if chr(byte) in chars
        )
        for byte in range(256)
    ],
    np.uint8,
)
N_LINE_FEATURES = len(CHARACTER_CLASSES) + 9


@dataclass(frozen=True)
class LineQualityModel:
    """A CRF with the mean (`centre`) and scale (`spread`) used to standardise its line features."""

    crf: ChainCrf
    centre: np.ndarray
    spread: np.ndarray

    def line_probabilities(
        self, texts: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the non-blank line count per text, and the length and P(good) of each line."""
        line_counts, line_lengths, features = extract_line_features(texts)
        chains = ChainBatch(line_counts[line_counts > 0])
        context_features = _add_context_features(
            (features - self.centre) / self.spread, chains
        )
        return line_counts, line_lengths, self.crf.marginals(context_features, chains)


def train_line_quality(
    labelled_df: DataFrame,
    label_col: str = "quality",
    max_documents: int = 8000,
    max_lines: int = 150_000,
    ridge: float = 3.0,
) -> LineQualityModel:
    """Train on documents (`doc_id`, `text`) whose `label_col` is 1 for good and 0 for bad.

    Training runs on the driver, on a hash-based sample of at most `max_documents` whole documents
    with at most `max_lines` non-blank lines in total. Documents with over a tenth of `max_lines`
    are skipped so that they cannot dominate the sample. Rows with a null label or no words are
    ignored, and duplicates are kept. With no training rows, the model predicts 0.5 for every line.
    """
    n_lines = F.regexp_count(whole_text(), F.lit(rf"{WORD_PATTERN}[^\n]*+"))
    hashed_df = labelled_df.filter(F.col(label_col).isNotNull()).select(
        F.xxhash64(identity()).alias("draw"),
        (F.col(label_col).cast("int") == 1).alias("good"),
        n_lines.alias("n_lines"),
        text_bytes().alias("text"),
    )
    hashed_df = hashed_df.filter(F.col("n_lines").between(1, max_lines / 10))
    candidates_df = (
        hashed_df.select("draw", "n_lines").orderBy("draw").limit(max_documents)
    )
    within_budget = F.sum("n_lines").over(Window.orderBy("draw")) <= max_lines
    selected_df = candidates_df.select(
        F.when(within_budget, F.col("draw")).alias("draw")
    )
    hash_cutoff = selected_df.agg(F.max("draw")).first()[0]
    sample = hashed_df.filter(F.col("draw") <= F.lit(hash_cutoff)).select(
        "draw", "good", "text"
    )
    features_df = sample.mapInArrow(
        _featurize_batches, "draw long, good boolean, lines array<float>"
    )
    sample = features_df.orderBy("draw", "good").limit(max_documents).toArrow()

    n_columns = N_LINE_FEATURES + 1
    if not sample.num_rows:
        untrained_crf = ChainCrf(np.zeros(3 * N_LINE_FEATURES + 3), 0.0)
        return LineQualityModel(
            untrained_crf, np.zeros(N_LINE_FEATURES), np.ones(N_LINE_FEATURES)
        )
    lines = sample["lines"].combine_chunks()
    chains = ChainBatch(lines.value_lengths().to_numpy().astype(np.int64) // n_columns)
    matrix = lines.flatten().to_numpy().astype(np.float64).reshape(-1, n_columns)
    line_lengths = matrix[:, 0]
    features = matrix[:, 1:]
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.05
    context_features = _add_context_features((features - mean) / scale, chains)
    line_weights = line_lengths / chains.sums(line_lengths)[chains.chain]
    crf = fit_chain_crf(
        context_features, chains, line_weights, sample["good"].to_numpy(), ridge
    )
    return LineQualityModel(crf, mean, scale)


def score_line_quality(docs: DataFrame, model: LineQualityModel) -> DataFrame:
    """Add `score`, from 0 to 1, and `line_scores`, the probability that each non-blank line is good.

    Scores depend only on the full text, so duplicate rows get the same score. A null or empty text
    has no lines and scores 0. Existing columns are preserved unless they share a name with an
    output column. No shuffle is required, and empty input gives an empty result.
    """

    @F.arrow_udf("struct<score: double, line_scores: array<double>>")
    def score_texts(texts: pa.Array) -> pa.Array:
        results = []
        for chunk in pieces(texts):
            line_counts, lengths, probs = model.line_probabilities(
                texts[chunk].to_pylist()
            )
            doc_idx = np.repeat(np.arange(len(line_counts)), line_counts)
            totals = np.maximum(np.bincount(doc_idx, lengths, len(line_counts)), 1)
            scores = np.clip(
                np.bincount(doc_idx, lengths * probs, len(line_counts)) / totals, 0, 1
            )
            line_scores = pa.ListArray.from_arrays(
                pa.array([0, *np.cumsum(line_counts)], pa.int32()), probs
            )
            results.append(
                pa.StructArray.from_arrays(
                    [scores, line_scores], ["score", "line_scores"]
                )
            )
        return pa.concat_arrays(results)

    temp_col = unique_column_name(docs, "scored")
    fields = {name: F.col(temp_col)[name] for name in ("score", "line_scores")}
    return (
        docs.withColumn(temp_col, score_texts(text_bytes()))
        .withColumns(fields)
        .drop(temp_col)
    )


def extract_line_features(
    texts: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the non-blank line count per text, and the length and features of each line.

    A line's length is the total number of bytes in its words.
    """
    words = Words.of(texts)
    if not len(words.starts):
        return (
            np.zeros(len(texts), np.int64),
            np.zeros(0),
            np.zeros((0, N_LINE_FEATURES)),
        )
    data = np.frombuffer(words.buffer, np.uint8)
    is_line_start = np.zeros(len(words.starts) + 1, bool)
    is_line_start[np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))] = (
        True
    )
    first_word_idx = np.flatnonzero(is_line_start[:-1])
    line_idx = np.cumsum(is_line_start[:-1]) - 1
    n_lines = len(first_word_idx)
    doc_idx = np.searchsorted(words.first_words, first_word_idx, side="right") - 1
    n_words = np.diff(first_word_idx, append=len(line_idx))
    line_starts = words.starts[first_word_idx]
    line_ends = words.ends[first_word_idx + n_words - 1]
    line_lengths = np.add.reduceat(words.ends - words.starts, first_word_idx)

    class_ids = _BYTE_TO_CHARACTER_CLASS[data]
    classified_idx = np.flatnonzero(class_ids)
    bins = (
        (np.searchsorted(line_starts, classified_idx, side="right") - 1)
        * len(CHARACTER_CLASSES)
        + class_ids[classified_idx]
        - 1
    )
    class_counts = np.bincount(
        bins, minlength=n_lines * len(CHARACTER_CLASSES)
    ).reshape(n_lines, -1)

    word_ids = words.codes()[0]
    repeats_previous = np.append(False, word_ids[1:] == word_ids[:-1])
    line_word_keys = np.sort(line_idx << 32 | word_ids)
    n_distinct = np.bincount(
        line_word_keys[np.diff(line_word_keys, prepend=-1) != 0] >> 32,
        minlength=n_lines,
    )
    first_seen: dict[tuple[int, bytes], int] = {}
    spans = enumerate(zip(doc_idx.tolist(), line_starts.tolist(), line_ends.tolist()))
    is_duplicate = [
        first_seen.setdefault((doc, words.buffer[start:end]), i) < i
        for i, (doc, start, end) in spans
    ]
    features = [
        np.log(n_words),
        np.log(line_lengths / n_words),
        np.add.reduceat(words.ends - words.starts <= 3, first_word_idx, dtype=np.int64)
        / n_words,
        np.add.reduceat(repeats_previous, first_word_idx, dtype=np.int64) / n_words,
        n_distinct / n_words,
        np.isin(data[line_ends - 1], np.frombuffer(SENTENCE_TERMINATORS, np.uint8)),
        is_duplicate,
        np.log(np.diff(words.first_words)[doc_idx]),
        1 / np.sqrt(np.diff(words.first_words)[doc_idx]),
        class_counts / line_lengths[:, None],
    ]
    line_counts = np.bincount(doc_idx, minlength=len(texts))
    return line_counts, line_lengths.astype(np.float64), np.column_stack(features)


def _add_context_features(features: np.ndarray, chains: ChainBatch) -> np.ndarray:
    """Append the adjacent lines' features, first/last-line indicators and an intercept."""
    is_first = chains.place == 0
    is_last = np.roll(is_first, -1)
    prev_features = np.roll(features, 1, axis=0) * ~is_first[:, None]
    next_features = np.roll(features, -1, axis=0) * ~is_last[:, None]
    # Halve the neighbours' features so that the ridge penalty favours a line's own features.
    return np.column_stack(
        [
            features,
            prev_features / 2,
            next_features / 2,
            is_first,
            is_last,
            np.ones(len(is_first)),
        ]
    )


def _featurize_batches(batches):
    """Replace each text with its line lengths and features, dropping texts that have no words."""
    for batch in batches:
        for chunk in pieces(batch["text"]):
            line_counts, lengths, features = extract_line_features(
                batch["text"][chunk].to_pylist()
            )
            values = np.column_stack([lengths, features]).astype(np.float32).ravel()
            offsets = pa.array(
                [0, *np.cumsum(line_counts) * (N_LINE_FEATURES + 1)], pa.int32()
            )
            columns = [
                *batch[chunk].columns[:2],
                pa.ListArray.from_arrays(offsets, values),
            ]
            yield pa.record_batch(columns, ["draw", "good", "lines"]).filter(
                line_counts > 0
            )
