"""Credential detection in text, with a random forest to filter out false positives.

The patterns favour recall: any long unbroken token, any value assigned to a sensitive name and any
password in a URL is a candidate. Most are long words, digests and placeholders. The classifier separates
those from secrets by length, character transitions, dictionary coverage, path and context words.
"""

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.llm.rows import identity, unique_column_name
from pricecast.llm.words import whole_text
from pricecast.sources.scratch import materialize, new_scratch_path

# The dictionary is broadcast, so its size is limited.
MAX_DICTIONARY_WORDS = 1_000_000

# Keywords in or near a candidate that indicate a secret, a harmless id or a placeholder.
PASSWORD_CUES = "password passwd pwd".split()
SECRET_CUES = [*PASSWORD_CUES, *"token secret key credential auth bearer".split()]
IDENTIFIER_CUES = (
    "commit sha md5 hash checksum digest id uuid revision version build order".split()
)
PLACEHOLDER_CUES = (
    "example sample dummy fake test your changeme xxxx placeholder".split()
)
PATH_CUES = "test example fixture doc lock vendor env config secret".split()

_LONG_TOKEN = r"[A-Za-z0-9+/_-]{16,}+={0,2}"
_TELLING_NAME = rf"(?i)(?:{'|'.join(SECRET_CUES)})\w{{0,20}}"
_ASSIGNED = _TELLING_NAME + r"""["']?[ \t]*+[:=][ \t]*+["']?([^\s"',;]{6,})"""
# Captures the text between "user:" and the "@" before the host, unless it is a port and a path.
_URL_PASSWORD = r'://[^\s:/"]*+:(?!\d+/)((?:(?!://)[^\s"@])++(?:@[^\s"@/]++(?=@))*)@'
# Punctuation typical of paths, identifiers, and code or templates, respectively.
_MARKS = ("/", "-_", ".()[]{}<>")
_CONTEXT_CHARS, _HASHED_WORDS = 60, 16
_SHORTEST_WORD, _LONGEST_WORD = 3, 10


@dataclass(frozen=True)
class SecretModel:
    """A trained random forest and the dictionary used to compute its features."""

    forest: RandomForestClassificationModel
    dictionary: frozenset[str]


def build_corpus_dictionary(docs: DataFrame, size: int = 20_000) -> frozenset[str]:
    """Return the `size` most frequent short runs of ASCII letters in the corpus, lowercased."""
    if size > MAX_DICTIONARY_WORDS:
        raise ValueError(
            f"The dictionary may have {MAX_DICTIONARY_WORDS} words at most."
        )
    tokens = F.regexp_extract_all(
        whole_text(), F.lit(f"[A-Za-z]{{{_SHORTEST_WORD},}}"), 0
    )
    words_df = docs.select(F.explode(tokens).alias("word")).filter(
        F.length("word") <= _LONGEST_WORD
    )
    counts_df = words_df.groupBy(F.lower("word").alias("word")).count()
    top_words_df = counts_df.orderBy(F.desc("count"), "word").limit(size)
    # Materialize first; a direct collect would send every partition's top words to the driver.
    return frozenset(
        row["word"] for row in materialize(top_words_df.select("word")).collect()
    )


def find_secret_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Return one row per candidate with `identity`, `start`, `end`, `value`, `path` and its context.

    Offsets are in code points. `before` and `after` are limited to the candidate's line.
    """

    @F.arrow_udf(
        "array<struct<start: long, end: long, value: string, before: string, after: string>>"
    )
    def extract_candidates_udf(texts: pa.Array) -> pa.Array:
        fields = [("start", pa.int64()), ("end", pa.int64())]
        fields += [(name, pa.string()) for name in ("value", "before", "after")]
        candidates = [list(_extract_candidates(text.as_py())) for text in texts]
        return pa.array(candidates, pa.list_(pa.struct(fields)))

    source_path = F.lit(None) if path is None else F.col(path)
    candidates = extract_candidates_udf.asNondeterministic()(
        F.make_valid_utf8(whole_text())
    ).alias("found")
    candidates_df = docs.select(
        identity().alias("identity"),
        source_path.cast("string").alias("path"),
        candidates,
    )
    return candidates_df.select("identity", "path", F.inline("found"))


def train_secret_model(
    findings_df: DataFrame,
    dictionary: Iterable[str],
    max_findings: int = 20_000,
    n_trees: int = 40,
    max_depth: int = 8,
    seed: int = 0,
) -> SecretModel:
    """Train the random forest on labelled findings: `value`, `before`, `after`, `path` and `is_secret`.

    Uses at most `max_findings` distinct findings, sampled by hash. Unlabelled findings are skipped, and
    other nulls are treated as empty. With no training data, every candidate is classified as a secret.
    """
    dictionary = frozenset(dictionary)
    if len(dictionary) > MAX_DICTIONARY_WORDS:
        raise ValueError(
            f"The dictionary may have {MAX_DICTIONARY_WORDS} words at most."
        )
    columns = ["value", "before", "after", "path", "is_secret"]
    labelled_df = (
        findings_df.filter(F.col("is_secret").isNotNull()).select(columns).distinct()
    )
    limited_df = labelled_df.orderBy(F.xxhash64(F.lit(seed), *columns), *columns).limit(
        max_findings
    )
    # Materialize the sample, or Spark computes features for all findings before applying the limit.
    sample_df = materialize(limited_df)
    if sample_df.isEmpty():
        placeholder_cols = [
            F.lit(True if name == "is_secret" else "").alias(name) for name in columns
        ]
        sample_df = findings_df.sparkSession.range(1).select(placeholder_cols)
    binary_label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    label = (
        F.col("is_secret").cast("double").alias("label", metadata=binary_label_metadata)
    )
    train_df = materialize(
        sample_df.select(
            _feature_vector(sample_df, dictionary).alias("features"), label
        )
    )
    classifier = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, seed=seed, maxMemoryInMB=32
    )
    # A fitted model references the session in its training summary, and a session with observed
    # metrics cannot be serialized to executors. Saving and reloading the model drops the summary.
    model_path = new_scratch_path(findings_df.sparkSession, "forest")
    classifier.fit(train_df).save(model_path)
    return SecretModel(RandomForestClassificationModel.load(model_path), dictionary)


def classify_candidates(
    candidates_df: DataFrame, model: SecretModel, threshold: float = 0.5
) -> DataFrame:
    """Add the predicted `probability` that each candidate is a secret, and the `is_secret` flag."""
    passthrough_cols = [
        name
        for name in candidates_df.columns
        if name not in ("probability", "is_secret")
    ]
    features_df = candidates_df.select(
        F.struct(*passthrough_cols).alias("row"),
        _feature_vector(candidates_df, model.dictionary).alias("features"),
    )
    probability = vector_to_array("probability")[1].alias("probability")
    scored_df = model.forest.transform(features_df).select("row.*", probability)
    return scored_df.withColumn("is_secret", F.col("probability") >= threshold)


def scan_secrets(
    docs: DataFrame, model: SecretModel, path: str | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `identity`, `start`, `end`, `hint`, `probability` and `is_secret` per candidate.

    `hint` is only the candidate's first two characters, so the report does not leak secrets. `path`
    names the column holding each document's source path. Texts are not truncated, and a null or empty
    text has no candidates. Null paths are treated as empty, and null ids are passed through. Duplicate
    rows each yield their candidates. Other columns are ignored, and empty input returns an empty result.
    """
    classified_df = classify_candidates(
        find_secret_candidates(docs, path), model, threshold
    )
    hint = F.substring("value", 1, 2).alias("hint")
    return classified_df.select(
        "identity.doc_id", "identity", "start", "end", hint, "probability", "is_secret"
    )


def redact_secrets(
    docs: DataFrame, findings_df: DataFrame, mask: str = "<SECRET>"
) -> DataFrame:
    """Replace each secret that `scan_secrets` found in the documents with `mask`."""
    key_col = unique_column_name(docs, "identity")
    spans_col = unique_column_name(docs, "spans")
    secrets_by_doc = findings_df.filter("is_secret").groupBy(
        F.col("identity").alias(key_col)
    )
    secrets_by_doc = secrets_by_doc.agg(
        F.sort_array(F.collect_set(F.struct("start", "end")), asc=False).alias(
            spans_col
        )
    )

    def mask_span(text: Column, span: Column) -> Column:
        return F.overlay(
            text, F.lit(mask), span["start"] + 1, span["end"] - span["start"]
        )

    joined_df = docs.join(secrets_by_doc, identity() == F.col(key_col), "left")
    redacted_text = F.coalesce(F.aggregate(spans_col, F.col("text"), mask_span), "text")
    return joined_df.withColumn("text", redacted_text).drop(key_col, spans_col)


def candidate_features(
    value: str, before: str, after: str, path: str, dictionary: frozenset[str]
) -> list[float]:
    """Compute the feature vector for a candidate."""
    length = max(len(value), 1)
    char_classes = [_character_class(character) for character in value]
    transitions = Counter(pairwise(char_classes))
    value_lower, path = value.lower(), path.lower()
    words_before = _tokenize_lowercase(before)[-3:]
    words_after = _tokenize_lowercase(after)[:2]

    def has_cue(words: list[str], cues: list[str]) -> float:
        return float(any(word.endswith(tuple(cues)) for word in words))

    return [
        math.log(length),
        -sum(n / length * math.log2(n / length) for n in Counter(value).values()),
        sum(character in "0123456789abcdef" for character in value_lower) / length,
        *(char_classes.count(char_class) / length for char_class in range(4)),
        *(transitions[a, b] / length for a in range(4) for b in range(4)),
        sum(n for (a, b), n in transitions.items() if a != b) / length,
        sum(character in "aeiou" for character in value_lower)
        / max(char_classes.count(0) + char_classes.count(1), 1),
        *(sum(map(value.count, punctuation)) / length for punctuation in _MARKS),
        _dictionary_coverage(value_lower, dictionary),
        float(any(cue in value_lower for cue in PLACEHOLDER_CUES)),
        *(float(cue in path) for cue in PATH_CUES),
        float(before.rstrip(" \t\"'").endswith(("=", ":"))),
        float(before.endswith(":") and after.startswith("@")),
        has_cue(words_before[-1:], PASSWORD_CUES),
        *(
            has_cue(words, cues)
            for words in (words_before[-1:], words_before, words_after)
            for cues in (SECRET_CUES, IDENTIFIER_CUES, PLACEHOLDER_CUES)
        ),
        *_hash_word_features(words_before[-1:]),
        *_hash_word_features(_tokenize_lowercase(path)),
    ]


def _extract_candidates(text: str):
    spans = [match.span() for match in re.finditer(_LONG_TOKEN, text)]
    name_offsets: dict[int, int] = {}
    if "=" in text or ":" in text:
        for match in re.finditer(_ASSIGNED, text):
            spans.append(match.span(1))
            name_offsets[match.start(1)] = match.start()
        spans += [match.span(1) for match in re.finditer(_URL_PASSWORD, text)]
    merged_spans: list[list[int]] = []
    for start, end in sorted(spans):
        if merged_spans and start < merged_spans[-1][1]:
            merged_spans[-1][1] = max(merged_spans[-1][1], end)
        else:
            merged_spans.append([start, end])
    for start, end in merged_spans:
        # Extend the context to include the assignment's name, however much padding follows it.
        context_start = min(
            max(start - _CONTEXT_CHARS, 0), name_offsets.get(start, start)
        )
        before = text[context_start:start].rpartition("\n")[2]
        after = text[end : end + _CONTEXT_CHARS].partition("\n")[0]
        yield start, end, text[start:end], before, after


def _feature_vector(rows: DataFrame, dictionary: frozenset[str]) -> Column:
    broadcast_dictionary = rows.sparkSession.sparkContext.broadcast(dictionary)

    @F.arrow_udf("array<double>")
    def compute_features_udf(
        value: pa.Array, before: pa.Array, after: pa.Array, path: pa.Array
    ) -> pa.Array:
        records = zip(*(column.to_pylist() for column in (value, before, after, path)))
        return pa.array(
            [
                candidate_features(*record, broadcast_dictionary.value)
                for record in records
            ],
            pa.list_(pa.float64()),
        )

    return array_to_vector(
        compute_features_udf(*map(whole_text, ("value", "before", "after", "path")))
    )


def _character_class(character: str) -> int:
    """Return 0 for a lowercase letter, 1 for an uppercase letter, 2 for a digit and 3 otherwise."""
    if character.islower():
        return 0
    if character.isupper():
        return 1
    return 2 if character.isdigit() else 3


def _tokenize_lowercase(text: str) -> list[str]:
    return re.findall(r"[a-z]+5?", text.lower())


def _hash_word_features(words: list[str]) -> list[float]:
    buckets = {zlib.crc32(word.encode()) % _HASHED_WORDS for word in words}
    return [float(bucket in buckets) for bucket in range(_HASHED_WORDS)]


def _dictionary_coverage(value: str, dictionary: frozenset[str]) -> float:
    """Return the fraction of characters covered by at least one dictionary word."""
    n_covered = covered_end = 0
    for start in range(len(value)):
        max_end = min(start + _LONGEST_WORD, len(value))
        for end in range(max_end, max(start + _SHORTEST_WORD - 1, covered_end), -1):
            if value[start:end] in dictionary:
                n_covered = n_covered + end - max(start, covered_end)
                covered_end = end
                break
    return n_covered / max(len(value), 1)
