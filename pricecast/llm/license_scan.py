"""Detect licenses by Dice similarity over word bigrams, using only built-in DataFrame functions.

Two bigram sets of sizes a and b can reach a Dice coefficient t only if
t / (2 - t) <= a / b <= (2 - t) / t. Each template is therefore indexed by the sizes it could match,
and passages are joined to that index on size. A passage must also share at least t / (2 - t) of its
bigrams with a template, so ordinary prose is filtered out with a single check against a lookup
table of all template bigrams. Its processing cost does not grow with the number of templates.

License text embedded in a longer line or paragraph is found with a sliding window of each
template's length. Any match contains at least t / (2 - t) of its template's bigrams, which allows
prefix filtering: a document with none of the templates' rarest bigrams is scanned only once.
"""

import math
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricecast.llm.license_templates import PROPRIETARY_LICENSE, TEMPLATES
from pricecast.llm.rows import identity
from pricecast.llm.words import whole_text
from pricecast.sources.scratch import materialize

# Templates are broadcast, so cap their total length.
MAX_TEMPLATE_CHARS = 4_000_000

_SLOTS_PER_BIGRAM = 8

# Bucket width, in words, for the range join that finds overlapping windows.
_CELL_WORDS = 64

# A line that is blank or contains only comment markers.
_PARAGRAPH_BREAK = r"\n[ \t\r*#/;%!<>-]*\n"

# The copyright notice (year and holder) that precedes the actual license text.
_COPYRIGHT = r"(?:copyright|©)[ (c)©]*\d{4}[^.\n]{0,120}+"


def license_matches(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return one row per matching passage: `identity`, `unit`, `number`, `license`, `dice`.

    A passage is a line, a multi-line paragraph, or a whole multi-paragraph document; `number` is
    the zero-based line or paragraph index. Passages are lowercased, stripped of punctuation, and
    compared both with and without copyright notices. The highest-scoring template is selected,
    with ties broken by license name. Matches from duplicate input rows are deduplicated.
    """
    min_overlap = _min_overlap_ratio(templates, threshold)
    templates_df = _build_template_table(docs.sparkSession, templates)
    templates_df = templates_df.select(
        "template", "license", F.col("bigrams").alias("expected"), "size"
    )
    min_size = F.ceil(F.col("size") * min_overlap - 1e-9)
    max_size = F.floor(F.col("size") / min_overlap + 1e-9)
    size_index = templates_df.filter(F.col("size") > 0).select(
        "template", F.explode(F.sequence(min_size, max_size)).alias("size")
    )

    passages = _with_bigrams(
        _split_passages(docs).withColumn("text", F.explode(_text_variants()))
    )
    candidates = _filter_candidate_passages(passages, templates_df, min_overlap).join(
        F.broadcast(size_index), "size"
    )
    pairs = candidates.join(F.broadcast(templates_df.drop("size")), "template")
    intersection_size = F.size(F.array_intersect("bigrams", "expected"))
    scored = pairs.withColumn(
        "dice", 2 * intersection_size / (F.col("size") + F.size("expected"))
    )
    best_match = F.min(F.struct(-F.col("dice"), "license", "dice")).alias("best")
    matching_pairs = scored.filter(F.col("dice") >= threshold)
    matches = matching_pairs.groupBy("identity", "unit", "number").agg(best_match)
    return matches.select("identity", "unit", "number", "best.license", "best.dice")


def license_windows(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return one row per matching sliding window: `identity`, `start`, `license`, `dice`.

    Each window has its template's length and may begin at any word; `start` is the zero-based word
    offset. Every occurrence of a bigram missing from the template lowers the score, as does every
    position past the end of the text. A window is dropped if a better one covers most of it, so
    each occurrence of license text yields one license. Matches from duplicate input rows are
    deduplicated.
    """
    min_overlap = _min_overlap_ratio(templates, threshold)
    templates_df = _build_template_table(docs.sparkSession, templates)
    template_sizes = templates_df.select("template", "license", "span", "size")
    bigram_index = F.broadcast(
        templates_df.select("template", F.explode("bigrams").alias("bigram"))
    )
    texts = docs.select(identity().alias("identity"), whole_text().alias("text"))

    def explode_bigrams(df: DataFrame) -> DataFrame:
        positioned_bigrams = F.posexplode("sequence").alias("start", "bigram")
        return (
            _with_bigram_sequence(df).select("*", positioned_bigrams).drop("sequence")
        )

    hit_counts = (
        explode_bigrams(texts)
        .join(bigram_index, "bigram")
        .groupBy("identity", "template")
        .count()
    )
    candidates = hit_counts.join(F.broadcast(template_sizes), "template")
    candidates = candidates.filter(F.col("count") >= F.col("size") * min_overlap - 1e-9)
    candidates_by_doc = candidates.groupBy("identity").agg(
        F.collect_list("template").alias("possible")
    )
    hits = explode_bigrams(
        texts.join(candidates_by_doc, "identity").dropDuplicates(["identity"])
    )
    hits = hits.join(bigram_index, "bigram").filter(
        F.array_contains("possible", F.col("template"))
    )
    scored = _score_windows(
        hits.drop("possible").join(F.broadcast(template_sizes), "template")
    )
    return _drop_overlapping_windows(scored.filter(F.col("dice") >= threshold))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return each row's `doc_id`, best `license` and `dice`, all `licenses`, and `n_matches`.

    Combines `license_matches` and `license_windows`. Most matches are found by both, so `n_matches`
    uses the larger of the two counts for each license. "All rights reserved" is reported as the
    best `license` only when no other license matches.

    Texts are scanned in full. Null, empty or unmatched texts get a null license and empty lists.
    Duplicate rows and null ids are preserved. Other columns are ignored, and empty input produces
    an empty result.
    """
    candidate_docs = materialize(_find_candidate_documents(docs, templates, threshold))
    passage_stats, window_stats = (
        matcher(candidate_docs, templates, threshold)
        .groupBy("identity", "license")
        .agg(F.max("dice").alias("dice"), F.count("*").alias("count"))
        for matcher in (license_matches, license_windows)
    )
    matches = passage_stats.unionByName(window_stats).groupBy("identity", "license")
    matches = matches.agg(F.max("dice").alias("dice"), F.max("count").alias("count"))
    sort_key = F.struct(
        F.col("license") == PROPRIETARY_LICENSE, -F.col("dice"), "license", "dice"
    )
    matches = matches.groupBy("identity").agg(
        F.min(sort_key).alias("best"),
        F.array_sort(F.collect_set("license")).alias("licenses"),
        F.sum("count").alias("n_matches"),
    )
    doc_keys = docs.select(identity().alias("identity"))
    return doc_keys.join(materialize(matches), "identity", "left").select(
        "identity.doc_id",
        "best.license",
        "best.dice",
        F.coalesce("licenses", F.array()).alias("licenses"),
        F.coalesce("n_matches", F.lit(0)).alias("n_matches"),
    )


def _min_overlap_ratio(templates: Sequence[tuple[str, str]], threshold: float) -> float:
    """Validate the inputs and return the minimum fraction of bigrams each side must share."""
    if (
        not 0 < threshold <= 1
        or sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS
    ):
        raise ValueError(
            f"Needs 0 < threshold <= 1 and at most {MAX_TEMPLATE_CHARS} characters."
        )
    return threshold / (2 - threshold)


def _find_candidate_documents(
    docs: DataFrame, templates: Sequence[tuple[str, str]], threshold: float
) -> DataFrame:
    """Return `doc_id` and `text` for documents that pass the rare-bigram prefix filter."""
    min_overlap = _min_overlap_ratio(templates, threshold)
    bigram_sets = [
        row["bigrams"]
        for row in _build_template_table(docs.sparkSession, templates).collect()
    ]
    word_counts = Counter(
        word for bigrams in bigram_sets for bigram in bigrams for word in bigram.split()
    )
    rare_bigrams = {""}
    for bigrams in bigram_sets:
        ranked = sorted(
            bigrams,
            key=lambda bigram: math.prod(word_counts[word] for word in bigram.split()),
        )
        rare_bigrams.update(
            ranked[: len(ranked) - math.ceil(len(ranked) * min_overlap - 1e-9) + 1]
        )
    # Bigrams contain only letters, digits and a space, so they need no SQL escaping.
    sql_literals = ", ".join(f"'{bigram}'" for bigram in sorted(rare_bigrams))
    has_rare_bigram = F.expr(f"exists(sequence, bigram -> bigram IN ({sql_literals}))")
    # Check both variants: removing a copyright notice forms a new bigram from the adjacent words.
    combined_text = F.array_join(_text_variants(), " ").alias("text")
    bigrams_df = _with_bigram_sequence(
        docs.select("doc_id", F.col("text").alias("original"), combined_text)
    )
    return bigrams_df.filter(has_rare_bigram).select(
        "doc_id", F.col("original").alias("text")
    )


def _score_windows(hits: DataFrame) -> DataFrame:
    """Compute `dice` for the window starting at each hit (an occurrence of a template bigram).

    Other offsets can be skipped because advancing a window to the next hit never lowers its score.
    A sweep line keeps running totals as hits enter and exit the window, so the cost per word is
    independent of template length.
    """
    start = F.col("start")
    partition_keys = ["identity", "template"]
    prev_start = F.lag("start").over(
        Window.partitionBy(*partition_keys, "bigram").orderBy("start")
    )
    hits = hits.repartition(*partition_keys).withColumn("earlier", prev_start)
    entry_offset = start - F.col("span") + 1

    def make_event(offset: Column, hit_delta: int, overlap_delta: int) -> Column:
        return F.struct(
            offset.alias("at"),
            F.lit(hit_delta).alias("held"),
            F.lit(overlap_delta).alias("common"),
        )

    # A repeated bigram counts toward the overlap only after its previous occurrence exits the window.
    distinct_offset = F.greatest(entry_offset, F.col("earlier") + 1)
    hit_events = F.array(
        make_event(entry_offset, 1, 0),
        make_event(distinct_offset, 0, 1),
        make_event(start, -1, -1),
    )
    events = hits.select(
        *partition_keys, "license", "span", "size", F.inline(hit_events)
    )
    window_spec = Window.partitionBy(*partition_keys).orderBy("at", F.desc("held"))
    preceding_frame = window_spec.rowsBetween(Window.unboundedPreceding, -1)
    hit_count = F.sum("held").over(preceding_frame)
    overlap_count = F.sum("common").over(preceding_frame)
    running_totals = events.select(
        "*", hit_count.alias("n_held"), overlap_count.alias("n_common")
    )
    window_size = F.col("n_common") + F.col("span") - F.col("n_held")
    dice = 2 * F.col("n_common") / (window_size + F.col("size"))
    return running_totals.filter(F.col("held") < 0).select(
        *partition_keys,
        "license",
        "span",
        F.col("at").alias("start"),
        dice.alias("dice"),
    )


def _drop_overlapping_windows(windows: DataFrame) -> DataFrame:
    """Drop windows more than half covered by a better match. Score ties favor the longer window."""
    start, span = F.col("start"), F.col("span")
    sort_key = F.struct(
        (-F.col("dice")).alias("miss"),
        (-span).alias("brevity"),
        "license",
        "start",
        "template",
    )
    # Separate occurrences of a template start at least one template length apart.
    grouped = windows.groupBy("identity", "template", "span", F.floor(start / span))
    best_windows = grouped.agg(F.min(sort_key).alias("rank")).select(
        "identity", "span", "rank", "rank.start"
    )
    # Materialize to avoid recomputing the upstream plan on both sides of the self-join below.
    best_windows = materialize(best_windows)
    buckets = F.sequence(
        F.floor(start / _CELL_WORDS), F.floor((start + span) / _CELL_WORDS)
    )
    neighbors = best_windows.select(
        "identity",
        F.explode(buckets).alias("cell"),
        F.struct("rank", "start", "span").alias("rival"),
    )
    candidates = best_windows.withColumn(
        "cell", F.floor((start + span / 2) / _CELL_WORDS)
    )
    neighbor = F.col("rival")
    overlap_end = F.least(start + span, neighbor["start"] + neighbor["span"])
    is_covered = (neighbor["rank"] < F.col("rank")) & (
        2 * (overlap_end - F.greatest(start, neighbor["start"])) > span
    )
    # Every window joins to itself, so the inner join drops none of them.
    pairs_by_window = candidates.join(neighbors, ["identity", "cell"]).groupBy(
        "identity", "rank"
    )
    deduplicated = pairs_by_window.agg(F.bool_or(is_covered).alias("covered")).filter(
        ~F.col("covered")
    )
    return deduplicated.select(
        "identity", "rank.start", "rank.license", (-F.col("rank.miss")).alias("dice")
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build one row per `template` with its `license`, distinct `bigrams`, `size` and `span`.

    `size` is the distinct bigram count and `span` is the total bigram count.

    Template texts are loaded as rows because literals would be inlined at every reference in the
    query plan, whose description the driver rebuilds after each stage and keeps in memory.
    """
    columns = {
        "template": pa.array(range(len(templates)), pa.int32()),
        "license": pa.array([name for name, _ in templates], pa.string()),
        "text": pa.array([text for _, text in templates], pa.string()),
    }
    templates_df = _with_bigram_sequence(
        spark.createDataFrame(pa.table(columns)).coalesce(1)
    )
    templates_df = templates_df.withColumns(
        {"bigrams": F.array_distinct("sequence"), "span": F.size("sequence")}
    )
    return materialize(
        templates_df.drop("sequence").withColumn("size", F.size("bigrams").cast("long"))
    )


def _filter_candidate_passages(
    passages: DataFrame, templates_df: DataFrame, min_overlap: float
) -> DataFrame:
    """Keep passages that may share at least `min_overlap` of their `bigrams` with the templates.

    Uses a single-hash Bloom filter, so false positives are possible.
    """
    hashes_df = templates_df.select(F.explode("expected").alias("bigram")).select(
        F.hash("bigram")
    )
    hashes = np.array(list({value for (value,) in hashes_df.collect()}), np.int64)
    bloom_filter = np.zeros(_SLOTS_PER_BIGRAM * len(hashes) + 1, bool)
    bloom_filter[hashes % len(bloom_filter)] = True
    # A single-row DataFrame keeps the filter out of the plan, and a semi join reads it without copying.
    bloom_df = templates_df.sparkSession.createDataFrame(
        pa.table({"taken": [bloom_filter]})
    )

    def might_contain(bigram: Column) -> Column:
        return F.get("taken", F.pmod(F.hash(bigram), F.lit(len(bloom_filter))))

    has_min_overlap = (
        F.size(F.filter("bigrams", might_contain)) >= F.col("size") * min_overlap - 1e-9
    )
    return passages.join(F.broadcast(bloom_df), has_min_overlap, "semi")


def _split_passages(docs: DataFrame) -> DataFrame:
    text = F.col("text")
    texts = docs.select(identity().alias("identity"), whole_text().alias("text"))
    texts = texts.withColumn("paragraphs", F.split(text, _PARAGRAPH_BREAK))
    passages_by_unit = F.create_map(
        F.lit("line"),
        F.split(text, "\n"),
        F.lit("paragraph"),
        F.col("paragraphs"),
        F.lit("text"),
        F.when(F.size("paragraphs") > 1, F.array(text)),
    )
    units_df = texts.select(
        "identity", F.explode(passages_by_unit).alias("unit", "texts")
    )
    passages = units_df.select(
        "identity", "unit", F.posexplode("texts").alias("number", "text")
    )
    return passages.filter((F.col("unit") == "line") | text.contains("\n"))


def _text_variants() -> Column:
    """Return lowercased text with and without copyright notices, which may run into license text."""
    lowercased = F.lower("text")
    return F.array_distinct(
        F.array(lowercased, F.regexp_replace(lowercased, _COPYRIGHT, " "))
    )


def _with_bigrams(passages: DataFrame) -> DataFrame:
    """Replace `text` with its distinct `bigrams` and their count, `size`."""
    bigrams_df = _with_bigram_sequence(passages).withColumn(
        "bigrams", _evaluate_once(F.array_distinct("sequence"))
    )
    return bigrams_df.drop("sequence").withColumn(
        "size", F.size("bigrams").cast("long")
    )


def _with_bigram_sequence(passages: DataFrame) -> DataFrame:
    """Replace `text` with `sequence`, an ordered array of all its bigrams."""
    normalized = F.replace(F.lower("text"), F.lit("licence"), F.lit("license"))
    tokens = F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)
    # The optimizer does not inline expressions across a generator, so each is evaluated only once.
    tokenized = passages.withColumn("words", _evaluate_once(tokens)).drop("text")
    bigram_count = F.greatest(F.size("words") - 1, F.lit(0))
    left_words = F.slice("words", 1, bigram_count)
    right_words = F.slice("words", 2, bigram_count)
    bigrams = F.zip_with(
        left_words, right_words, lambda a, b: F.concat(a, F.lit(" "), b)
    )
    return tokenized.withColumn("sequence", _evaluate_once(bigrams)).drop("words")


def _evaluate_once(value: Column) -> Column:
    return F.explode(F.array(value))
