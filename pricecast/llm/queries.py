"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.llm.decontamination import find_contamination
from pricecast.llm.importance import resample
from pricecast.llm.kd_sharding import shard_documents
from pricecast.llm.license_scan import scan_licenses
from pricecast.llm.line_quality import score_line_quality, train_line_quality
from pricecast.llm.mixing import mix_sources
from pricecast.llm.quality_rules import evaluate_quality
from pricecast.llm.simhash import cluster_near_duplicates
from pricecast.llm.site_style import extract_main_text
from pricecast.llm.substring_dedup import remove_repeated_passages
from pricecast.llm.tables import read_table
from pricecast.llm.url_filter import UrlRule, filter_urls, derive_quality_outcomes
from pricecast.llm.words import normalize_whitespace

N_SHARDS = 16
SHARD_DIMENSIONS = ("lang", "source", "n_chars")

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def cycling_weights(sources: list[str | None]) -> list[int]:
    """Assign the repeating weights 1, 2, 3 to the sources in order."""
    return [1 + index % 3 for index in range(len(sources))]


def line_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a line-level CRF, holding out 20% of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels_df = read_table(spark, data_dir, "labels").filter(
        ~is_held_out & F.col("quality").isNotNull()
    )
    # Sample before the join to bound the broadcast size and avoid shuffling the text.
    sample_df = (
        labels_df.select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "quality")
        .limit(8000)
    )
    model = train_line_quality(
        docs.join(F.broadcast(sample_df), "doc_id"), max_documents=8000
    )
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return score_line_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component (Hamming distance <= 3)."""
    clusters_df = cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), 3, 3
    )
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return clusters_df.select("doc_id", hex_fingerprint, "component_id")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the weighted vote of the rules."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    scored_df = evaluate_quality(read_table(spark, data_dir, "documents"))
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def kd_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of similar byte size, partitioned by language, source and length."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_crc32", F.crc32("text")
    )
    return shard_documents(
        docs.fillna({"text_crc32": 0}), SHARD_DIMENSIONS, N_SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document, with source weights 1, 2, 3 and at most 3 epochs."""
    mix_df = mix_sources(
        read_table(spark, data_dir, "documents"), cycling_weights, n_shards=N_SHARDS
    )
    return mix_df.select("doc_id", "size", "source_size", "target", "taken")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams that occur in an earlier document; return word counts and a hash of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = F.sha2(normalize_whitespace(F.col("kept_text")), 256).alias("kept_sha256")
    return remove_repeated_passages(docs, 13).select(
        "doc_id", "n_words", "n_removed", digest
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document's text."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    main_text_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return main_text_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    docs = read_table(spark, data_dir, "documents")
    contamination_df = find_contamination(
        docs, read_table(spark, data_dir, "benchmark"), 10
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to the quality of its host's pages."""
    pages = read_table(spark, data_dir, "pages")
    verdicts_df = filter_urls(
        pages.select("page_id", "url"), derive_quality_outcomes(pages), URL_RULES
    )
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def importance_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against the benchmark and its rank in a 25% resample."""
    docs, target_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    resampled_df = resample(
        docs, target_df, percent=25, min_words=20, n_buckets=10_000, seed=7
    )
    return resampled_df.select("doc_id", "n_features", "weight", "score", "rank")
