"""Tests for the corpus queries against the provided datasets."""

import html
import re
import shutil
import zlib

import duckdb
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from pricecast.llm import queries, queries_sql
from pricecast.llm.site_style import extract_main_text
from pricecast.llm.tables import read_table
from pricecast.sources.datasets import table_path
from tests.support import assert_tables_equal, data_dir, read_input_rows


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.repeated_passage_removal, queries_sql.REPEATED_PASSAGE_REMOVAL),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.importance_ranks, queries_sql.IMPORTANCE_RANKS),
    ],
    ids=["passages", "benchmark", "importance"],
)
def test_matches_sql(spark, query, sql):
    input_dir = data_dir("sf0.01")
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{table_path(input_dir, name)}')"
            )
        assert_tables_equal(query(spark, input_dir), pa.table(connection.sql(sql)))


def test_quality_scores_and_rules_match_labels(spark):
    input_dir = data_dir("sf0.01")
    labels = {
        row["doc_id"]: row["quality"] for row in read_input_rows(input_dir, "labels")
    }
    predictions = [
        r
        for r in queries.line_quality_scores(spark, input_dir).collect()
        if r.held_out and r.doc_id in labels
    ]
    assert (
        sum(row.predicted == labels[row.doc_id] for row in predictions)
        >= 0.97 * len(predictions)
        > 0
    )
    rule_results = [
        r
        for r in queries.rule_verdicts(spark, input_dir).collect()
        if not r.base_failed and r.doc_id in labels
    ]
    assert (
        sum(row.kept == labels[row.doc_id] for row in rule_results)
        >= 0.97 * len(rule_results)
        > 0
    )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    input_dir = data_dir("sf0.001")
    shutil.copy(table_path(input_dir, "documents"), tmp_path)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    flipped = F.when(held_out, 1 - F.col("quality")).otherwise(F.col("quality"))
    labels = read_table(spark, input_dir, "labels").withColumn("quality", flipped)
    labels.write.parquet(table_path(str(tmp_path), "labels"))
    assert_tables_equal(
        *(
            queries.line_quality_scores(spark, path)
            for path in (input_dir, str(tmp_path))
        )
    )


def test_fingerprints_sizes_and_checksums_match_reference(spark):
    def compute_fingerprint(text: str | None) -> str:
        words = (text or "").encode().lower().split()
        shingles = [
            b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
        ]
        bits = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
        majority = "".join(
            str(int(2 * column.count("1") > len(bits))) for column in zip(*bits)
        )
        return f"{int(majority or '0', 2):016x}"

    input_dir = data_dir("sf0.001")
    texts = {
        row["doc_id"]: row["text"] for row in read_input_rows(input_dir, "documents")
    }
    actual = queries.simhash_components(spark, input_dir).select(
        "doc_id", "fingerprint"
    )
    assert dict(actual.collect()) == {
        doc_id: compute_fingerprint(text) for doc_id, text in texts.items()
    }
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    actual = {
        row.doc_id: row[1:3]
        for row in queries.kd_tree_shards(spark, input_dir).collect()
    }
    assert actual == {
        doc_id: (len(raw) + 1, zlib.crc32(raw)) for doc_id, raw in encoded.items()
    }
    actual = queries.source_mix(spark, input_dir).select("doc_id", "size")
    assert dict(actual.collect()) == {
        doc_id: len(raw.split()) for doc_id, raw in encoded.items()
    }


def load_articles(input_dir: str) -> dict[int, str]:
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, blocks))

    return {
        row["page_id"]: extract_article(row["html"])
        for row in read_input_rows(input_dir, "pages")
    }


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_main_text_matches_article_for_each_page(spark, scale):
    texts = queries.page_main_text(spark, data_dir(scale)).select("page_id", "text")
    assert dict(texts.collect()) == load_articles(data_dir(scale))


def test_style_tree_extracts_most_articles_without_markup_hints(spark):
    input_dir = data_dir("sf0.1")
    texts = extract_main_text(read_table(spark, input_dir, "pages"), use_markup=False)
    expected = load_articles(input_dir)
    n_correct = sum(
        text == expected[page_id]
        for page_id, text in texts.select("page_id", "text").collect()
    )
    print(f"The tree alone gets {n_correct} of {len(expected)} pages right.")
    assert n_correct > 0.9 * len(expected)
