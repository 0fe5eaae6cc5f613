"""Tests for the corpus pipeline's stages, run individually and in sequence."""

import re
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from pricecast.llm.tables import SCHEMAS
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    create_df,
    sort_rows,
    junk,
    make_edge_case_texts,
    generate_prose,
    with_conflicting_columns,
)


def write_data_folder(spark, folder, docs) -> str:
    docs.write.parquet(str(folder / "documents.parquet"))
    create_df(
        spark, SCHEMAS["benchmark"], [(1, generate_prose(5000, 20))]
    ).write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def test_each_stage_produces_expected_documents(spark, tmp_path):
    clean_texts = [(n, generate_prose(n)) for n in range(60)]
    bad_texts = [(100 + n, junk(n)) for n in range(9)] + [
        (200, generate_prose(3)),
        (201, f"{generate_prose(70)} {generate_prose(5000, 20)}"),
    ]
    docs = with_conflicting_columns(
        documents(spark, clean_texts + bad_texts + make_edge_case_texts())
    )
    docs = docs.withColumns(
        dict.fromkeys(("size", "shard", "slot"), F.lit("replaced at last"))
    )
    folder = write_data_folder(spark, tmp_path, docs)
    columns = docs.columns
    stage_ids = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        stage_ids.append(Counter(row.doc_id for row in docs.select("doc_id").collect()))
    retained_ids = Counter([*range(60), 906, 907, 907, None, 910])
    assert stage_ids[:3] == [
        retained_ids + Counter([200, 201, 906]),
        retained_ids + Counter([201]),
        retained_ids,
    ]
    assert (
        set(stage_ids[3]) <= set(retained_ids)
        and max(stage_ids[3].values()) > 2
        and stage_ids[4] == stage_ids[3]
    )
    assert docs.select("shard", "slot").distinct().count() == stage_ids[4].total()
    assert_conflicting_columns_preserved(docs)


def test_each_shard_meets_source_quotas_without_duplicates(spark):
    docs = documents(
        spark, [(n, f"{n:04} " * 20) for n in range(960)], ("a", "b", None)
    )
    mixed = corpus_pipeline.mix(spark, docs, "").cache()
    rows = corpus_pipeline.shard(spark, mixed, "").collect()
    counts = Counter((row.shard, row.source) for row in rows)
    quotas = {"a": 10, "b": 20, None: 30}
    assert all(
        abs(counts[shard, s] - quotas[s]) <= 1 for shard in range(16) for s in quotas
    )
    assert (
        len({(row.shard, row.doc_id) for row in rows})
        == mixed.count()
        > len({r.doc_id for r in rows})
    )


def test_sharding_balances_duplicate_rows_and_shuffles_text_once(spark, tmp_path):
    texts = [(1, "the same row")] * 640 + [(None, None), (None, None), (2, "")]
    docs = spark.read.parquet(
        f"{write_data_folder(spark, tmp_path, documents(spark, texts))}/documents.parquet"
    )
    sharded = corpus_pipeline.shard(spark, docs, "")
    plan = spark._jvm.PythonSQLUtils.explainString(
        sharded._jdf.queryExecution(), "formatted"
    )
    # Text is shuffled once, as partial aggregates. No other operator shuffles or materializes it.
    assert plan.count("partial_first(text#") == 1
    assert not re.search(r"\) (Exchange|Scan ExistingRDD)\n.*\btext#", plan)
    rows = sharded.collect()
    assert sort_rows((row.doc_id, row.text) for row in rows) == sort_rows(texts)
    for shard in range(16):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots))) and 39 <= len(slots) <= 44


def test_empty_table(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_data_folder(spark, tmp_path, documents(spark, []))
        ).count()
        == 0
    )
