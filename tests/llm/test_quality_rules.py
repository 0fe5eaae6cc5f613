"""Tests that text statistics are exact and the label model outperforms requiring all rules to pass."""

import itertools
import math
from collections import Counter

import pytest

from pricecast.llm.quality_rules import (
    ABSTAIN,
    BAD,
    GOOD,
    RULES,
    QualityRule,
    drop_low_quality,
    fit_label_model,
    evaluate_quality,
    compute_text_statistics,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    documents,
    sort_rows,
    junk,
    make_edge_case_texts,
    generate_prose,
    with_conflicting_columns,
    split_words,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_mixed_corpus() -> list[tuple]:
    return [(n, junk(n) if n % 5 == 0 else generate_prose(n)) for n in range(100)]


def test_text_statistics_match_reference(spark):
    texts = [
        *make_edge_case_texts(),
        (1, "a b c a b c d"),
        (2, "x\n \nx\n \nx \n<x> #"),
        (3, "a a a a"),
        (4, "a b c"),
        (5, junk(5)),
    ]
    stats_df = compute_text_statistics(
        with_conflicting_columns(documents(spark, texts))
    )
    assert_no_python_udfs(stats_df)
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in texts]
    assert sort_rows(stats_df.select("doc_id", *COUNT_COLUMNS).collect()) == sort_rows(
        expected
    )


def test_rejects_junk_and_keeps_prose_despite_noisy_rule(spark):
    noisy_rule = QualityRule("coin", bad="word_chars % 2 = 0", good="true")
    evaluated_df = evaluate_quality(
        documents(spark, make_mixed_corpus()), rules=[*RULES, noisy_rule]
    )
    assert {row.doc_id for row in evaluated_df.collect() if row.kept} == {
        n for n in range(100) if n % 5
    }


def test_expectation_maximisation_recovers_accuracies():
    accuracies = [0.95, 0.85, 0.75, 0.6]
    pattern_counts = Counter()
    for votes in itertools.product((BAD, ABSTAIN, GOOD), repeat=4):
        for true_label, prior in ((GOOD, 0.7), (BAD, 0.3)):
            likelihoods = [
                0.2 if v == ABSTAIN else 0.8 * (a if v == true_label else 1 - a)
                for v, a in zip(votes, accuracies)
            ]
            pattern_counts[votes] += 1e6 * prior * math.prod(likelihoods)
    model = fit_label_model(pattern_counts, 4)
    assert [model.accuracy(rule) for rule in range(4)] == pytest.approx(
        accuracies, abs=0.01
    )
    assert model.good_share == pytest.approx(0.7, abs=0.01)


def test_keeps_all_documents_in_clean_corpus(spark):
    assert (
        evaluate_quality(documents(spark, [(n, generate_prose(n)) for n in range(40)]))
        .filter("kept")
        .count()
        == 40
    )


def test_filter_handles_edge_cases(spark):
    filtered_df = drop_low_quality(
        with_conflicting_columns(
            documents(spark, make_mixed_corpus() + make_edge_case_texts())
        )
    ).cache()
    edge_case_ids = [
        row.doc_id for row in filtered_df.collect() if row.doc_id not in range(100)
    ]
    assert Counter(edge_case_ids) == {906: 2, 907: 2, None: 1, 910: 1}
    assert_conflicting_columns_preserved(filtered_df)


def test_empty_table(spark):
    assert drop_low_quality(documents(spark, [])).count() == 0
