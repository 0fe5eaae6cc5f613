"""Tests that the random forest detects secrets and rejects false positives on unseen data."""

import base64
import hashlib
import math
import random
import string
from itertools import combinations, groupby, product
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Observation
from pyspark.sql import functions as F

from pricecast.llm import secret_scan
from pricecast.llm.secret_scan import (
    SECRET_CUES,
    candidate_features,
    build_corpus_dictionary,
    redact_secrets,
    scan_secrets,
    find_secret_candidates,
    train_secret_model,
)
from tests.llm.corpus import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    documents,
    create_df,
    make_edge_case_texts,
    generate_prose,
    with_conflicting_columns,
)

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


def make_finding(n: int) -> tuple:
    """Return a labelled credential or false positive. All values are synthetic, hashed from ``n``."""
    digest = hashlib.sha256(str(n).encode()).digest()
    token = base64.urlsafe_b64encode(digest).decode()[: 20 + n % 20]
    return (
        (digest.hex()[:40], 'token = "', '"', "app.py", True),
        (digest.hex()[:40], "see commit ", " for more", "app.py", False),
        (token, "password: ", "", "prod.env", True),
        (token, "password: ", "", "tests/fixture.env", False),
        (
            "".join(SYLLABLES[byte % 10] for byte in digest[:9]),
            "the ",
            " of",
            None,
            False,
        ),
    )[n % 5]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [(None, None, None, None, False), ("x", "", "", "", None)]
    rows = [make_finding(n) for n in range(400)] + edge_case_rows
    dictionary = build_corpus_dictionary(
        documents(spark, [(n, generate_prose(n)) for n in range(20)])
    )
    return train_secret_model(
        create_df(spark, FINDINGS_SCHEMA, rows), dictionary, n_trees=15
    )


def plain_candidate_places(text: str) -> set[int]:
    """Return the character offsets covered by long tokens and assigned values, without using regex."""

    def skip_chars(pos: int, chars: str, max_chars: int = len(text)) -> int:
        segment = text[pos : pos + max_chars]
        return pos + len(segment) - len(segment.lstrip(chars))

    identifier_chars = string.ascii_letters + string.digits + "_"
    offsets, last_match_end = set(), 0
    for in_token, run in groupby(
        range(len(text)), lambda i: text[i] in identifier_chars + "+/-"
    ):
        if in_token and len(run := list(run)) >= 16:
            offsets.update(range(run[0], skip_chars(run[-1] + 1, "=", 2)))
    for i, keyword in product(range(len(text)), SECRET_CUES):
        if i >= last_match_end and text.lower().startswith(keyword, i):
            operator_pos = skip_chars(
                skip_chars(
                    skip_chars(i + len(keyword), identifier_chars, 20), "\"'", 1
                ),
                " \t",
            )
            start = skip_chars(skip_chars(operator_pos + 1, " \t"), "\"'", 1)
            end = skip_chars(start, "".join(set(text) - set(" \t\n\"',;")))
            if text[operator_pos : operator_pos + 1] in (":", "=") and end - start >= 6:
                offsets.update(range(start, last_match_end := end))
    return offsets


def test_candidates_match_reference(spark):
    # Synthetic fragments of config keys and values; none are real credentials.
    fragments = [
        *"==::  \t\n\"';😀",
        "Token",
        "pwd",
        "api_key",
        "auth=",
        "aB3+x9/Q",
        "0123456789",
        "§!?",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    actual = [set() for _ in texts]
    for row in find_secret_candidates(
        documents(spark, list(enumerate(texts)))
    ).collect():
        text = texts[row.identity.doc_id]
        offsets = actual[row.identity.doc_id]
        context = row.before + row.value + row.after
        assert text[row.start - len(row.before) : row.end + len(row.after)] == context
        assert "\n" not in context and offsets.isdisjoint(range(row.start, row.end))
        offsets.update(range(row.start, row.end))
    assert (
        actual == list(map(plain_candidate_places, texts))
        and sum(map(bool, actual)) > 200
    )


@given(
    st.text("abAB1-", min_size=1, max_size=30),
    st.frozensets(st.text("ab", min_size=3, max_size=5)),
)
def test_features_match_brute_force_counts(value, dictionary):
    size = len(value)
    char_classes = ("ab", "AB", "1", "-")
    lower = value.lower()
    bigrams = [value[i : i + 2] for i in range(size - 1)]
    transitions = {
        (a, b): sum(x in a and y in b for x, y in bigrams)
        for a in char_classes
        for b in char_classes
    }
    spans = [
        span
        for span in combinations(range(size + 1), 2)
        if lower[slice(*span)] in dictionary
    ]
    expected = [
        math.log(size),
        sum(math.log2(size / value.count(character)) for character in value) / size,
        1 - value.count("-") / size,
        *(sum(map(value.count, char_class)) / size for char_class in char_classes),
        *(count / size for count in transitions.values()),
        (
            len(bigrams)
            - sum(transitions[char_class, char_class] for char_class in char_classes)
        )
        / size,
        lower.count("a") / max(lower.count("a") + lower.count("b"), 1),
        *(0, value.count("-") / size, 0),
        len({i for span in spans for i in range(*span)}) / size,
    ]
    assert candidate_features(value, "", "", "", dictionary)[
        : len(expected)
    ] == pytest.approx(expected)


def test_classifies_held_out_findings(spark, model):
    held_out = {n: make_finding(n) for n in range(1000, 1100)}
    rows = [
        (n, f"é\n{before}{value}{after}\n", path)
        for n, (value, before, after, path, _) in held_out.items()
    ]
    docs = create_df(spark, "doc_id long, text string, file string", rows)
    findings = scan_secrets(docs, model, path="file").collect()
    texts = {n: text for n, text, _ in rows}
    values = {row.doc_id: texts[row.doc_id][row.start : row.end] for row in findings}
    assert values == {n: value for n, (value, *_) in held_out.items()}
    assert sum(row.is_secret == held_out[row.doc_id][4] for row in findings) >= 97


def test_redaction_handles_edge_cases(spark, model):
    first_secret, commit_hash, second_secret = (
        make_finding(n)[0] for n in (2000, 2001, 2005)
    )
    raw_text = f'😀 token = "{first_secret}"\nsee commit {commit_hash} for more\ntoken = "{second_secret}"'
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                (None, raw_text),
                (None, raw_text),
                (1, "a" * 100_000),
                *make_edge_case_texts(),
            ],
        )
    )
    redacted_df = redact_secrets(docs, scan_secrets(docs, model), "***").cache()
    redacted_text = raw_text.replace(first_secret, "***").replace(second_secret, "***")
    expected = [
        redacted_text,
        redacted_text,
        "a" * 100_000,
        *(text for _, text in make_edge_case_texts()),
    ]
    assert sorted((row.text for row in redacted_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
    assert_conflicting_columns_preserved(redacted_df)


def test_finds_passwords_in_padded_assignments_and_urls(spark):
    # All passwords and hosts are synthetic test data.
    cases = {
        'password    = "Tr0ub4dor&3x"': ["Tr0ub4dor&3x"],
        "password\t:\t\tTr0ub4dor&3x": ["Tr0ub4dor&3x"],
        f"password{' ' * 80}=  Tr0ub4dor&3x": ["Tr0ub4dor&3x"],
        "postgres://app:S3cr3t!pw9@db.example.com/x": ["S3cr3t!pw9"],
        "redis://:p@s:s@example.com:6379/a@b ftp://me:a/b@example.com": [
            "p@s:s",
            "a/b",
        ],
        "https://example.com:8080/a@b ssh://git@example.com/x": [],
        "password =\nTr0ub4dor&3x": [],
    }
    rows = (
        find_secret_candidates(documents(spark, list(enumerate(cases))))
        .orderBy("start")
        .collect()
    )
    actual = [
        [row.value for row in rows if row.identity.doc_id == n]
        for n in range(len(cases))
    ]
    assert actual == list(cases.values())
    assert all(
        row.before.startswith("password") for row in rows if row.identity.doc_id < 3
    )


def test_features_are_computed_only_for_sampled_findings(spark):
    findings = create_df(spark, FINDINGS_SCHEMA, [make_finding(n) for n in range(400)])
    call_count = spark.sparkContext.accumulator(0)

    def count_calls(*args) -> list[float]:
        call_count.add(1)
        return [0.0]

    with patch.object(secret_scan, "candidate_features", count_calls):
        train_secret_model(findings, [], max_findings=50, n_trees=1)
    assert call_count.value == 50


def test_empty_tables(spark, model):
    assert scan_secrets(documents(spark, []), model).collect() == []
    untrained_model = train_secret_model(create_df(spark, FINDINGS_SCHEMA, []), [])
    assert (
        scan_secrets(documents(spark, [(1, "a" * 20)]), untrained_model)
        .first()
        .is_secret
    )


def test_scan_works_in_session_with_observed_metrics(spark, model):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    value, before, after, _, _ = make_finding(1000)
    findings = scan_secrets(documents(spark, [(1, before + value + after)]), model)
    assert [(row.doc_id, row.is_secret) for row in findings.collect()] == [(1, True)]
