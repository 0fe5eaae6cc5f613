"""Tests that license matching agrees with a brute-force comparison of every passage and template."""

import random
import re
from importlib.resources import files

import pytest

from pricecast.llm import license_scan
from pricecast.llm.license_scan import license_matches, license_windows, scan_licenses
from pricecast.llm.license_templates import PROPRIETARY_LICENSE, TEMPLATES
from pricecast.sources.scratch import materialize
from tests.llm.corpus import (
    assert_no_python_udfs,
    documents,
    sort_rows,
    make_edge_case_texts,
    generate_prose,
    with_conflicting_columns,
)


def bigrams(text: str) -> set:
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


def whole(name: str) -> str:
    return (files("pricecast.llm") / "license_texts" / f"{name}.txt").read_text(
        encoding="utf-8"
    )


def run_license_scan(spark, texts: list[str]) -> list:
    return sorted(scan_licenses(documents(spark, list(enumerate(texts)))).collect())


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_size_filter_has_no_false_negatives(spark, threshold):
    rng, texts, expected = random.Random(0), [], []
    for doc_id in range(300):
        words = rng.choice(TEMPLATES)[1].split()
        line = " ".join(
            words[rng.randint(0, len(words) // 2) :]
            + generate_prose(doc_id, rng.randint(0, 6)).split()
        )
        texts.append((doc_id, line))
        line_bigrams = bigrams(line)
        neg_dice, name = min(
            (
                -2
                * len(line_bigrams & bigrams(t))
                / (len(line_bigrams) + len(bigrams(t))),
                n,
            )
            for n, t in TEMPLATES
        )
        expected += [(doc_id, name, -neg_dice)] if -neg_dice >= threshold else []
    matches = license_matches(documents(spark, texts), threshold=threshold)
    assert_no_python_udfs(matches)
    assert sort_rows(
        matches.select("identity.doc_id", "license", "dice").collect()
    ) == sort_rows(expected)


def test_detects_notices_in_lines_and_wrapped_paragraphs(spark):
    wrapped = "# " + TEMPLATES[4][1].replace(", ", ",\n# ")
    texts = [
        (1, f"{generate_prose(1)}\n\n{wrapped}\n\n{generate_prose(2)}"),
        (
            2,
            f"{generate_prose(1)}\nCopyright (c) 2021 Nobody Inc. ALL RIGHTS RESERVED\nlicensed under CC BY-NC 4.0",
        ),
        (None, "Released under the MIT licence"),
        (None, "Released under the MIT licence"),
    ]
    rows = scan_licenses(
        with_conflicting_columns(documents(spark, texts + make_edge_case_texts()))
    ).collect()
    actual = [(row.doc_id, row.licenses) for row in rows if row.license]
    assert sort_rows(actual) == sort_rows(
        [
            (1, ["MIT"]),
            (2, ["CC-BY-NC-4.0", "LicenseRef-Proprietary"]),
            *[(None, ["MIT"])] * 2,
        ]
    )
    assert [(r.dice, r.licenses, r.n_matches) for r in rows if not r.license] == [
        (None, [], 0)
    ] * len(make_edge_case_texts())


def test_distinguishes_related_licenses(spark):
    gnu_notice = (
        "This work is licensed under the GNU {}General Public License, version 3."
    )
    cc_notice = "This work is licensed under a Creative Commons Attribution-{} 4.0 International License"
    notices = {
        "GPL-3.0": gnu_notice.format(""),
        "LGPL-3.0": gnu_notice.format("Lesser "),
        "AGPL-3.0": gnu_notice.format("Affero "),
        "CC-BY-SA-4.0": cc_notice.format("ShareAlike"),
        "CC-BY-NC-SA-4.0": cc_notice.format("NonCommercial-ShareAlike"),
        "CC-BY-ND-4.0": cc_notice.format("NoDerivatives"),
    }
    rows = scan_licenses(documents(spark, list(enumerate(notices.values())))).collect()
    assert {row.doc_id: row.license for row in rows} == dict(enumerate(notices))


def test_detects_full_license_texts_with_and_without_line_breaks(spark):
    names = (
        "MIT BSD-2-Clause BSD-3-Clause ISC Unlicense CC0-1.0 Apache-2.0 MPL-2.0".split()
    )
    names += "GPL-2.0 GPL-3.0 LGPL-2.1 LGPL-3.0".split()
    texts = [whole(name) for name in names]
    texts += [" ".join(text.split()) for text in texts]
    rows = run_license_scan(spark, texts)
    assert [(row.license, row.licenses) for row in rows] == [
        (name, [name]) for name in names * 2
    ]


def test_license_text_takes_precedence_over_all_rights_reserved(spark):
    # The copyright holder is fictitious.
    body = re.sub(
        r"(?i)copyright\s+holders?", "Nobody Institute", whole("BSD-3-Clause")
    )
    (row,) = run_license_scan(
        spark, [f"Copyright (c) Nobody Institute.\nAll rights reserved.\n\n{body}"]
    )
    assert (row.license, row.licenses) == (
        "BSD-3-Clause",
        ["BSD-3-Clause", "LicenseRef-Proprietary"],
    )


def test_detects_licenses_embedded_in_other_text(spark):
    header = re.search(
        r"(?s)This program is free software: .*?licenses/>\.", whole("GPL-3.0")
    )[0]

    def wrap_in_block_comment(text: str) -> str:
        return (
            "/*\n"
            + "".join(f" * {line}\n" for line in text.splitlines())
            + f" */\n{generate_prose(1)}"
        )

    gnu_notice = "This work is licensed under the GNU General Public License, version"
    cases = {
        "Thanks for reading this post. Released under the MIT License.": ["MIT"],
        f"{generate_prose(2, 9)} released under the MIT license {generate_prose(3, 9)}": [
            "MIT"
        ],
        wrap_in_block_comment(header): ["GPL-3.0"],
        wrap_in_block_comment(header.replace("version 3", "version 2")): ["GPL-2.0"],
        wrap_in_block_comment(whole("MIT")): ["MIT"],
        " ".join(
            f"{generate_prose(4, 3000)} {whole('LGPL-3.0')} {generate_prose(5)}".split()
        ): ["LGPL-3.0"],
        f"{generate_prose(6, 20)} {gnu_notice} 2. {gnu_notice} 3. {generate_prose(7, 20)}": [
            "GPL-2.0",
            "GPL-3.0",
        ],
        "She was released under the terms of a deal, and the MIT license office agreed.": [],
    }
    assert [row.licenses for row in run_license_scan(spark, list(cases))] == list(
        cases.values()
    )


def test_blank_comment_line_ends_paragraph(spark):
    text = f" * {generate_prose(1)}\n *\n * Released under\n * the MIT License.\n *\n * {generate_prose(2)}"
    matches = license_matches(documents(spark, [(1, text)]))
    assert [tuple(row)[1:] for row in matches.collect()] == [
        ("paragraph", 1, "MIT", 1.0)
    ]


def test_best_window_matches_brute_force_search(spark):
    rng = random.Random(0)
    template = "a b c a b d e a b c f".split()
    template_bigrams = set(zip(template, template[1:]))
    window_size = len(template) - 1
    texts, expected = [], {}
    for doc_id in range(100):
        words = [
            rng.choice("abcx") if rng.random() < 0.2 else word for word in template * 2
        ]
        words = (
            rng.choices("abcdefx", k=5) + words[rng.randint(0, 9) : rng.randint(10, 22)]
        )
        padded_bigrams = [*zip(words, words[1:]), *[None] * window_size]
        windows = [
            padded_bigrams[start : start + window_size] for start in range(len(words))
        ]
        counts = [
            (len(template_bigrams & set(w)), sum(b not in template_bigrams for b in w))
            for w in windows
        ]
        dice = max(
            2 * overlap / (overlap + unmatched + len(template_bigrams))
            for overlap, unmatched in counts
        )
        texts.append((doc_id, " ".join(words)))
        expected |= {doc_id: dice} if dice >= 0.6 else {}
    matches = license_windows(
        documents(spark, texts * 2), [("X", " ".join(template))], 0.6
    )
    assert_no_python_udfs(matches)
    assert dict(matches.groupBy("identity.doc_id").max("dice").collect()) == expected


def test_detects_notice_within_copyright_statement(spark):
    # The copyright holders are fictitious.
    cases = {
        "Copyright 2021 Acme, released under the MIT License.": "MIT",
        "© 2021 Acme Corp - All rights reserved.": "LicenseRef-Proprietary",
        "Copyright (c) 2021 Acme and Sons licensed under CC BY-SA 4.0": "CC-BY-SA-4.0",
    }
    rows = run_license_scan(spark, list(cases))
    assert [(row.licenses, row.dice) for row in rows] == [
        ([name], 1.0) for name in cases.values()
    ]


def test_detects_spdx_tags_and_older_license_versions(spark):
    tags = {name: name for name, _ in TEMPLATES if name != PROPRIETARY_LICENSE}
    tags |= {
        "GPL-3.0-or-later": "GPL-3.0",
        "LGPL-2.1-only": "LGPL-2.1",
        "GPL-2.0+": "GPL-2.0",
    }
    cases = {
        f"// SPDX-License-Identifier: {tag}\nint x;": [name]
        for tag, name in tags.items()
    }
    cases["SPDX-License-Identifier: Zlib"] = []
    notice = "This work is licensed under a Creative Commons Attribution-NonCommercial 3.0 {} License."
    cases |= {
        notice.format(jurisdiction): ["CC-BY-NC-3.0"]
        for jurisdiction in ("Unported", "United States")
    }
    assert {"MIT-0", "BSD-3-Clause", "MPL-2.0"} < set(tags)
    assert [row.licenses for row in run_license_scan(spark, list(cases))] == list(
        cases.values()
    )


def test_prefilter_excludes_standalone_copyright_line(spark):
    # The copyright holder is fictitious.
    texts = [
        (1, f"Copyright 2021 Acme.\n{generate_prose(1, 5)}"),
        (2, "All © 2021 Acme. rights reserved"),
    ]
    candidates = license_scan._find_candidate_documents(
        documents(spark, texts), TEMPLATES, 0.8
    )
    assert [row.doc_id for row in candidates.collect()] == [2]


def test_query_plans_do_not_inline_templates(spark, monkeypatch, capsys):
    def explain_and_materialize(df):
        df.explain("formatted")
        return materialize(df)

    monkeypatch.setattr(license_scan, "materialize", explain_and_materialize)
    (row,) = run_license_scan(spark, [whole("MIT")])
    plans = capsys.readouterr().out
    n_chars = len(plans)
    n_inlined = plans.count("Permission is hereby granted")
    assert row.licenses == ["MIT"]
    assert n_inlined == 0
    assert 0 < n_chars < sum(len(text) for _, text in TEMPLATES)


def test_empty_table(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
