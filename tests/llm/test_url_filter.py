"""Tests for URL filtering: a matching rule takes precedence, otherwise the host's posterior is used."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricecast.llm import host_reputation as reputation
from pricecast.llm import queries
from pricecast.llm.beta import beta_quantile
from pricecast.llm.domains import SuffixRules, registered_domain, normalize_host
from pricecast.llm.host_reputation import (
    compute_host_reputation,
    estimate_intraclass_correlation,
)
from pricecast.llm.rule_lists import VERDICTS, read_rule_list, with_matching_rule
from pricecast.llm.tables import SCHEMAS
from pricecast.llm.url_filter import (
    UrlRule,
    filter_allowed_pages,
    filter_urls,
    derive_quality_outcomes,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_df,
    sort_rows,
    junk,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import data_dir, read_input_rows

OUTCOMES_SCHEMA = "url string, is_bad boolean"
RULES_SCHEMA = "verdict string, host string, path string"


def make_outcomes_df(spark, host_counts: dict[str, tuple[int, int]]):
    """Build synthetic review outcomes from a mapping of host to (page count, bad page count)."""
    rows = [
        (f"http://{h}/{n}", n < bad)
        for h, (pages, bad) in host_counts.items()
        for n in range(pages)
    ]
    return create_df(
        spark,
        OUTCOMES_SCHEMA,
        rows + [(f"http://{host}", None) for host in host_counts],
    ).repartition(3)


def reference_rule_match(url: str | None, rules) -> tuple:
    _, separator, rest = (url or "").partition("://")
    host, path = re.match("([^/?#]*)([^?#]*)", rest).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        r
        for r in rules
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    rule = max(matching_rules, key=lambda r: len(r.name), default=None)
    return host, path, rule and rule.name, rule and rule.verdict


def reference_posteriors(counts: dict[tuple, tuple]) -> dict[tuple, tuple]:
    """Compute the posterior (alpha, beta) for each (suffix, domain, site) key or key prefix."""
    if () in counts:
        pages, bad = counts[()]
        return {(): (1 + bad, 1 + pages - bad)}
    groups = defaultdict(list)
    for key, (pages, bad) in counts.items():
        groups[key[:-1]] += [(pages, bad / pages)] if pages else []
    sums = np.zeros(5)
    for n, rate in (np.array(group).T for group in groups.values() if len(group) > 1):
        w = n / (1 + (n - 1) * reputation.DEFAULT_SCATTER)
        ss_between = w @ (rate - np.average(rate, weights=w)) ** 2
        dof_weights = w * (1 - w / sum(w))
        sums += (
            sum(dof_weights / n),
            w @ (rate * (1 - rate)),
            w @ (1 - 1 / n),
            ss_between,
            sum(dof_weights),
        )
    icc = reputation.DEFAULT_SCATTER
    if sums[0]:
        within_var = sums[1] / sums[2]
        between_var = max(sums[3] - sums[0] * within_var, 0) / sums[4]
        icc = np.clip(
            between_var / (between_var + within_var),
            reputation.MIN_SCATTER,
            reputation.MAX_SCATTER,
        )

    effective_counts = {
        key: np.array(observed) / (1 + (observed[0] - 1) * icc)
        for key, observed in counts.items()
    }
    parent_posteriors = reference_posteriors(
        {p: sum(v for k, v in effective_counts.items() if k[:-1] == p) for p in groups}
    )
    posteriors = {}
    for key, (pages, bad) in counts.items():
        leave_one_out_count = (
            sum(parent_posteriors[key[:-1]]) - effective_counts[key][0]
        )
        prior_mean = (
            parent_posteriors[key[:-1]][0] - effective_counts[key][1]
        ) / leave_one_out_count
        concentration = 1 / (icc + (1 - icc) / (leave_one_out_count + 1)) - 1
        posteriors[key] = (
            concentration * prior_mean + bad,
            concentration * (1 - prior_mean) + pages - bad,
        )
    return posteriors


@pytest.mark.parametrize("share", [0.05, 0.5, 0.99])
def test_beta_quantiles(share):
    shapes = [
        (0.3, 7),
        (1, 1),
        (2.5, 0.4),
        (40, 160),
        (3, 5e6),
        (1_999, 9e4),
        (2_001, 9e4),
        (4e9, 6e9),
    ]
    rng = np.random.default_rng(0)
    for (a, b), quantile in zip(shapes, beta_quantile(*np.array(shapes).T, share)):
        assert np.mean(rng.beta(a, b, 400_000) < quantile) == pytest.approx(
            share, abs=0.003
        )
    assert beta_quantile(np.array([3.0]), np.ones(1), share) == pytest.approx(
        share ** (1 / 3)
    )


def test_extracts_registered_domain_and_public_suffix(spark, tmp_path):
    (tmp_path / "list.dat").write_text("// A comment\nuk\nco.uk\n\n*.ck\n!www.ck\n")
    cases = {
        "user:pw@a.b.shop.co.uk.:8080": ("a.b.shop.co.uk", "shop.co.uk", "co.uk"),
        "a.b.c.ck": ("a.b.c.ck", "b.c.ck", "c.ck"),
        "a.www.ck": ("a.www.ck", "www.ck", "ck"),
        "www.example.test": ("www.example.test", "example.test", "test"),
        "co.uk": ("co.uk",) * 3,
        "10.0.0.1:80": ("10.0.0.1", "10.0.0.1", ""),
        "[::1]:80": ("[::1]", "[::1]", ""),
        "": ("",) * 3,
    }
    site = normalize_host(F.col("host"))
    suffix = SuffixRules.read(str(tmp_path / "list.dat")).suffix(site)
    hosts_df = create_df(spark, "host string", [(host,) for host in cases])
    actual = hosts_df.select(
        "host", site, registered_domain(site, suffix), suffix
    ).collect()
    assert {row[0]: row[1:] for row in actual} == cases


def test_posteriors_match_reference_and_are_calibrated(spark):
    def sample_rate(mean: float, concentration: float) -> float:
        return min(
            max(
                rng.betavariate(concentration * mean, concentration * (1 - mean)), 0.01
            ),
            0.99,
        )

    rng, true_rates, counts = random.Random(0), {}, {}
    for suffix in ("com", "org", "co.uk", "test"):
        suffix_rate = sample_rate(0.3, 30)
        for domain in (f"d{n}.{suffix}" for n in range(40)):
            domain_rate = sample_rate(suffix_rate, 5)
            for site in (f"h{n}.{domain}" for n in range(rng.randint(1, 9))):
                true_rates[site], pages = sample_rate(domain_rate, 9), rng.choice(
                    [0, 1, 3, 10, 40]
                )
                counts[suffix, domain, site] = pages, rng.binomialvariate(
                    pages, true_rates[site]
                )
    true_rates["flood.d0.com"], counts["com", "d0.com", "flood.d0.com"] = 0.99, (
        5_000,
        4_950,
    )
    reputation_df = compute_host_reputation(
        make_outcomes_df(spark, {key[2]: observed for key, observed in counts.items()})
    )
    hosts = reputation_df.collect()
    expected = reference_posteriors(counts)
    assert len(hosts) == len(expected)
    for host in hosts:
        assert (host.alpha, host.beta) == pytest.approx(expected[host[:3]])

    assert estimate_intraclass_correlation(
        reputation_df, ["suffix", "domain"]
    ) == pytest.approx(1 / (9 + 1), abs=0.025)
    assert (
        0.92
        < np.mean([true_rates[host.site] > host.bad_rate_bound for host in hosts])
        < 0.98
    )
    errors = [
        (h.bad_rate - true_rates[h.site], h.bad / h.pages - true_rates[h.site])
        for h in hosts
        if h.pages
    ]
    posterior_mse, raw_mse = np.square(errors).mean(axis=0)
    assert posterior_mse < raw_mse / 2


def test_verdicts_pool_outcomes_across_related_hosts(spark, either_limits):
    host_counts = {f"h{n}.good{n % 6}.com": (30, n % 5) for n in range(300)}
    host_counts |= {f"h{n}.farm.com": (10, 9 + n % 2) for n in range(60)}
    host_counts |= {
        "unlucky.good0.com": (1, 1),
        "flood.good1.com": (3_000, 2_900),
        "clean.farm.com": (200, 2),
    }
    expected = {
        "unlucky.good0.com": "allow",
        "FLOOD.good1.com:443": "block",
        "new.good1.com": "allow",
        "new.farm.com": "block",
        "clean.farm.com": "allow",
        "unknown.test": "allow",
        "h0.farm.com/about": "allow",
        "h0.good0.com/ads": "block",
    }
    pages_df = create_df(
        spark,
        "name string, url string",
        [(name, f"https://{name}") for name in expected],
    )
    rules = [
        UrlRule("allow", "farm.com", "/about"),
        *(UrlRule(v, "com", "/ads") for v in ("allow", "block")),
    ]
    verdicts_df = filter_urls(pages_df, make_outcomes_df(spark, host_counts), rules)
    assert {row.name: row.verdict for row in verdicts_df.collect()} == expected


def test_edge_case_urls_without_outcomes(spark):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://com",
        "http://com?x=/",
        "x://WWW.Example.COM/en/#/",
    ]
    urls += [
        "http://notexample.com/en/",
        "http://a.example.com/EN/",
        "http://example.com:80/en/",
    ]
    urls += [
        "a?b=http://İ.net/fr/\n://c",
        "http://" + "x." * 50_000 + "net/es/",
        *["http://net/es/1"] * 2,
    ]
    pages_df = with_conflicting_columns(
        create_df(
            spark, "url string, HOST int, site int", [(url, 1, 2) for url in urls]
        )
    )
    empty_outcomes_df = create_df(spark, OUTCOMES_SCHEMA, [])
    verdicts_df = filter_urls(pages_df, empty_outcomes_df, queries.URL_RULES).cache()
    rule_matches = [
        (url, *reference_rule_match(url, queries.URL_RULES)) for url in urls
    ]
    expected = sort_rows(
        (*rule_match[:-1], rule_match[-1] or "allow") for rule_match in rule_matches
    )
    assert (
        sort_rows(
            verdicts_df.select("url", "host", "path", "rule", "verdict").collect()
        )
        == expected
    )
    assert_conflicting_columns_preserved(verdicts_df)
    allowed_df = filter_allowed_pages(
        pages_df, empty_outcomes_df, rules=queries.URL_RULES
    )
    assert (
        allowed_df.columns == pages_df.columns and allowed_df.count() == len(urls) - 4
    )


def test_rule_table_lookup_matches_brute_force(spark, either_limits):
    def sample_host_and_path(max_labels: int, max_chars: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, max_labels))
        )
        return (
            host,
            "".join(["/", *rng.choices("x/😀", k=max_chars)])[
                : rng.randint(0, max_chars + 1)
            ],
        )

    rng = random.Random(0)
    rules = [
        UrlRule(rng.choice(VERDICTS), *sample_host_and_path(3, 3)) for _ in range(400)
    ]
    rules = sorted(
        (r for r in rules if len(r.name) > 2),
        key=lambda r: (r.verdict != "block", r.name),
    )
    urls = [sample_host_and_path(5, 5) for _ in range(600)] + [
        ("", ""),
        ("a." * 50_000 + "b", "/x"),
    ] * 2
    rules_df = create_df(
        spark,
        RULES_SCHEMA,
        [(r.verdict, r.host, r.path or None) for r in rules] + [("block", None, "")],
    )
    result_df = with_matching_rule(
        create_df(spark, "host string, path string", urls), rules_df
    )
    expected = [reference_rule_match(f"://{host}{path}", rules) for host, path in urls]
    assert sort_rows(
        result_df.select("host", "path", "ruling.name", "ruling.verdict").collect()
    ) == sort_rows(expected)
    assert {rule_match[-1] for rule_match in expected} == {None, *VERDICTS}


def test_blocklist_file_filters_pages(spark, tmp_path):
    (tmp_path / "list.txt").write_text(
        "# Made up\n\n Spam.test # why\r\nforum.test/Ads/\n"
    )
    expected = {
        "x.spam.test": "spam.test",
        "forum.test/Ads/1": "forum.test/Ads/",
        "forum.test/ads/": None,
    }
    pages_df = create_df(
        spark,
        "name string, url string",
        [(name, f"https://{name}") for name in expected],
    )
    rules_df = read_rule_list(spark, str(tmp_path / "list.txt"), "block")
    verdict_rows = filter_urls(
        pages_df, create_df(spark, OUTCOMES_SCHEMA, []), rules_df
    ).collect()
    assert {row.name: row.rule for row in verdict_rows} == expected
    assert all(
        row.verdict == ("block" if row.rule else "allow") for row in verdict_rows
    )
    with pytest.raises(ValueError, match="allow or block"):
        with_matching_rule(
            pages_df, create_df(spark, RULES_SCHEMA, [(None, "com", "")])
        )


def test_derives_outcomes_from_quality_rules(spark):
    def to_html(text: str) -> str:
        return f"<style>{'p{}|' * 500}</style><!-- # --><p>{text.replace(chr(10), '</p><p>')}"

    rows = [
        (n, f"//{n}", to_html(generate_prose(n) if n % 4 else junk(n)))
        for n in range(60)
    ]
    outcomes_df = derive_quality_outcomes(
        create_df(spark, SCHEMAS["pages"], [*rows, (60, "//60", None), (61, None, "")])
    )
    assert dict(outcomes_df.collect()) == {
        None: True,
        **{f"//{n}": n % 4 == 0 for n in range(60)},
    }


def test_url_verdicts_on_provided_dataset(spark):
    urls_by_page_id = {
        row["page_id"]: row["url"]
        for row in read_input_rows(data_dir("sf0.01"), "pages")
    }
    for row in queries.url_verdicts(spark, data_dir("sf0.01")).collect():
        *parts, verdict = reference_rule_match(
            urls_by_page_id.pop(row.page_id), queries.URL_RULES
        )
        assert row[1:5] == (
            *parts,
            verdict or ("block" if row.bad_rate_bound > 0.5 else "allow"),
        )
    assert not urls_by_page_id


def test_empty_input_and_invalid_arguments(spark):
    empty_df = create_df(spark, OUTCOMES_SCHEMA, [])
    assert filter_urls(empty_df, empty_df).isEmpty()
    with pytest.raises(ValueError, match="allow or block"):
        UrlRule("deny", "com")
    with pytest.raises(ValueError, match="between 0 and 1"):
        compute_host_reputation(empty_df, confidence=1)
