"""Allow or block pages by URL, using explicit rules and falling back to host reputation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.llm.domains import SuffixRules, normalize_host, url_host, url_path
from pricecast.llm.host_reputation import compute_host_reputation
from pricecast.llm.quality_rules import evaluate_quality
from pricecast.llm.rows import ID_ROW_BYTES
from pricecast.llm.rule_lists import VERDICTS, with_matching_rule
from pricecast.operators.series import SeriesLookup

_NON_CONTENT_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
_BLOCK_TAG_PATTERN = (
    r"(?i)</?(?:p|div|h[1-6]|br|tr|ul|ol|article|section|footer|title)\b[^<>]*+>"
)
_OTHER_MARKUP_PATTERN = r"<[^<>]*+>|&#?\w{1,31};"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a `path` prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in VERDICTS:
            raise ValueError(f"A rule must allow or block, not {self.verdict!r}.")

    @property
    def name(self) -> str:
        """The concatenated host and path, such as `net/es/`."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL with this host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] | DataFrame = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: SuffixRules = SuffixRules(),
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `bad_rate` and `bad_rate_bound` to pages with a `url`.

    The longest matching rule sets the verdict, and block rules win ties. If no rule matches, a page
    is blocked when `outcomes` (`url`, `is_bad`) show with the given `confidence` that its host's bad
    rate exceeds `max_bad_rate`. See `compute_host_reputation`. A sequence of rules is compiled into
    one expression, so pass long lists as a DataFrame, as described in `with_matching_rule`.

    A URL that is null or has no `://` has an empty host and path. A host without outcomes falls back
    to its domain and suffix, and if `outcomes` is empty only rules can block. URLs are not truncated.
    Duplicate rows are all kept and get the same verdict. Other columns are preserved unless their
    names clash with the new ones. Empty input returns an empty result.
    """
    unlabelled = pages.select("url", F.lit(None).cast("boolean").alias("is_bad"))
    all_urls = outcomes.select("url", F.col("is_bad").cast("boolean")).unionByName(
        unlabelled
    )
    rate_columns = ("bad_rate", "bad_rate_bound")
    reputation = compute_host_reputation(all_urls, confidence, suffixes).select(
        "site", *rate_columns
    )

    url = F.col("url")
    parsed = pages.select(
        F.struct("*").alias("page"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
    )
    with_site = parsed.withColumn("site", normalize_host(F.col("host")))
    with_reputation = SeriesLookup(reputation, ["site"], ID_ROW_BYTES).attach(with_site)
    reputation_verdict = F.when(
        F.col("bad_rate_bound") > max_bad_rate, "block"
    ).otherwise("allow")
    new_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("ruling.name"),
        "verdict": F.coalesce("ruling.verdict", reputation_verdict),
        **{name: F.col(name) for name in rate_columns},
    }
    passthrough_columns = {
        name: F.col("page")[name]
        for name in pages.columns
        if name.lower() not in new_columns
    }
    if isinstance(rules, DataFrame):
        with_rule = with_matching_rule(with_reputation, rules)
    else:
        with_rule = with_reputation.withColumn("ruling", _matching_rule(rules))
    return with_rule.select(
        *(
            column.alias(name)
            for name, column in (passthrough_columns | new_columns).items()
        )
    )


def filter_allowed_pages(pages: DataFrame, outcomes: DataFrame, **options) -> DataFrame:
    """Return the pages that `filter_urls` allows, with their original columns."""
    with_verdict = filter_urls(
        pages.select(F.struct("*").alias("row"), "url"), outcomes, **options
    )
    return with_verdict.filter(F.col("verdict") == "allow").select("row.*")


def derive_quality_outcomes(pages: DataFrame) -> DataFrame:
    """Derive outcomes for an unlabelled crawl: a page is bad if it fails the quality rules.

    The rules run on all of a page's visible text. Pages with null `html` were not fetched and are
    skipped.
    """
    text = F.regexp_replace(
        F.regexp_replace("html", _NON_CONTENT_PATTERN, " "), _BLOCK_TAG_PATTERN, "\n"
    )
    text = F.regexp_replace(text, _OTHER_MARKUP_PATTERN, " ").alias("text")
    quality = evaluate_quality(
        pages.filter(F.isnotnull("html")).select(F.col("url").alias("doc_id"), text)
    )
    return quality.select(
        F.col("doc_id").alias("url"), (~F.col("kept")).alias("is_bad")
    )


def _matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the highest-priority matching rule, or null if none matches."""
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    matches = (
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in ranked
    )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
