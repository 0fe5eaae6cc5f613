"""Estimate each host's bad-page rate with hierarchical empirical Bayes over hosts, domains and suffixes.

A host's rate is beta-distributed around its registered domain's rate, a domain's around its
suffix's, and a suffix's around the rate of the whole crawl. The dispersion at each level is
estimated from the outcomes by the beta-binomial method of moments (Kleinman, 1973).

Counts are first aggregated bottom-up. Pages from a single host carry less weight in its domain than
pages from many hosts, so no host can dominate its siblings however large it is. Priors are then
propagated top-down, each excluding the evidence of the group that receives it (leave-one-out), so no
page is counted twice. Pages are pre-aggregated by host before the first shuffle, and every later
step is an aggregation or a lookup on the hierarchy keys.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.llm.beta import beta_quantile
from pricecast.llm.domains import (
    SuffixRules,
    registered_domain,
    normalize_host,
    url_host,
)
from pricecast.llm.rows import ID_ROW_BYTES
from pricecast.operators.series import SeriesLookup
from pricecast.sources.scratch import materialize

HOST_LEVELS = ("suffix", "domain", "site")

# An intraclass correlation (ICC) of s gives the prior an effective sample size of 1 / s - 1 pages.
# The default applies when no group has a sibling.
MIN_SCATTER = 0.001
DEFAULT_SCATTER = 0.05
MAX_SCATTER = 0.5

# A variance below this is floating-point rounding error.
_EPSILON = 1e-9


def compute_host_reputation(
    outcomes: DataFrame, confidence: float = 0.95, suffixes: SuffixRules = SuffixRules()
) -> DataFrame:
    """Return one row of reputation statistics per host in `outcomes` (`url`, `is_bad`).

    Each row has the HOST_LEVELS columns, the counts of labelled `pages` and `bad` pages, the
    posterior's `alpha` and `beta`, its mean `bad_rate`, and `bad_rate_bound`, a lower bound that the
    rate exceeds with the given `confidence`.

    Null outcomes are not counted, but their hosts are still listed, with a prior from related hosts.
    Duplicate rows are each counted. URLs without a host are grouped under the empty host. Other
    columns are ignored, and empty input returns no rows.
    """
    if not 0 < confidence < 1:
        raise ValueError(f"A confidence must lie between 0 and 1, unlike {confidence}.")
    site = F.col("site")
    is_bad = F.col("is_bad").cast("boolean")
    counts = (
        outcomes.groupBy(normalize_host(url_host(F.col("url"))).alias("site"))
        .agg(F.count(is_bad).alias("pages"), F.count_if(is_bad).alias("bad"))
        .withColumn("suffix", suffixes.suffix(site))
        .withColumn("domain", registered_domain(site, F.col("suffix")))
    )
    posterior_mean = F.col("alpha") / (F.col("alpha") + F.col("beta"))
    return _add_posteriors(counts, HOST_LEVELS).withColumns(
        {
            "bad_rate": posterior_mean,
            "bad_rate_bound": _posterior_quantile(1 - confidence),
        }
    )


def estimate_intraclass_correlation(
    counts: DataFrame, parent_keys: Sequence[str]
) -> float:
    """Estimate the fraction of outcome variance that lies between sibling groups rather than within them."""
    pages = F.col("pages")
    bad = F.col("bad")
    page_weight = _effective_page_weight(DEFAULT_SCATTER)
    rate = bad / pages
    group_weight = page_weight * pages
    total_weight = F.sum(group_weight)
    moments = {
        "between": F.sum(group_weight * rate * rate)
        - F.sum(group_weight * rate) ** 2 / total_weight,
        "per_signal": total_weight - F.sum(group_weight * group_weight) / total_weight,
        "per_noise": F.sum(page_weight)
        - F.sum(page_weight * group_weight) / total_weight,
        "within": F.sum(page_weight * bad * (1 - rate)),
        "repeats": F.sum(page_weight * (pages - 1)),
    }
    by_parent = counts.filter(pages > 0).groupBy(*parent_keys)
    sums = by_parent.agg(
        *(F.when(F.count("*") > 1, m).alias(name) for name, m in moments.items())
    )
    between_ss, between_coef, within_coef, within_ss, within_dof = (
        sums.groupBy().sum(*moments).first()
    )
    if within_dof is None or within_dof < 1:
        return DEFAULT_SCATTER
    within_var = max(within_ss, 0) / within_dof
    between_var = max(between_ss - within_coef * within_var, 0) / between_coef
    return min(
        max(between_var / max(between_var + within_var, _EPSILON), MIN_SCATTER),
        MAX_SCATTER,
    )


def _effective_page_weight(icc: float) -> Column:
    """Return each page's weight in the parent's counts. A group's total weight stays below 1 / `icc`."""
    return 1 / (1 + (F.col("pages") - 1) * icc)


def _add_posteriors(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the posterior `alpha` and `beta` to one level's counts, using priors from all levels above it."""
    bad = F.col("bad")
    good = F.col("pages") - F.col("bad")
    if not keys:
        return counts.withColumns({"alpha": 1 + bad, "beta": 1 + good})
    counts = materialize(counts)
    parent_keys = keys[:-1]
    icc = estimate_intraclass_correlation(counts, parent_keys)
    page_weight = _effective_page_weight(icc)
    weighted_sums = (
        F.sum(page_weight * F.col(name)).alias(name) for name in ("pages", "bad")
    )
    parent_counts = counts.groupBy(*parent_keys).agg(*weighted_sums)
    parent_posteriors = _add_posteriors(parent_counts, parent_keys).select(
        *parent_keys, "alpha", "beta"
    )

    loo_alpha = F.col("alpha") - page_weight * bad
    loo_beta = F.col("beta") - page_weight * good
    # The prior's variance combines the uncertainty in the parent's rate with the dispersion around it.
    prior_scale = (1 - icc) / (1 + icc * (loo_alpha + loo_beta))
    joined = SeriesLookup(parent_posteriors, parent_keys, ID_ROW_BYTES).attach(counts)
    shape_params = (prior_scale * loo_alpha + bad).alias("alpha"), (
        prior_scale * loo_beta + good
    ).alias("beta")
    return joined.select(*keys, "pages", "bad", *shape_params)


def _posterior_quantile(probability: float) -> Column:
    @F.arrow_udf("double")
    def quantile(alpha: pa.Array, beta: pa.Array) -> pa.Array:
        return pa.array(beta_quantile(alpha.to_numpy(), beta.to_numpy(), probability))

    return quantile("alpha", "beta")
