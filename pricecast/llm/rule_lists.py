"""Table-based URL rule matching, for published blocklists and allowlists with millions of entries.

A URL is never compared with every rule for its host. Each host suffix is looked up to find the path
lengths that have rules, and only path prefixes of those lengths are then looked up. Every step is an
equi-join whose hot keys, such as `com`, are broadcast or salted.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.llm.rows import ID_ROW_BYTES
from pricecast.llm.words import ascii_lower
from pricecast.operators.series import SeriesLookup
from pricecast.sources.scratch import materialize

VERDICTS = ("allow", "block")


def read_rule_list(spark: SparkSession, path: str, verdict: str) -> DataFrame:
    """Read rules from text files with one `host` or `host/path` per line. A `#` starts a comment."""
    entry = F.regexp_extract("value", r"\A\s*+([^\s#]*+)", 1)
    rules_df = spark.read.text(path).select(
        F.lit(verdict).alias("verdict"),
        ascii_lower(F.substring_index(entry, "/", 1)).alias("host"),
        F.regexp_extract(entry, "(?s)/.*", 0).alias("path"),
    )
    return rules_df.filter(F.col("host") != "")


def with_matching_rule(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Add `ruling`, the `name` and `verdict` of the rule matching each row's `host` and `path`, or null.

    `rules_df` has `verdict`, `host` and `path`. The longest match wins, and block rules win ties. A rule
    with a null path matches every path, one with a null host matches nothing, and duplicates are ignored.
    """
    rules_df = rules_df.select(
        "verdict", "host", F.coalesce("path", F.lit("")).alias("path")
    )
    is_invalid = ~F.coalesce(F.col("verdict").isin(*VERDICTS), F.lit(False))
    n_invalid, max_labels, rule_bytes = rules_df.agg(
        F.count_if(is_invalid), F.max(_host_label_count()), _avg_row_bytes()
    ).first()
    if n_invalid:
        raise ValueError(f"A rule must allow or block, but {n_invalid:,} do neither.")
    join_keys = F.col("host").alias("ending"), F.col("path").alias("beginning")
    deduped_rules_df = rules_df.groupBy(*join_keys).agg(
        F.bool_and(F.col("verdict") == "allow").alias("allows")
    )
    rule_lookup = SeriesLookup(deduped_rules_df, ["ending", "beginning"], rule_bytes)
    prefix_lengths_df = rule_lookup.facts.groupBy("ending").agg(
        F.collect_set(F.length("beginning")).alias("lengths")
    )

    urls_df = materialize(df.select("host", "path").distinct())
    n_labels = F.explode(
        F.sequence(F.lit(1), F.least(_host_label_count(), F.lit(max_labels or 1)))
    )
    host_suffixes_df = urls_df.withColumn("n", n_labels).withColumn(
        "ending", F.expr("substring_index(host, '.', -n)")
    )
    path_prefixes_df = (
        SeriesLookup(prefix_lengths_df, ["ending"], rule_bytes)
        .attach(host_suffixes_df)
        .withColumn("length", F.explode("lengths"))
        .filter("length <= length(path)")
        .selectExpr("host", "path", "ending", "left(path, length) AS beginning")
    )

    rule_name = F.concat("ending", "beginning")
    verdict = F.when(F.col("allows"), "allow").otherwise("block")
    rule_match = F.struct(
        -F.length(rule_name),
        "allows",
        rule_name.alias("name"),
        verdict.alias("verdict"),
    )
    matches_df = rule_lookup.attach(path_prefixes_df).select(
        "host", "path", rule_match.alias("ruling")
    )
    matches_by_url = matches_df.unionByName(urls_df, allowMissingColumns=True).groupBy(
        "host", "path"
    )
    best_match_df = matches_by_url.agg(F.min("ruling").alias("ruling"))
    return SeriesLookup(
        best_match_df, ["host", "path"], urls_df.agg(_avg_row_bytes()).first()[0]
    ).attach(df)


def _host_label_count() -> Column:
    return F.regexp_count("host", F.lit(r"\.")) + 1


def _avg_row_bytes() -> Column:
    """Estimate from the data the average size in bytes of a row that stores its host and path twice."""
    return ID_ROW_BYTES + 2 * F.zeroifnull(
        F.ceil(F.avg(F.octet_length(F.concat("host", "path"))))
    )
