"""Quality filtering with weak supervision, implemented with DataFrame functions only.

Each rule votes good or bad, or abstains. Expectation-maximisation estimates each rule's accuracy from
their agreement (Dawid and Skene, 1979), and documents are filtered on the posterior probability of
being good. A single noisy rule therefore cannot reject a document, as it would if all had to pass.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast.llm.rows import identity, exclude_documents
from pricecast.llm.words import WORD_PATTERN, whole_text, words
from pricecast.sources.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

# Fitting collects one row per vote pattern to the driver, so at most 3**MAX_RULES rows.
MAX_RULES = 12

# The most common function words of English, German, French and Spanish.
FUNCTION_WORDS = (
    "the of and to a in is that it for with as on be "
    "der die das und ist von zu den mit nicht ein "
    "le la les de des et un une que du pour "
    "el los las y en del por con se"
).split()

_PRIOR_ACCURACY = 0.8
_PRIOR_ROWS = 4.0
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class QualityRule:
    """A labelling function: votes BAD if `bad` is true, else GOOD if `good` is true, else abstains."""

    name: str
    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        """Return the vote as an expression over the columns of `compute_text_statistics`."""
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    QualityRule("symbols", bad="n_symbols > 0.1 * n_words"),
    QualityRule(
        "odd_words",
        bad="n_odd_words > 0.3 * n_words",
        good="n_odd_words < 0.1 * n_words",
    ),
    QualityRule("capitals", bad="n_capital_words > 0.3 * n_words"),
    QualityRule(
        "word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"
    ),
    QualityRule(
        "repeats",
        bad="n_repeat_words > 0.3 * n_words",
        good="n_repeat_words < 0.1 * n_words",
    ),
    QualityRule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    QualityRule("vocabulary", bad="n_distinct_words < 3 * sqrt(n_words)"),
    QualityRule(
        "function_words", bad="n_function_words < 2", good="n_function_words >= 4"
    ),
    QualityRule(
        "sentences",
        bad="n_sentences < 0.01 * n_words",
        good="n_sentences >= 0.03 * n_words",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document and each rule's class-conditional vote probabilities."""

    good_share: float
    if_good: Sequence[Mapping[int, float]]
    if_bad: Sequence[Mapping[int, float]]

    def evidence(self, rule_index: int, vote: int) -> float:
        """Return the log-likelihood ratio that a vote adds to the log-odds of being good."""
        return math.log(self.if_good[rule_index][vote] / self.if_bad[rule_index][vote])

    def accuracy(self, rule_index: int) -> float:
        """Return the probability that a rule is correct when it does not abstain."""
        good_probs = self.if_good[rule_index]
        bad_probs = self.if_bad[rule_index]
        p_correct = (
            self.good_share * good_probs[GOOD] + (1 - self.good_share) * bad_probs[BAD]
        )
        p_incorrect = (
            self.good_share * good_probs[BAD] + (1 - self.good_share) * bad_probs[GOOD]
        )
        return p_correct / (p_correct + p_incorrect)

    def probability(self, votes: Sequence[int]) -> float:
        """Return the posterior probability that a document with these votes is good."""
        log_odds = self._prior_odds() + sum(
            map(self.evidence, range(len(votes)), votes)
        )
        return 1 / (1 + math.exp(-log_odds))

    def probability_column(self, votes: Column) -> Column:
        """Return `probability` as an expression over an array column of votes."""
        log_odds = F.lit(self._prior_odds())
        for rule_index in range(len(self.if_good)):
            log_ratios = F.array(
                *(
                    F.lit(self.evidence(rule_index, vote))
                    for vote in (BAD, ABSTAIN, GOOD)
                )
            )
            log_odds = log_odds + log_ratios[votes[rule_index] - BAD]
        return 1 / (1 + F.exp(-log_odds))

    def _prior_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's text statistics plus `base_failed`, `votes`, `quality` and `kept`.

    A document fails the base checks if it has fewer than `min_words` words, or if more than
    `max_repeat_percent` of them are in repeated trigrams. Otherwise it is kept if `quality`, the
    posterior under a label model fitted to the votes on all documents, is at least `threshold`.

    Texts are not truncated. A null or empty text has no words, so all rules abstain and it fails.
    Duplicate rows are preserved and each counts in the fit. Null ids are passed through. Other
    columns are ignored, and empty input returns an empty result.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules.")
    has_words = F.col("n_words") > 0
    votes = F.array(
        *(F.when(has_words, rule.vote()).otherwise(ABSTAIN) for rule in rules)
    )
    votes_df = materialize(compute_text_statistics(docs)).withColumn("votes", votes)
    pattern_counts = votes_df.filter(has_words).groupBy("votes").count().collect()
    model = fit_label_model(
        {tuple(row[0]): row[1] for row in pattern_counts}, len(rules)
    )

    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    scored_df = votes_df.withColumns(
        {
            "base_failed": (F.col("n_words") < min_words) | is_repetitive,
            "quality": model.probability_column(F.col("votes")),
        }
    )
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)
    )


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their original columns."""
    return exclude_documents(
        docs, evaluate_quality(docs, **options).filter(~F.col("kept"))
    )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
) -> LabelModel:
    """Fit a label model to the document count of each vote pattern by expectation-maximisation.

    Initialisation treats any BAD vote as likely correct, which determines which class is good.
    Pseudo-counts smooth the estimates for a rule that rarely votes towards a modest prior accuracy.
    """
    counts = sorted(pattern_counts.items())
    posteriors = [1 - _PRIOR_ACCURACY if BAD in votes else 1.0 for votes, _ in counts]
    for _ in range(_MAX_ITERATIONS):
        good_counts = [
            (votes, n * p_good) for (votes, n), p_good in zip(counts, posteriors)
        ]
        bad_counts = [
            (votes, n * (1 - p_good)) for (votes, n), p_good in zip(counts, posteriors)
        ]
        n_good, n_bad = (
            sum(n for _, n in class_counts) + _PRIOR_ROWS
            for class_counts in (good_counts, bad_counts)
        )
        model = LabelModel(
            n_good / (n_good + n_bad),
            [
                _estimate_vote_probabilities(good_counts, rule_index, GOOD)
                for rule_index in range(n_rules)
            ],
            [
                _estimate_vote_probabilities(bad_counts, rule_index, BAD)
                for rule_index in range(n_rules)
            ],
        )
        prev_posteriors, posteriors = posteriors, [
            model.probability(votes) for votes, _ in counts
        ]
        if all(abs(old - new) < 1e-7 for old, new in zip(prev_posteriors, posteriors)):
            break
    return model


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `identity` and the counts used by the rules, without a shuffle."""
    text = F.col("text")
    tokens = F.col("words")
    lines = F.col("lines")
    tokenized_df = docs.select(
        identity().alias("identity"),
        whole_text().alias("text"),
        words(whole_text()).alias("words"),
    )
    # Project each array as its own column so it is evaluated once, in generated code.
    prepared_df = tokenized_df.withColumns(
        {
            "windows": _sorted_trigrams(tokens),
            "distinct_words": F.array_distinct(tokens),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    counts = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.concat_ws("", tokens)),
        "n_symbols": count_matches(r"[#*$%&|<>]"),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
        "n_distinct_words": F.size("distinct_words"),
        "n_function_words": F.size(
            F.array_intersect("distinct_words", F.lit(FUNCTION_WORDS))
        ),
        "n_odd_words": count_matches(r"[!#$%&*+<=>@^_|~]\S*"),
        "n_capital_words": count_matches(r"\p{Lu}{2}\S*"),
        "n_sentences": count_matches(r"[.?!。](?!\S)"),
    }
    count_cols = (count.cast("long").alias(name) for name, count in counts.items())
    return prepared_df.select("identity.doc_id", "identity", *count_cols)


def _estimate_vote_probabilities(
    counts: list[tuple[tuple[int, ...], float]], rule_index: int, label: int
) -> dict:
    weights = {label: _PRIOR_ACCURACY, -label: 1 - _PRIOR_ACCURACY, ABSTAIN: 1.0}
    weights = {vote: weight * _PRIOR_ROWS / 2 for vote, weight in weights.items()}
    for votes, count in counts:
        weights[votes[rule_index]] += count
    return {vote: weight / sum(weights.values()) for vote, weight in weights.items()}


def _sorted_trigrams(tokens: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""
    n_trigrams = F.greatest(F.size(tokens) - 2, F.lit(0))
    token_slices = [
        F.slice(tokens, start, n_trigrams).alias(name)
        for start, name in enumerate("abc", 1)
    ]
    positions = F.slice(F.sequence(F.lit(0), n_trigrams), 1, n_trigrams).alias("place")
    return F.sort_array(F.arrays_zip(*token_slices, positions))


def _count_repeated_words(trigrams: Column) -> Column:
    """Count the words covered by any trigram that occurs more than once."""

    def equals_previous(index: Column) -> Column:
        curr, prev = trigrams[index], trigrams[index - 1]
        return (
            (curr["c"] == prev["c"])
            & (curr["b"] == prev["b"])
            & (curr["a"] == prev["a"])
        )

    def get_covered_positions(index: Column) -> Column:
        starts = trigrams[index - 1]["place"], trigrams[index]["place"]
        return F.array(*(start + offset for start in starts for offset in range(3)))

    duplicate_indices = F.filter(
        F.sequence(F.lit(1), F.size(trigrams) - 1), equals_previous
    )
    count = F.size(
        F.array_distinct(
            F.flatten(F.transform(duplicate_indices, get_covered_positions))
        )
    )
    return F.when(F.size(trigrams) > 1, count).otherwise(0)
