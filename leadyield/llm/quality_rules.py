"""Quality filtering by weak supervision, using only built-in Spark functions.

Each labeling rule votes good or bad, or abstains. Expectation-maximisation (EM) estimates each
rule's vote distribution per class from agreement between rules, without labels (Dawid and Skene,
1979). Texts are classified by their posterior probability of being good, so one unreliable rule
cannot reject a text. The model is fitted on all documents, aggregated into counts per vote pattern.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, get, lit, when

from leadyield.llm.corpus import store, text_or_empty, with_struct_fields
from leadyield.llm.text_stats import text_stats

BAD, ABSTAIN, GOOD = -1, 0, 1

# Caps the vote patterns collected to the driver at 3 ** MAX_RULES, regardless of corpus size.
MAX_RULES = 12

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9
_PSEUDO_COUNT = 0.5


@dataclasses.dataclass(frozen=True)
class Rule:
    """A labeling rule: two SQL predicates on ``text_stats`` counts. Abstains if neither holds."""

    name: str
    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        """Return ``BAD``, ``GOOD`` or ``ABSTAIN``. ``BAD`` takes precedence over ``GOOD``."""
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = (
    Rule("symbols", bad="n_symbols > 0.1 * n_words"),
    Rule(
        "signs", bad="n_signs > 0.12 * word_chars", good="n_signs < 0.07 * word_chars"
    ),
    Rule(
        "capitals",
        bad="n_capitals > 0.3 * word_chars",
        good="n_capitals > 0 AND n_capitals < 0.08 * word_chars",
    ),
    Rule(
        "word_length",
        bad="word_chars < 3 * n_words OR word_chars > 10 * n_words",
        good="word_chars > 4 * n_words AND word_chars < 6.5 * n_words",
    ),
    Rule(
        "sentences",
        bad="n_words > 60 * (n_sentences + 1)",
        good="n_words > 4 * n_sentences AND n_words < 40 * n_sentences",
    ),
    Rule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_phrases", bad="n_repeat_words > 0.4 * n_words"),
    Rule("vocabulary", bad="n_words >= 30 AND n_distinct_words < 2.5 * sqrt(n_words)"),
)


@dataclasses.dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model parameters estimated by EM.

    Attributes:
        shares: The class priors (bad, good).
        vote_rates: The probability of each vote, indexed by class (bad, good), rule and vote + 1.
    """

    shares: np.ndarray
    vote_rates: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each rule, excluding abstentions."""
        bad, good = self.shares[:, None, None] * self.vote_rates
        correct = bad[:, BAD + 1] + good[:, GOOD + 1]
        incorrect = bad[:, GOOD + 1] + good[:, BAD + 1]
        return correct / (correct + incorrect)

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a text is good, given its array of votes."""
        log_ratios = np.log(self.vote_rates[1] / self.vote_rates[0]).tolist()
        log_odds = lit(float(np.log(self.shares[1] / self.shares[0])))
        for rule_index, rule_log_ratios in enumerate(log_ratios):
            log_odds += get(lit(rule_log_ratios), votes[rule_index] + 1)
        return 1 / (1 + exp(-log_odds))


def apply_labeling_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each row's ``doc_id``, ``text_stats`` counts and array of rule ``votes``."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"there must be 1 to {MAX_RULES} rules")
    stats = with_struct_fields(docs, text_stats(text_or_empty()), "doc_id")
    return stats.withColumn("votes", array(*(rule.vote() for rule in rules)))


def fit_label_model(doc_votes: DataFrame, n_rules: int) -> LabelModel:
    """Fit the label model to the ``votes`` of all rows using EM.

    Posteriors are initialized so that each bad vote halves a text's probability of being good.
    This also determines which of the two latent classes represents good texts.
    """
    pattern_counts = sorted(doc_votes.groupBy("votes").count().collect())
    counts = np.array([count for _, count in pattern_counts], float)
    votes = np.array([pattern for pattern, _ in pattern_counts], int).reshape(
        -1, n_rules
    )
    one_hot_votes = np.eye(3)[votes + 1]
    p_good = 0.5 ** (votes == BAD).sum(axis=1)
    for _ in range(_MAX_ITERATIONS):
        weights = np.stack([1 - p_good, p_good]) * counts
        priors = _smoothed_proportions(weights.sum(axis=1))
        vote_rates = _smoothed_proportions(
            np.einsum("cp,prv->crv", weights, one_hot_votes)
        )
        joint = priors[:, None] * np.einsum(
            "crv,prv->cpr", vote_rates, one_hot_votes
        ).prod(axis=2)
        prev_p_good = p_good
        p_good = joint[1] / joint.sum(axis=0)
        if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
            break
    return LabelModel(priors, vote_rates)


def classify_by_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Run ``apply_labeling_rules`` and add ``quality_probability``, ``base_failed`` and ``kept``.

    A text fails the base check if it has too few words (including null and empty texts) or too many
    repeated words. Other texts are kept if their probability is at least ``min_probability``. Every
    row is classified and used in the fit, including duplicates and rows with a null id. Other
    columns are ignored, and empty input gives an empty result. Texts are read once, in full, and
    never shuffled.
    """
    doc_votes = store(apply_labeling_rules(docs, rules))
    probability = fit_label_model(doc_votes, len(rules)).probability(col("votes"))
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    scored = doc_votes.withColumns(
        {"quality_probability": probability, "base_failed": base_failed}
    )
    return scored.withColumn(
        "kept", ~base_failed & (col("quality_probability") >= min_probability)
    )


def _smoothed_proportions(counts: np.ndarray) -> np.ndarray:
    smoothed = counts + _PSEUDO_COUNT
    return smoothed / smoothed.sum(axis=-1, keepdims=True)
