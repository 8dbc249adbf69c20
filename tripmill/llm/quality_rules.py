"""Filter by quality rules under weak supervision, without labels.

Each rule votes for a document, against it, or abstains. Expectation-maximisation (Dawid and Skene,
1979) uses agreement between rules to estimate each rule's accuracy on good and on bad documents. A
document is then scored by its posterior probability, so one unreliable rule cannot reject it.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, get, lit

from tripmill.llm.documents import text_hash
from tripmill.llm.signals import compute_text_signals
from tripmill.llm.training import sigmoid
from tripmill.runtime import materialize

_LOG = logging.getLogger(__name__)

# The model is fitted from one count per vote pattern, and 12 rules have 531,441 patterns.
MAX_RULES = 12

# Prior pseudo-counts of (correct, incorrect) votes per rule, on good and on bad documents. Good
# documents rarely fail a rule, whereas a bad one may pass rules that check for other defects.
_PRIOR_ON_GOOD = (19.0, 1.0)
_PRIOR_ON_BAD = (2.0, 2.0)


@dataclass(frozen=True)
class QualityRule:
    """Tests `measure`, a SQL expression on text signals, against `good` and `bad` conditions."""

    name: str
    measure: str
    good: str
    bad: str
    min_words: int = 20

    def vote(self) -> Column:
        """Return 1 (good), -1 (bad) or 0 (abstain, e.g. on text too short for reliable ratios)."""
        return expr(f"""CASE
            WHEN n_words < {max(self.min_words, 1)} THEN 0
            WHEN {self.measure} {self.bad} THEN -1
            WHEN {self.measure} {self.good} THEN 1
            ELSE 0
        END""")


RULES = (
    QualityRule("symbols", "n_symbols / n_words", good="<= 0.02", bad="> 0.1"),
    QualityRule("letters", "n_letters / word_chars", good=">= 0.9", bad="< 0.75"),
    QualityRule("real_words", "n_letter_words / n_words", good=">= 0.9", bad="< 0.8"),
    QualityRule("capitals", "n_capitals / word_chars", good="<= 0.15", bad="> 0.4"),
    QualityRule(
        "exclamations", "n_exclamations / n_words", good="<= 0.05", bad="> 0.2"
    ),
    QualityRule(
        "repeated_phrases", "n_repeat_words / n_words", good="<= 0.2", bad="> 0.4"
    ),
    QualityRule("repeated_lines", "n_dup_lines / n_lines", good="<= 0.1", bad="> 0.3"),
    QualityRule(
        "one_word_dominates", "n_top_word / n_words", good="<= 0.12", bad="> 0.2"
    ),
    QualityRule(
        "function_words", "n_short_words / n_words", good=">= 0.15", bad="< 0.05"
    ),
    QualityRule("sentences", "n_stops / n_words", good=">= 0.02", bad="< 0.005"),
    QualityRule(
        "word_length",
        "word_chars / n_words",
        good="BETWEEN 3 AND 8",
        bad="NOT BETWEEN 2 AND 10",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The proportion of good documents, and each rule's accuracy on good and on bad documents."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def evidence(self) -> np.ndarray:
        """Return each rule's log-likelihood ratios for votes of -1, 0 and 1."""
        tpr = self.accuracy_on_good
        tnr = self.accuracy_on_bad
        return np.log(
            np.column_stack([(1 - tpr) / tnr, np.ones(len(tpr)), tpr / (1 - tnr)])
        )

    def prior_odds(self) -> float:
        return float(np.log(self.good_share / (1 - self.good_share)))

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_ratios_by_rule = enumerate(self.evidence().tolist())
        terms = (
            get(lit(log_ratios), votes[i] + 1) for i, log_ratios in log_ratios_by_rule
        )
        return sigmoid(sum(terms, lit(self.prior_odds())))


def fit_label_model(
    votes_df: DataFrame, n_rules: int, tolerance: float = 1e-8, max_steps: int = 1000
) -> LabelModel:
    """Estimate rule accuracies from the `votes` of all rows, initializing EM with a strict filter.

    Rows on which all rules abstain are ignored. If no rows remain, the result is the prior.
    """
    if not 0 < n_rules <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    patterns = (
        votes_df.filter("exists(votes, vote -> vote != 0)")
        .groupBy("votes")
        .count()
        .toArrow()
    )
    votes = patterns["votes"].combine_chunks().flatten().to_numpy().reshape(-1, n_rules)
    order = np.lexsort(votes.T)
    votes, counts = votes[order], patterns["count"].to_numpy()[order]

    def estimate_accuracy(
        weights: np.ndarray, correct_vote: int, prior: tuple[float, float]
    ) -> np.ndarray:
        return (weights @ (votes == correct_vote) + prior[0]) / (
            weights @ (votes != 0) + sum(prior)
        )

    p_good = 0.5 ** np.sum(votes < 0, axis=1)
    for _ in range(max_steps):
        model = LabelModel(
            (counts @ p_good + 1) / (counts.sum() + 2),
            estimate_accuracy(counts * p_good, 1, _PRIOR_ON_GOOD),
            estimate_accuracy(counts * (1 - p_good), -1, _PRIOR_ON_BAD),
        )
        logits = model.prior_odds() + model.evidence()[
            np.arange(n_rules), votes + 1
        ].sum(axis=1)
        prev_p_good = p_good
        p_good = 1 / (1 + np.exp(-logits))
        if np.all(np.abs(p_good - prev_p_good) < tolerance):
            return model
    _LOG.warning("the accuracies of the rules still moved after %d steps", max_steps)
    return model


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    threshold: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return each row's `doc_id`, `text_hash`, signals, `votes`, `quality`, `base_failed`, `kept`.

    `base_failed` flags texts shorter than `min_words`, or with more than `max_repeat_percent` of
    their words in repeated phrases. The rest are kept if their posterior `quality` is at least
    `threshold`.

    Null and empty texts have all signals 0 and fail. Duplicate rows each count and get identical
    results, null ids pass through, other columns are ignored, and empty input gives empty output.
    """
    signals_df = materialize(compute_text_signals(docs, "doc_id", text_hash()))
    votes_df = signals_df.withColumn("votes", array(*(rule.vote() for rule in rules)))
    quality = fit_label_model(votes_df, len(rules)).probability(col("votes"))
    failed_sql = f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    scored_df = votes_df.withColumns(
        {"quality": quality, "base_failed": expr(failed_sql)}
    )
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= threshold)
    )
