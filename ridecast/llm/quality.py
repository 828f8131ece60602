"""Quality filtering by weak supervision: heuristic rules vote, weighted by accuracies estimated from the corpus.

No labels are used. Expectation-maximisation (EM) estimates each rule's accuracy on good and on bad documents
from the agreement between rules, so a single negative vote from an unreliable rule does not reject a document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, get, lit, when

from ridecast.llm.tables import transform_preserving_columns
from ridecast.llm.text_signals import with_text_signals

# The model is fitted on vote pattern counts, and there can be up to 3**MAX_RULES distinct patterns.
MAX_RULES = 12

# Priors for the rule accuracies and the share of good documents, and their pseudo-count in documents.
_PRIOR_ACCURACY_ON_GOOD = 0.95
_PRIOR_ACCURACY_ON_BAD = 0.5
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_DOCUMENTS = 20


@dataclass(frozen=True)
class Rule:
    """A labelling function on ``measure``, a SQL expression over the text signals.

    Votes 1 inside ``good`` and -1 outside ``tolerable``. Abstains (0) in between or when the measure is null.
    """

    name: str
    measure: str
    good: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        value = expr(self.measure)
        return (
            when(value.between(*self.good), 1)
            .when(~value.between(*self.tolerable), -1)
            .otherwise(0)
        )


RULES = (
    Rule(
        "symbols", "try_divide(n_symbols, n_words)", good=(0, 0.02), tolerable=(0, 0.1)
    ),
    Rule(
        "letters",
        "try_divide(n_letters, word_chars)",
        good=(0.9, 1),
        tolerable=(0.75, 1),
    ),
    Rule(
        "capitals",
        "try_divide(n_capitals, n_letters)",
        good=(0, 0.15),
        tolerable=(0, 0.4),
    ),
    Rule(
        "word_length",
        "try_divide(word_chars, n_words)",
        good=(3.5, 9),
        tolerable=(2.5, 12),
    ),
    Rule(
        "lettered_words",
        "try_divide(n_lettered_words, n_words)",
        good=(0.92, 1),
        tolerable=(0.75, 1),
    ),
    Rule(
        "plain_words",
        "try_divide(n_plain_words, n_words)",
        good=(0.68, 1),
        tolerable=(0.55, 1),
    ),
    Rule(
        "function_words",
        "IF(n_words >= 30, n_short_words / n_words, NULL)",
        good=(0.12, 0.7),
        tolerable=(0.05, 0.9),
    ),
    Rule(
        "ended_lines",
        "try_divide(n_ended_lines, n_lines)",
        good=(0.75, 1),
        tolerable=(0.25, 1),
    ),
    Rule(
        "repeated_lines",
        "try_divide(n_dup_lines, n_lines)",
        good=(0, 0.1),
        tolerable=(0, 0.3),
    ),
    Rule(
        "repeated_phrases",
        "try_divide(n_repeat_words, n_words)",
        good=(0, 0.05),
        tolerable=(0, 0.2),
    ),
    Rule(
        "echoed_words",
        "try_divide(n_echo_words, n_words)",
        good=(0, 0.05),
        tolerable=(0, 0.2),
    ),
)


@dataclass(frozen=True)
class RuleModel:
    """A label model: the share of good documents, and each rule's accuracy on good and on bad documents."""

    rules: Sequence[Rule]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of a good document and each rule's positive and negative vote weights.

        Weights are log-likelihood ratios. A rule that does worse than chance is ignored rather than inverted.
        """
        pos_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        neg_weights = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            pos_weights.clip(min=0),
            neg_weights.clip(max=0),
        )


def fit_rule_model(signals: DataFrame, rules: Sequence[Rule] = RULES) -> RuleModel:
    """Estimate the rules' accuracies from their votes on all rows of ``with_text_signals``."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"At most {MAX_RULES} rules can vote.")
    patterns = signals.groupBy(_votes(rules).alias("votes")).count().toArrow()
    votes = (
        patterns["votes"].combine_chunks().flatten().to_numpy().reshape(-1, len(rules))
    )
    return estimate_accuracies(rules, votes, patterns["count"].to_numpy())


def estimate_accuracies(
    rules: Sequence[Rule],
    votes: np.ndarray,
    doc_counts: np.ndarray,
    max_iter: int = 500,
) -> RuleModel:
    """Fit a model by EM from patterns of ``votes`` (1, -1 or 0) and the number of documents with each pattern."""
    pos_votes = (votes > 0).astype(float)
    neg_votes = (votes < 0).astype(float)
    has_voted = pos_votes + neg_votes

    def m_step(good_counts: np.ndarray, bad_counts: np.ndarray) -> RuleModel:
        return RuleModel(
            rules,
            _smooth_rate(
                good_counts.sum(),
                good_counts.sum() + bad_counts.sum(),
                _PRIOR_GOOD_SHARE,
            ),
            _smooth_rate(
                good_counts @ pos_votes,
                good_counts @ has_voted,
                _PRIOR_ACCURACY_ON_GOOD,
            ),
            _smooth_rate(
                bad_counts @ neg_votes, bad_counts @ has_voted, _PRIOR_ACCURACY_ON_BAD
            ),
        )

    posterior = np.zeros(len(votes))
    model = m_step(posterior, posterior)
    for _ in range(max_iter):
        prior, pos_weights, neg_weights = model.evidence()
        log_odds = prior + pos_votes @ pos_weights + neg_votes @ neg_weights
        prev_posterior = posterior
        posterior = 1 / (1 + np.exp(-log_odds))
        if np.allclose(posterior, prev_posterior, rtol=0, atol=1e-9):
            break
        model = m_step(doc_counts * posterior, doc_counts * (1 - posterior))
    return model


def with_quality(
    signals: DataFrame,
    model: RuleModel,
    threshold: float = 0.5,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Add ``votes``, the posterior probability ``quality``, ``base_failed`` and ``kept`` to ``with_text_signals``.

    A text fails the base check if it has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of
    them are in repeated phrases. Otherwise it is kept if its quality is at least ``threshold``.

    Null and empty texts therefore fail, and long texts are not truncated. Each row is scored and counted in the
    fit independently, regardless of its id. Existing output columns are overwritten and others are preserved.
    Empty input produces empty output.
    """
    prior, pos_weights, neg_weights = model.evidence()
    log_odds = lit(prior)
    for rule_idx, (pos_weight, neg_weight) in enumerate(
        zip(pos_weights.tolist(), neg_weights.tolist())
    ):
        log_odds += get(lit([neg_weight, 0.0, pos_weight]), col("votes")[rule_idx] + 1)
    exceeds_repeat_limit = 100 * col("n_repeat_words") > max_repeat_percent * col(
        "n_words"
    )
    return (
        signals.withColumn("votes", _votes(model.rules))
        .withColumn("quality", 1 / (1 + exp(-log_odds)))
        .withColumn("base_failed", (col("n_words") < min_words) | exceeds_repeat_limit)
        .withColumn("kept", ~col("base_failed") & (col("quality") >= threshold))
    )


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, **options: float
) -> DataFrame:
    """Fit a model to ``docs`` and return the rows that ``with_quality`` keeps, with their columns unchanged.

    The texts are scanned twice to avoid materializing or shuffling them.
    """
    model = fit_rule_model(with_text_signals(docs.select("text")), rules)
    return transform_preserving_columns(
        docs,
        lambda df: with_quality(with_text_signals(df), model, **options).filter("kept"),
    )


def _votes(rules: Sequence[Rule]) -> Column:
    return array(*(rule.vote() for rule in rules))


def _smooth_rate(successes: np.ndarray, trials: np.ndarray, prior: float) -> np.ndarray:
    return (successes + _PRIOR_DOCUMENTS * prior) / (trials + _PRIOR_DOCUMENTS)
