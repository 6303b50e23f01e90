"""Document quality scoring with weak supervision, instead of requiring every rule to pass.

Each rule votes good or bad, or abstains. Expectation-maximisation estimates each rule's accuracy on
good and bad documents from the agreement between rules, without labels (Dawid and Skene, "Maximum
Likelihood Estimation of Observer Error-Rates Using the EM Algorithm", 1979). A document's votes
then give the posterior probability that it is good.

Text signals are computed twice, for fitting and for scoring. Storing them would save a pass, but
joining them back would shuffle the whole corpus; this way only vote pattern counts are shuffled.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, struct, try_divide, when

from genotally.errors import InputError
from genotally.llm.columns import unique_column_name
from genotally.llm.text_signals import SIGNALS, text_signals

MAX_RULES = 12
"""Fitting collects one count per vote pattern to the driver, so at most 3 ** MAX_RULES rows."""

_MIN_WORDS = 20
_MAX_REPEAT_PERCENT = 30
# Pseudocount used to smooth every estimate. It only matters for small corpora.
_PRIOR_DOCUMENTS = 4
_PRIOR_ACCURACY = 0.7
_MAX_STEPS = 1000
_CONVERGENCE_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each rule's accuracy on good and bad ones."""

    good_share: float
    accuracies: dict[str, tuple[float, float]]

    def probability(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its struct of votes."""
        log_odds = lit(math.log(self.good_share / (1 - self.good_share)))
        for rule, (sensitivity, specificity) in self.accuracies.items():
            pos_weight = math.log(sensitivity / (1 - specificity))
            neg_weight = math.log((1 - sensitivity) / specificity)
            log_odds += (
                when(votes[rule], pos_weight)
                .when(~votes[rule], neg_weight)
                .otherwise(0.0)
            )
        return 1 / (1 + exp(-log_odds))


def vote(is_good: Column, is_bad: Column) -> Column:
    """Build a rule's vote: false if `is_bad`, else true if `is_good`, else null (abstain)."""
    return when(is_bad, False).when(is_good, True)


def prose_rules() -> dict[str, Column]:
    """Return rules over the `text_signals.SIGNALS` columns, for prose in space-delimited scripts."""

    def vote_max_ratio(
        signal: str, good_max: float, bad_above: float, denominator: str = "n_words"
    ) -> Column:
        return vote(
            try_divide(signal, denominator) <= good_max,
            try_divide(signal, denominator) > bad_above,
        )

    def vote_min_ratio(signal: str, good_min: float, bad_below: float) -> Column:
        return vote(
            try_divide(signal, "n_words") >= good_min,
            try_divide(signal, "n_words") < bad_below,
        )

    word_length = try_divide("word_chars", "n_words")
    return {
        "length": vote(col("n_words") >= 50, col("n_words") < _MIN_WORDS),
        "word_length": vote(word_length.between(4, 8), ~word_length.between(3, 10)),
        "symbols": vote_max_ratio("n_symbols", 0.02, 0.1),
        "capitals": vote_max_ratio("n_upper_words", 0.1, 0.3),
        "echoes": vote_max_ratio("n_echo_words", 0.05, 0.15),
        "repeated_passages": vote_max_ratio("n_repeat_words", 0.05, 0.2),
        "repeated_lines": vote_max_ratio(
            "n_dup_lines", 0.1, 0.3, denominator="n_lines"
        ),
        "letters": vote_min_ratio("n_letter_words", 0.95, 0.8),
        "plain_words": vote_min_ratio("n_plain_words", 0.85, 0.7),
        "function_words": vote_min_ratio("n_short_words", 0.15, 0.05),
    }


def score_quality(
    documents: DataFrame,
    rules: Mapping[str, Column] | None = None,
    min_probability: float = 0.5,
) -> tuple[DataFrame, LabelModel]:
    """Fit a label model on the signals of every full `text`; return the scored rows and the model.

    Adds the columns in `text_signals.SIGNALS`, the struct `votes`, `p_good`, `base_failed` (under
    20 words, or over 30 percent of them in repeated windows) and `kept` (not `base_failed`, and
    `p_good` at least `min_probability`). `rules` defaults to `prose_rules`.

    A null or empty text has no words and fails the base check. Duplicate rows are all counted and
    get the same result. `doc_id` may be null. Empty input gives empty output.
    """
    rules = prose_rules() if rules is None else rules
    signals_col = unique_column_name(documents, "signals")
    with_votes = (
        documents.withColumn(signals_col, text_signals("text"))
        .withColumns({name: col(signals_col)[name] for name in SIGNALS})
        .drop(signals_col)
        .withColumn(
            "votes", struct(*(rule.alias(name) for name, rule in rules.items()))
        )
    )
    model = fit_label_model(with_votes.select("votes", lit(1).alias("count")))
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < _MIN_WORDS) | (
        100 * n_repeat_words > _MAX_REPEAT_PERCENT * n_words
    )
    scored = (
        with_votes.withColumn("p_good", model.probability(col("votes")))
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~col("base_failed") & (col("p_good") >= min_probability))
    )
    return scored, model


def fit_label_model(vote_counts: DataFrame) -> LabelModel:
    """Estimate rule accuracies from `votes` structs, each weighted by its document `count`.

    Vote pattern counts are sufficient statistics, so one aggregation serves all EM iterations.
    """
    rules = vote_counts.schema["votes"].dataType.names
    if not 1 <= len(rules) <= MAX_RULES:
        raise InputError(f"Give between 1 and {MAX_RULES} rules")
    patterns = (
        vote_counts.groupBy("votes")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .flatten()
    )
    sort_keys = [(name, "ascending") for name in patterns.column_names]
    *vote_cols, counts = patterns.sort_by(sort_keys).columns
    pos_votes = np.column_stack([votes.fill_null(False) for votes in vote_cols]).astype(
        float
    )
    neg_votes = 1 - np.column_stack(
        [votes.fill_null(True) for votes in vote_cols]
    ).astype(float)
    counts = counts.to_numpy()

    def estimate_rate(successes: np.ndarray, total: np.ndarray) -> np.ndarray:
        return (successes + _PRIOR_DOCUMENTS * _PRIOR_ACCURACY) / (
            total + _PRIOR_DOCUMENTS
        )

    # Initialize by halving a document's probability for each negative vote.
    p_good = 0.5 ** neg_votes.sum(axis=1)
    for _ in range(_MAX_STEPS):
        n_good = counts * p_good
        n_bad = counts * (1 - p_good)
        good_share = estimate_rate(n_good.sum(), counts.sum())
        sensitivity = estimate_rate(
            n_good @ pos_votes, n_good @ (pos_votes + neg_votes)
        )
        # Clamp so that a rule can be uninformative, but its votes are never inverted.
        specificity = np.maximum(
            estimate_rate(n_bad @ neg_votes, n_bad @ (pos_votes + neg_votes)),
            1 - sensitivity,
        )
        log_ratio = pos_votes @ np.log(sensitivity / (1 - specificity))
        log_ratio += neg_votes @ np.log((1 - sensitivity) / specificity)
        prev_p_good = p_good
        p_good = good_share / (good_share + (1 - good_share) * np.exp(-log_ratio))
        if np.abs(p_good - prev_p_good).max(initial=0) < _CONVERGENCE_TOLERANCE:
            break
    return LabelModel(
        float(good_share),
        dict(zip(rules, zip(sensitivity.tolist(), specificity.tolist()))),
    )
