"""Quality filtering by weak supervision: rules act as labelling functions, weighted according to their agreement.

Each rule labels a document good or bad, or abstains. The model gives each rule separate accuracies on good and
bad documents, and assumes the rules are conditionally independent given the class (Dawid and Skene, 1979).
Expectation-maximisation estimates the accuracies without labelled data. Documents are then classified by their
posterior probability of being good, so a single misfiring rule does not reject a document.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    exp,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from flockwise.functions.columns import column, columns
from flockwise.llm.quality_signals import measure_texts
from flockwise.llm.steps import settled
from flockwise.operators.joins import salted_join
from flockwise.runtime import collect_at_most

ALWAYS_FALSE_SQL = "false"
MAX_VOTE_PATTERNS = 1_000_000
MAX_ITERATIONS = 500
TOLERANCE = 1e-9
# Prior for each class: a pseudo-count of documents, and the assumed accuracy of each rule on them.
# This stabilises the estimates on small tables and prevents label switching.
PRIOR_DOCUMENT_COUNT = 10
PRIOR_ACCURACY = 0.9
# Lower bound on the probability of any vote in either class, so that no single rule is decisive.
MIN_VOTE_PROBABILITY = 1e-3
# Hard filter: texts that are too short to score or highly repetitive are rejected regardless of the votes.
BASE_FAILURE_SQL = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


@dataclass(frozen=True)
class Rule:
    """A labelling function that votes bad if the SQL condition ``bad`` holds, else good if ``good`` holds, else abstains."""

    name: str
    bad: str = ALWAYS_FALSE_SQL
    good: str = ALWAYS_FALSE_SQL

    def vote(self) -> Column:
        """Return -1 for bad, 1 for good and 0 for abstain. A null condition is treated as false."""
        return when(expr(self.bad), -1).when(expr(self.good), 1).otherwise(0)

    def assumed_chances(self, true_label: int) -> list[float]:
        """Return the prior probabilities of the votes -1, 0 and 1 for a document of class ``true_label``."""
        bad_prob, good_prob = (
            (condition != ALWAYS_FALSE_SQL)
            * (PRIOR_ACCURACY if vote == true_label else 1 - PRIOR_ACCURACY)
            / 2
            for vote, condition in ((-1, self.bad), (1, self.good))
        )
        return [bad_prob, 1 - bad_prob - good_prob, good_prob]


# In shorter texts, a single number or missing full stop could push a ratio past its threshold.
IS_LONG_SQL = "n_words >= 50"
PROSE_RULES = (
    Rule("symbols", bad="n_symbols > 0.1 * n_words"),
    Rule("mark_runs", bad="n_mark_runs > 0.1 * n_words"),
    Rule("capitals", bad="n_capitals > 0.5 * n_letters"),
    Rule(
        "letterless_words",
        bad="n_letterless_words > 0.2 * n_words AND n_letterless_words > 5",
    ),
    Rule(
        "letters",
        bad=f"n_letters < 0.8 * word_chars AND {IS_LONG_SQL}",
        good="n_letters > 0.9 * word_chars",
    ),
    Rule("word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule(
        "function_words",
        bad=f"n_function_words < 2 AND {IS_LONG_SQL}",
        good="n_function_words >= 4",
    ),
    Rule(
        "sentence_lines",
        bad=f"n_sentence_lines < 0.3 * n_lines AND {IS_LONG_SQL}",
        good="n_sentence_lines > 0.7 * n_lines",
    ),
    Rule("duplicate_lines", bad="n_dup_lines > 0.3 * n_lines"),
    Rule("repeats", bad="n_repeat_words > 0.15 * n_words"),
    Rule("vocabulary", bad="n_distinct_words < 2 * sqrt(n_words) AND n_words >= 20"),
)


@dataclass(frozen=True)
class VoteModel:
    """A fitted label model: the rules, the prior of the good class, and the class-conditional vote probabilities.

    ``on_bad`` and ``on_good`` have one row per rule, with the probabilities of voting bad, abstaining and voting good.
    """

    rules: tuple[Rule, ...]
    good_share: float
    on_bad: np.ndarray
    on_good: np.ndarray

    @property
    def accuracies(self) -> dict[str, float]:
        """The estimated accuracy of each rule, excluding abstentions."""
        joint_bad = (1 - self.good_share) * self.on_bad
        joint_good = self.good_share * self.on_good
        correct = joint_bad[:, 0] + joint_good[:, 2]
        incorrect = joint_bad[:, 2] + joint_good[:, 0]
        return {
            rule.name: accuracy
            for rule, accuracy in zip(
                self.rules, (correct / (correct + incorrect)).tolist()
            )
        }

    def probability(self) -> Column:
        """Return the posterior probability that a row is good, given its quality signals."""
        weights = np.log(_likelihood_ratios(self.on_bad, self.on_good)).tolist()
        log_ratios = [
            lit(vote_weights)[rule.vote() + 1]
            for rule, vote_weights in zip(self.rules, weights)
        ]
        return 1 / (
            1
            + exp(
                -sum(log_ratios, lit(math.log(self.good_share / (1 - self.good_share))))
            )
        )

    def judge(self, signals_df: DataFrame, min_probability: float = 0.5) -> DataFrame:
        """Add the columns ``base_failed``, ``quality``, ``objections`` (names of the rules that voted bad) and ``kept``."""
        base_failed = expr(BASE_FAILURE_SQL)
        quality = self.probability()
        failed_rules = array_compact(
            array(*[when(rule.vote() < 0, rule.name) for rule in self.rules])
        )
        is_kept = ~base_failed & (quality >= min_probability)
        return signals_df.withColumns(
            {
                "base_failed": base_failed,
                "quality": quality,
                "objections": failed_rules,
                "kept": is_kept,
            }
        )


def fit_vote_model(
    signals_df: DataFrame, rules: Sequence[Rule] = PROSE_RULES
) -> VoteModel:
    """Estimate rule accuracies from all rows, using a single aggregation followed by EM on the driver.

    The likelihood depends only on the count of each vote pattern, and the number of patterns is bounded by
    the rules. EM is initialised by labelling documents with two or more bad votes as bad.
    """
    pattern_counts_df = signals_df.groupBy(
        array(*[rule.vote() for rule in rules]).alias("votes")
    ).count()
    rows = sorted(
        collect_at_most(pattern_counts_df, MAX_VOTE_PATTERNS, "patterns of votes")
    )
    votes = np.array([pattern for pattern, _ in rows], int).reshape(
        len(rows), len(rules)
    )
    counts = np.array([count for _, count in rows], float)

    def estimate_vote_probs(class_counts: np.ndarray, true_label: int) -> np.ndarray:
        observed_counts = np.array(
            [np.bincount(rule_votes + 1, class_counts, 3) for rule_votes in votes.T]
        )
        pseudo_counts = PRIOR_DOCUMENT_COUNT * np.array(
            [rule.assumed_chances(true_label) for rule in rules]
        )
        return np.maximum(
            (observed_counts + pseudo_counts)
            / (class_counts.sum() + PRIOR_DOCUMENT_COUNT),
            MIN_VOTE_PROBABILITY,
        )

    posterior = ((votes < 0).sum(axis=1) < 2).astype(float)
    for _ in range(MAX_ITERATIONS):
        probs_given_bad = estimate_vote_probs(counts * (1 - posterior), -1)
        probs_given_good = estimate_vote_probs(counts * posterior, 1)
        good_prior = (counts @ posterior + PRIOR_DOCUMENT_COUNT) / (
            counts.sum() + 2 * PRIOR_DOCUMENT_COUNT
        )
        ratios = _likelihood_ratios(probs_given_bad, probs_given_good)[
            np.arange(len(rules)), votes + 1
        ]
        odds = good_prior / (1 - good_prior) * ratios.prod(axis=1)
        previous_posterior = posterior
        posterior = odds / (1 + odds)
        if np.allclose(posterior, previous_posterior, rtol=0, atol=TOLERANCE):
            break
    return VoteModel(tuple(rules), float(good_prior), probs_given_bad, probs_given_good)


def judge_quality(
    documents: DataFrame,
    text_col: str = "text",
    rules: Sequence[Rule] = PROSE_RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Score every row, replacing its text with the columns added by ``measure_texts`` and ``VoteModel.judge``.

    The texts are scanned once, and the model is fitted on all rows that pass the hard filter (``BASE_FAILURE_SQL``).
    Rules may also reference other columns, and abstain where those are null. Null and empty texts fail the hard
    filter, ``min_probability`` is inclusive, and duplicate rows get the same result. Existing columns with the
    output names are overwritten. An empty input produces an empty result.
    """
    signals_df = settled(
        measure_texts(documents, text_col).drop(text_col), "text-counts"
    )
    return fit_vote_model(signals_df.filter(~expr(BASE_FAILURE_SQL)), rules).judge(
        signals_df, min_probability
    )


def drop_low_quality(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: Sequence[Rule] = PROSE_RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that pass ``judge_quality``, unchanged. Rules can only reference the text's quality signals.

    The join key combines the id with a hash of the text, so ids may be null or duplicated.
    """
    join_key = struct(
        column(id_col).alias("id"), xxhash64(column(text_col)).alias("digest")
    ).alias("key")
    scored_df = judge_quality(
        documents.select(join_key, column(text_col).alias("text")),
        "text",
        rules,
        min_probability,
    )
    keyed_df = documents.select(
        join_key, struct(*columns(documents.columns)).alias("row")
    )
    rejected_keys_df = scored_df.filter("NOT kept").select("key").distinct()
    return salted_join(keyed_df, rejected_keys_df, "key", "left_anti").select("row.*")


def _likelihood_ratios(
    probs_given_bad: np.ndarray, probs_given_good: np.ndarray
) -> np.ndarray:
    """Return P(vote | good) / P(vote | bad), floored at 1 for abstentions so that short texts are not penalised."""
    return np.maximum(probs_given_good / probs_given_bad, [0, 1, 0])
