"""Quality filtering by weak supervision.

Each rule votes for or against a document, or abstains. Expectation-maximisation estimates each
rule's accuracy on good and bad documents from the agreement between rules, without any labels
(Dawid and Skene, 1979). A document is kept if its posterior probability of being good is at least
0.5, so failing a single rule does not automatically reject it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.blocks import lists_to_matrix
from starmart.llm.corpus import read_corpus
from starmart.llm.networks import sigmoid
from starmart.llm.text_statistics import STATISTICS, text_statistics
from starmart.storage.scratch import materialize

# The model is fitted on the counts of the distinct vote patterns, of which there are at most 3^12.
MAX_RULES = 12
# Hard filter: matching documents are rejected regardless of the votes.
BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

# Priors, and their weight as a fraction of the corpus. They prevent the model from fitting a
# spurious class of bad documents in a corpus that has none.
_PRIOR_WEIGHT = 0.02
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ACCURACY_ON_GOOD = 0.95
_PRIOR_ACCURACY_ON_BAD = 0.6


@dataclass(frozen=True)
class Rule:
    """Two SQL conditions on the text statistics. The rule abstains where neither holds."""

    name: str
    good: str
    bad: str

    @property
    def vote(self) -> Column:
        """The rule's vote: 1 for good, -1 for bad, or 0 to abstain."""
        cases = (
            f"WHEN n_words = 0 THEN 0 WHEN {self.bad} THEN -1 WHEN {self.good} THEN 1"
        )
        return F.expr(f"CASE {cases} ELSE 0 END")


# Rules tolerate a few atypical words or characters, such as a phone number, before voting bad.
RULES = (
    Rule("symbols", "n_symbols <= 0.1 * n_words", "n_symbols - 3 > 0.25 * n_words"),
    Rule(
        "capitals",
        "n_upper_words <= 0.2 * n_words",
        "n_upper_words - 3 > 0.4 * n_words",
    ),
    Rule(
        "letters",
        "n_letter_words >= 0.85 * n_words",
        "n_letter_words + 3 < 0.7 * n_words",
    ),
    Rule(
        "plain_words",
        "n_plain_words >= 0.8 * n_words",
        "n_plain_words + 3 < 0.65 * n_words",
    ),
    Rule(
        "function_words",
        "n_short_words >= 0.2 * n_words",
        "n_short_words + 1 < 0.08 * n_words",
    ),
    Rule(
        "word_length",
        "word_chars BETWEEN 3 * n_words AND 7 * n_words",
        "word_chars NOT BETWEEN 2 * n_words AND 12 * n_words",
    ),
    Rule("echoes", "n_echo_words <= 0.1 * n_words", "n_echo_words > 0.3 * n_words"),
    Rule(
        "passages", "n_repeat_words <= 0.1 * n_words", "n_repeat_words > 0.5 * n_words"
    ),
    Rule(
        "lines",
        "n_lines > 2 AND n_dup_lines <= 0.2 * n_lines",
        "n_dup_lines > 0.6 * n_lines",
    ),
    Rule(
        "sentences",
        "n_sentence_lines >= 0.6 * n_lines",
        "n_sentence_lines < 0.25 * n_lines",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's per-class accuracy, excluding abstentions."""

    rules: Sequence[Rule]
    good_share: float
    right_on_good: np.ndarray
    right_on_bad: np.ndarray

    @classmethod
    def estimate(
        cls, rules: Sequence[Rule], votes: np.ndarray, counts: np.ndarray
    ) -> Self:
        """Run expectation-maximisation on vote patterns and their document counts."""
        frequencies = counts / max(counts.sum(), 1)
        pos_votes, neg_votes = votes > 0, votes < 0

        def estimate_accuracy(
            weights: np.ndarray, correct: np.ndarray, prior: float
        ) -> np.ndarray:
            coverage = weights @ (votes != 0)
            return (weights @ correct + _PRIOR_WEIGHT * prior) / (
                coverage + _PRIOR_WEIGHT
            )

        priors = np.outer(
            [_PRIOR_ACCURACY_ON_GOOD, _PRIOR_ACCURACY_ON_BAD], np.ones(len(rules))
        )
        model = cls(rules, _PRIOR_GOOD_SHARE, *priors)
        p_good = np.zeros(len(votes))
        for _ in range(1000):
            bias, pos_weights, neg_weights = model._log_odds()
            prev_p_good = p_good
            p_good = sigmoid(bias + pos_votes @ pos_weights + neg_votes @ neg_weights)
            if np.allclose(p_good, prev_p_good, rtol=0, atol=1e-9):
                break
            model = cls(
                rules,
                (frequencies @ p_good + _PRIOR_WEIGHT * _PRIOR_GOOD_SHARE)
                / (1 + _PRIOR_WEIGHT),
                estimate_accuracy(
                    frequencies * p_good, pos_votes, _PRIOR_ACCURACY_ON_GOOD
                ),
                estimate_accuracy(
                    frequencies * (1 - p_good), neg_votes, _PRIOR_ACCURACY_ON_BAD
                ),
            )
        return model

    @property
    def posterior(self) -> Column:
        """The probability that a document is good, given its text statistics."""
        bias, pos_weights, neg_weights = self._log_odds()
        evidence = (
            F.lit([neg_weight, 0.0, pos_weight])[rule.vote + 1]
            for rule, pos_weight, neg_weight in zip(
                self.rules, pos_weights.tolist(), neg_weights.tolist()
            )
        )
        return 1 / (1 + F.exp(-sum(evidence, F.lit(float(bias)))))

    def _log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of good, and each rule's positive and negative vote weights."""
        return (
            np.log(self.good_share / (1 - self.good_share)),
            np.log(self.right_on_good / (1 - self.right_on_bad)),
            np.log((1 - self.right_on_good) / self.right_on_bad),
        )


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the ``STATISTICS`` columns for each full text. All are zero for null or blank text.

    All rows, including duplicates, and all other columns are preserved. Existing columns with the
    same names are replaced.
    """
    stats_df = docs.withColumn("n_words", text_statistics(docs.sparkSession, text_col))
    return stats_df.withColumns({name: F.col("n_words")[name] for name in STATISTICS})


def fit_label_model(stats_df: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate rule accuracies from the votes on all rows. Empty input yields the priors."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"between 1 and {MAX_RULES} rules can vote")
    votes = F.array(*(rule.vote for rule in rules)).alias("votes")
    patterns = stats_df.groupBy(votes).count().toArrow()
    vote_matrix = lists_to_matrix(patterns["votes"], len(rules))
    order = np.lexsort(vote_matrix.T)
    return LabelModel.estimate(
        rules, vote_matrix[order], patterns["count"].to_numpy()[order]
    )


def with_verdict(stats_df: DataFrame, model: LabelModel) -> DataFrame:
    """Add or replace ``base_failed``, ``posterior`` and ``kept``. A posterior of 0.5 passes."""
    quality_cols = {
        "base_failed": F.expr(BASE_FAILURE_CONDITION),
        "posterior": model.posterior,
    }
    keep_condition = F.expr("NOT base_failed AND posterior >= 0.5")
    return stats_df.withColumns(quality_cols).withColumn("kept", keep_condition)


def filter_by_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows whose ``text`` passes the quality filter, with their columns unchanged.

    The texts are read twice, to fit and to filter, and never shuffled. Null and blank texts are
    dropped, and duplicate rows are either all kept or all dropped.
    """
    stats_df = with_statistics(docs.select("text", F.struct("*").alias("row")))
    scored_df = with_verdict(stats_df, fit_label_model(stats_df, rules))
    return scored_df.filter("kept").select("row.*")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts, filter decision, posterior and failed rules."""
    docs = read_corpus(spark, data_dir, "documents")
    stats_df = materialize(with_statistics(docs).select("doc_id", *STATISTICS))
    failed_rules = F.array_compact(
        F.array(*(F.when(rule.vote < 0, rule.name) for rule in RULES))
    )
    return with_verdict(stats_df, fit_label_model(stats_df)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "posterior",
        F.array_join(failed_rules, ",").alias("rules_against"),
    )
