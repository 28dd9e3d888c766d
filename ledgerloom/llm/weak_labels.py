"""A weak supervision label model that estimates the accuracy of noisy labellers from their agreement alone.

Labellers vote +1 or -1, or abstain with 0. Each has its own accuracy and is assumed to be conditionally independent of
the others. Accuracies are estimated by expectation-maximisation (Dawid and Skene, 1979).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit

# Bounds the data collected to the driver for fitting: n labellers produce up to 3 ** n vote patterns.
MAX_LABELLERS = 14
# Pseudo-count and accuracy of the prior on each labeller, which stabilises estimates for labellers that rarely vote.
PRIOR_VOTES, PRIOR_ACCURACY = 10, 0.8
MAX_ITERATIONS, TOLERANCE = 200, 1e-8


@dataclass(frozen=True)
class LabelModel:
    """The positive class prior, and each labeller's accuracy when it does not abstain."""

    prior: float
    accuracies: Sequence[float]

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a row is positive, given its array of votes."""
        weighted_votes = (
            votes[i] * float(_logit(accuracy))
            for i, accuracy in enumerate(self.accuracies)
        )
        return 1 / (1 + exp(-sum(weighted_votes, lit(float(_logit(self.prior))))))


def fit_label_model(df: DataFrame, labeller_count: int) -> LabelModel:
    """Fit the model to the full ``votes`` column, after aggregating it in Spark to a count per vote pattern.

    Accuracies are clipped to at least 0.5, so a worse-than-chance labeller is ignored rather than inverted.
    """
    if not 0 < labeller_count <= MAX_LABELLERS:
        raise ValueError(f"There must be from 1 to {MAX_LABELLERS} labellers")
    patterns = sorted(df.groupBy("votes").count().collect())
    votes = np.array([pattern["votes"] for pattern in patterns]).reshape(
        -1, labeller_count
    )
    counts = np.array([pattern["count"] for pattern in patterns], float)
    prior = 0.5
    accuracies = np.full(labeller_count, PRIOR_ACCURACY)
    for _ in range(MAX_ITERATIONS):
        expected_positives = counts / (
            1 + np.exp(-(_logit(prior) + votes @ _logit(accuracies)))
        )
        expected_correct = expected_positives @ (votes > 0) + (
            counts - expected_positives
        ) @ (votes < 0)
        total_votes = counts @ (votes != 0)
        prev_accuracies = accuracies
        accuracies = (
            (expected_correct + PRIOR_VOTES * PRIOR_ACCURACY)
            / (total_votes + PRIOR_VOTES)
        ).clip(min=0.5)
        prior = (expected_positives.sum() + 1) / (counts.sum() + 2)
        if np.abs(accuracies - prev_accuracies).max() < TOLERANCE:
            break
    return LabelModel(float(prior), accuracies.tolist())


def _logit(probability: float | np.ndarray) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)
