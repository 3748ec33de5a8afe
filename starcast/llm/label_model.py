"""Label model that estimates rule reliability from votes, without ground-truth labels.

Each document has a latent class, good or bad, and votes are conditionally independent given that
class. Each rule has its own per-class probabilities of voting for, voting against or abstaining
(Dawid and Skene, 1979), so abstentions are informative even for a rule that only votes against.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit

AGAINST, ABSTAIN, FOR = VOTES = (-1, 0, 1)

# Prior vote probabilities for bad documents (row 0) and good documents (row 1). The prior keeps
# the classes separated when the corpus contains only one of them.
_PRIOR_VOTE_PROBS = np.array([[0.45, 0.50, 0.05], [0.01, 0.54, 0.45]])
# The prior's pseudo-count is this fraction of the corpus size, plus one.
_PRIOR_SHARE = 0.01


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model of rule votes.

    ``good_share`` is the fraction of good documents, and ``chances[rule, is_good, vote + 1]``
    is the probability of a rule's vote given the class.
    """

    good_share: float
    chances: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        max_iter: int = 500,
        tolerance: float = 1e-9,
    ) -> LabelModel:
        """Fit the model by expectation-maximisation (EM).

        Args:
            votes: Matrix with one row per vote pattern and one column per rule.
            counts: Number of documents with each pattern.
            max_iter: Maximum number of EM iterations.
            tolerance: Convergence threshold on the largest change in any vote probability.
        """
        one_hot_votes = (votes[:, :, None] == np.array(VOTES)).astype(float)
        pseudo_count = 1 + _PRIOR_SHARE * counts.sum()
        model = cls(0.5, np.tile(_PRIOR_VOTE_PROBS, (votes.shape[1], 1, 1)))
        for _ in range(max_iter):
            log_odds = model.bias + np.einsum("prv,rv->p", one_hot_votes, model.weights)
            good_counts = counts / (1 + np.exp(-log_odds))
            vote_counts = np.einsum(
                "cp,prv->rcv",
                np.stack([counts - good_counts, good_counts]),
                one_hot_votes,
            )
            vote_counts += pseudo_count * _PRIOR_VOTE_PROBS
            good_share = (good_counts.sum() + pseudo_count) / (
                counts.sum() + 2 * pseudo_count
            )
            prev_model = model
            model = cls(
                good_share, vote_counts / vote_counts.sum(axis=2, keepdims=True)
            )
            if np.abs(model.chances - prev_model.chances).max() < tolerance:
                break
        return model

    @property
    def bias(self) -> float:
        """The prior log-odds that a document is good."""
        return float(np.log(self.good_share / (1 - self.good_share)))

    @property
    def weights(self) -> np.ndarray:
        """The log-likelihood ratio (good vs. bad) for each rule and vote."""
        return np.log(self.chances[:, 1] / self.chances[:, 0])

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each rule, excluding abstentions."""
        joint = self.chances * np.array([1 - self.good_share, self.good_share])[:, None]
        correct = joint[:, 0, AGAINST + 1] + joint[:, 1, FOR + 1]
        return correct / (correct + joint[:, 0, FOR + 1] + joint[:, 1, AGAINST + 1])

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given one vote per rule."""
        rule_weights = enumerate(self.weights.tolist())
        log_odds = sum(
            (lit(weights)[votes[rule] + 1] for rule, weights in rule_weights),
            lit(self.bias),
        )
        return 1 / (1 + exp(-log_odds))
