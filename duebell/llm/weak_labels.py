"""Estimate the reliability of labelling rules from their votes alone (Dawid and Skene, 1979)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BAD, ABSTAIN, GOOD = -1, 0, 1
VOTES = (BAD, ABSTAIN, GOOD)


@dataclass(frozen=True)
class LabelModel:
    """Class priors, ``priors[class]``, and conditional vote probabilities, ``chances[rule, vote, class]``.

    Classes are ordered (bad, good), and votes follow the order of ``VOTES``.
    """

    priors: np.ndarray
    chances: np.ndarray

    @property
    def evidence(self) -> np.ndarray:
        """The log-likelihood ratio of good to bad for each rule and vote."""
        return np.log(self.chances[..., 1] / self.chances[..., 0])

    @property
    def prior_odds(self) -> float:
        """The prior log odds of the good class."""
        return float(np.log(self.priors[1] / self.priors[0]))

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each rule, excluding abstentions."""
        joint = self.chances * self.priors
        return (joint[:, 0, 0] + joint[:, 2, 1]) / joint[:, [0, 2]].sum(axis=(1, 2))


def fit_label_model(
    patterns: np.ndarray,
    counts: np.ndarray,
    vote_prior: np.ndarray,
    belief_share: float = 0.02,
    max_iter: int = 500,
) -> LabelModel:
    """Fit a label model by expectation-maximisation over distinct vote ``patterns``, weighted by ``counts``.

    ``vote_prior[rule, vote, class]`` is the initial estimate. It also acts as a prior weighted as ``belief_share`` of
    the documents, which anchors the classes so that a corpus with no bad documents is not split on an unrelated trait.
    """
    one_hot_votes = patterns[:, :, None] == np.array(VOTES)
    prior_weight = 1 + belief_share * counts.sum()
    model = LabelModel(np.array([0.5, 0.5]), vote_prior)
    for _ in range(max_iter):
        prob_good = 1 / (
            1
            + np.exp(
                -model.prior_odds
                - np.einsum("prv,rv->p", one_hot_votes, model.evidence)
            )
        )
        expected_counts = np.column_stack([1 - prob_good, prob_good]) * counts[:, None]
        totals = expected_counts.sum(axis=0) + prior_weight
        vote_probs = (
            np.einsum("prv,pc->rvc", one_hot_votes, expected_counts)
            + prior_weight * vote_prior
        ) / totals
        model, delta = (
            LabelModel(totals / totals.sum(), vote_probs),
            np.abs(vote_probs - model.chances).max(),
        )
        if delta < 1e-9:
            break
    return model
