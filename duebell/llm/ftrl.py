"""Logistic regression on sparse features using FTRL-Proximal (McMahan et al., 2013)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def logistic(margin: np.ndarray | float) -> np.ndarray | float:
    """Convert log odds to a probability without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer and its hyperparameters.

    Each feature has two accumulators: ``z``, the adjusted sum of gradients, and ``n``, the sum of squared
    gradients. Its learning rate is ``alpha / (beta + sqrt(n))``, and its weight is exactly 0 while ``|z| <= l1``.
    """

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 0.25
    l2: float = 0.0
    epochs: int = 4

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the accumulators using the proximal step."""
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def accumulate(
        self,
        examples: Sequence[np.ndarray],
        labels: Sequence[int],
        feature_values: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train online on the examples and return the ``z`` and ``n`` accumulators.

        Each example is an array of distinct feature indices. ``feature_values`` has each feature's value when present.
        """
        z = np.zeros(len(feature_values))
        n = np.zeros(len(feature_values))
        for epoch in range(self.epochs):
            for example_index in np.random.default_rng(epoch).permutation(
                len(examples)
            ):
                active = examples[example_index].astype(np.intp)
                old_z = z[active]
                old_n = n[active]
                active_values = feature_values[active]
                weights = self.weights(old_z, old_n)
                gradient = (
                    logistic((weights * active_values).sum()) - labels[example_index]
                ) * active_values
                n[active] = new_n = old_n + gradient**2
                z[active] = (
                    old_z
                    + gradient
                    - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
                )
        return z, n
