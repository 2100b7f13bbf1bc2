"""Logistic regression trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class Ftrl:
    """FTRL hyperparameters. The optimizer state is two accumulators per coordinate, z and n.

    The per-coordinate learning rate is `alpha / (beta + sqrt(n))`, so it stays high for rare
    features and decays for frequent ones. A weight is exactly zero until `abs(z)` exceeds `l1`.
    """

    alpha: float = 6.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the model weights from the accumulators `z` and `n`."""
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self,
        z: np.ndarray,
        n: np.ndarray,
        examples: Iterable[tuple[np.ndarray, np.ndarray, float]],
    ) -> None:
        """Update `z` and `n` in place. Each example is (unique feature indices, values, label)."""
        for indices, values, label in examples:
            n_old = n[indices]
            weights = self.weights(z[indices], n_old)
            gradient = (sigmoid(weights @ values) - label) * values
            n[indices] = n_new = n_old + gradient**2
            z[indices] += (
                gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha * weights
            )
