"""FTRL-Proximal logistic regression on binary features (McMahan et al., 2013)."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Ftrl:
    """An FTRL-Proximal optimizer.

    The per-coordinate learning rate is `alpha / (beta + sqrt(sum of squared gradients))`. A weight
    stays exactly zero until its accumulated gradient exceeds `l1` per pass, so a feature that
    occurs in only one example never enters the model.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.1
    passes: int = 6
    seed: int = 0

    def fit(
        self, examples: list[np.ndarray], labels: np.ndarray, features: int
    ) -> np.ndarray:
        """Fit a weight vector of length `features`. Each example holds distinct feature indices."""
        # Per coordinate, as in the paper: z is the adjusted gradient sum and n is the sum of
        # squared gradients, stored here as its square root.
        z, sqrt_n = np.zeros(features), np.zeros(features)
        rng = np.random.default_rng(self.seed)
        for epoch in range(self.passes):
            l1 = self.l1 * (epoch + 1)
            for row in rng.permutation(len(examples)).tolist():
                feature_ids = examples[row]
                active_z = z[feature_ids]
                active_sqrt_n = sqrt_n[feature_ids]
                weights = self._weights(active_z, active_sqrt_n, l1)
                gradient = sigmoid(weights.sum()) - labels[row]
                new_sqrt_n = np.sqrt(
                    active_sqrt_n * active_sqrt_n + gradient * gradient
                )
                z[feature_ids] = (
                    active_z
                    + gradient
                    - (new_sqrt_n - active_sqrt_n) / self.alpha * weights
                )
                sqrt_n[feature_ids] = new_sqrt_n
        return self._weights(z, sqrt_n, self.l1 * self.passes)

    def _weights(self, z: np.ndarray, sqrt_n: np.ndarray, l1: float) -> np.ndarray:
        return (z.clip(-l1, l1) - z) / ((self.beta + sqrt_n) / self.alpha + self.l2)


def sigmoid(logit: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logit)
