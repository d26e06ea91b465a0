"""Platt scaling for converting raw scores to calibrated probabilities."""

from dataclasses import dataclass

import numpy as np

NEWTON_STEPS = 100


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class Calibration:
    """A monotonically non-decreasing logistic mapping from score to probability."""

    slope: float
    intercept: float

    @classmethod
    def fit(
        cls, scores: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None
    ) -> "Calibration":
        """Fit the calibration on out-of-sample scores.

        If the scores are uninformative, fall back to a constant equal to the smoothed positive
        rate, which is below 0.5 when there are no labels.
        """
        weights = np.ones(len(labels)) if weights is None else weights
        num_pos, num_neg = labels.sum(), (~labels).sum()
        prior = cls(
            0.0,
            float(np.log((weights[labels].sum() + 0.5) / (weights[~labels].sum() + 1))),
        )
        if (
            not num_pos
            or not num_neg
            or scores[labels].mean() <= scores[~labels].mean()
        ):
            return prior
        # Label smoothing keeps the slope finite when the classes are perfectly separable.
        targets = np.where(labels, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
        inputs = np.stack([scores, np.ones_like(scores)], axis=1)

        def loss(coefs: np.ndarray) -> float:
            return weights @ (
                np.logaddexp(0, inputs @ coefs) - targets * (inputs @ coefs)
            )

        coefs = np.array([prior.slope, prior.intercept])
        for _ in range(NEWTON_STEPS):
            probs = sigmoid(inputs @ coefs)
            hessian = (inputs.T * (weights * probs * (1 - probs))) @ inputs
            step = np.linalg.pinv(hessian) @ (inputs.T @ (weights * (targets - probs)))
            while loss(coefs + step) > loss(coefs):
                step /= 2
            coefs += step
            if np.abs(step).max() < 1e-8:
                break
        return cls(*map(float, coefs)) if coefs[0] > 0 else prior

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -(self.slope * scores + self.intercept)))
