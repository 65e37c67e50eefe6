"""Gradient descent optimizer for the small NumPy models."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

_DECAY_OF_MEAN, _DECAY_OF_SQUARE = 0.9, 0.999


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the named ``weights`` in place."""

    def __init__(self, weights: Mapping[str, np.ndarray]) -> None:
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Mapping[str, np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - _DECAY_OF_SQUARE**self._steps) ** 0.5 / (
            1 - _DECAY_OF_MEAN**self._steps
        )
        for name, gradient in gradients.items():
            weights = self._weights[name]
            moment1 = self._means[name]
            moment2 = self._squares[name]
            moment1 += (1 - _DECAY_OF_MEAN) * (gradient - moment1)
            moment2 += (1 - _DECAY_OF_SQUARE) * (gradient**2 - moment2)
            weights -= learning_rate * moment1 / (np.sqrt(moment2) + 1e-8)
