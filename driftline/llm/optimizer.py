"""The Adam optimizer for gradient descent."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_EPSILON = 1e-7


class Adam:
    """Adam optimizer that updates parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        # The moments are stored unscaled; normalization and bias correction are folded into the learning rate.
        learning_rate *= (1 - _MEAN_DECAY) / (1 - _MEAN_DECAY**self._steps)
        learning_rate /= ((1 - _SQUARE_DECAY) / (1 - _SQUARE_DECAY**self._steps)) ** 0.5
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment *= _MEAN_DECAY
            first_moment += gradient
            second_moment *= _SQUARE_DECAY
            second_moment += (update := gradient * gradient)
            np.sqrt(second_moment, out=update)
            update += _EPSILON
            np.divide(first_moment, update, out=update)
            update *= learning_rate
            param -= update
