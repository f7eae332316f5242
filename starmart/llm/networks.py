"""Activation functions and the optimiser shared by the small NumPy networks."""

from collections.abc import Sequence

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities element-wise, without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """In-place Adam optimiser (Kingma and Ba, 2015) with linear learning rate decay to zero."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, n_steps: int
    ):
        self._parameters = parameters
        self._rates = np.linspace(learning_rate, 0, n_steps, endpoint=False)
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]
        self._step = 0

    def descend(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one optimisation step. Gradients must be in the same order as the parameters."""
        learning_rate = self._rates[self._step]
        self._step += 1
        learning_rate *= np.sqrt(1 - 0.999**self._step) / (1 - 0.9**self._step)
        state = zip(
            self._parameters, gradients, self._means, self._squares, strict=True
        )
        for parameter, gradient, first_moment, second_moment in state:
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
