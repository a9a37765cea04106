"""Activation functions, weight initialisation and an optimiser shared by this package's models."""

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function via tanh to avoid overflow."""
    result = np.tanh(values * 0.5)
    result *= 0.5
    result += 0.5
    return result


def softmax_in_place(logits: np.ndarray, axis: int) -> np.ndarray:
    """Apply softmax in place along an axis, and return the same array."""
    logits -= logits.max(axis=axis, keepdims=True)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis=axis, keepdims=True)
    return logits


def init_random_weights(
    rng: np.random.Generator, scale: float, *shape: int
) -> np.ndarray:
    """Draw initial float32 weights from a zero-mean normal distribution."""
    return rng.normal(0, scale, shape).astype(np.float32)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the given weights in place."""

    FIRST_DECAY, SECOND_DECAY, EPSILON = 0.9, 0.99, 1e-7

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._first = {name: np.zeros_like(values) for name, values in weights.items()}
        self._second = {name: np.zeros_like(values) for name, values in weights.items()}

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one update, which changes each weight by at most about ``learning_rate``."""
        self._steps += 1
        learning_rate *= (1 - self.SECOND_DECAY**self._steps) ** 0.5 / (
            1 - self.FIRST_DECAY**self._steps
        )
        for name, gradient in gradients.items():
            first_moment = self._first[name]
            second_moment = self._second[name]
            first_moment += (1 - self.FIRST_DECAY) * (gradient - first_moment)
            second_moment += (1 - self.SECOND_DECAY) * (
                gradient * gradient - second_moment
            )
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + self.EPSILON)
            )
