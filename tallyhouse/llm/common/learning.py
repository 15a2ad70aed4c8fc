"""Gradient descent utilities shared by the NumPy models."""

from collections.abc import Iterator, Mapping

import numpy as np


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates named weight arrays in place."""

    def __init__(self, weights: Mapping[str, np.ndarray]):
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: Mapping[str, np.ndarray], learning_rate: float) -> None:
        """Apply one bias-corrected update to the weights."""
        self._steps += 1
        step_size = (
            learning_rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            weights = self._weights[name]
            mean = self._means[name]
            mean_square = self._squares[name]
            mean += 0.1 * (gradient - mean)
            mean_square += 0.001 * (gradient**2 - mean_square)
            weights -= step_size * mean / (np.sqrt(mean_square) + 1e-8)


def add_to_rows(
    table: np.ndarray, row_indices: np.ndarray, updates: np.ndarray
) -> None:
    """Scatter-add updates into an embedding table in place. Repeated row indices accumulate."""
    width = table.shape[1]
    flat_indices = row_indices.astype(np.int64).reshape(-1, 1) * width + np.arange(
        width
    )
    np.add.at(
        table.reshape(-1), flat_indices.ravel(), updates.astype(table.dtype).ravel()
    )


def iter_minibatches(
    num_examples: int, batch_size: int, num_steps: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, float]]:
    """Yield each step's shuffled example indices and the fraction of steps remaining."""
    num_epochs = -(-num_steps * batch_size // num_examples)
    indices = np.concatenate([rng.permutation(num_examples) for _ in range(num_epochs)])
    for step in range(num_steps):
        yield indices[step * batch_size : (step + 1) * batch_size], 1 - step / num_steps


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, clipping inputs to avoid overflow."""
    return 1 / (1 + np.exp(-np.clip(values, -50, 50)))
