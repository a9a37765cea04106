"""A convolutional classifier of fixed-length byte windows (after Kim, 2014)."""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cohortline.llm.learning import Adam, Weights, init_random_weights, softmax_in_place

# Pads windows that extend past the end of a text. This byte never occurs in valid UTF-8.
PADDING_BYTE = 0xFF

_BATCH_SIZE = 64
_MIN_EXAMPLE_LENGTH = 6


@dataclass(frozen=True)
class CnnConfig:
    """Network dimensions: ``filters`` filters for each kernel width in ``widths`` (in bytes)."""

    widths: tuple[int, ...] = (2, 3, 5)
    filters: int = 16
    embedding: int = 8
    stride: int = 128

    @property
    def window(self) -> int:
        """Window size in bytes. Windows overlap so that the widest filter covers every position."""
        return self.stride + max(self.widths) - 1


class ByteCnn:
    """A CNN with byte embeddings, multi-width convolutions, max pooling, ReLU and softmax."""

    def __init__(self, config: CnnConfig, classes: int, random: np.random.Generator):
        self.shape = config
        fan_in = max(config.widths) * config.embedding
        n_features = len(config.widths) * config.filters
        # Filters of all widths share one weight matrix; narrower filters are zero-padded.
        filter_sizes = np.repeat(config.widths, config.filters) * config.embedding
        self._taps = np.arange(fan_in)[:, None] < filter_sizes
        self.weights: Weights = {
            "embedding": init_random_weights(random, 0.5, 256, config.embedding),
            "filters": init_random_weights(random, fan_in**-0.5, fan_in, n_features)
            * self._taps,
            "filter_bias": np.zeros(n_features, np.float32),
            "output": init_random_weights(
                random, n_features**-0.5, n_features, classes
            ),
            "output_bias": np.zeros(classes, np.float32),
        }

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input patches and filter activations, both indexed by (position, window)."""
        filters = self.weights["filters"]
        embedding_dim = self.shape.embedding
        embedded = (
            self.weights["embedding"].take(windows, axis=0).reshape(len(windows), -1)
        )
        patches = sliding_window_view(embedded, len(filters), axis=1)[
            :, ::embedding_dim
        ]
        patches = np.ascontiguousarray(patches.swapaxes(0, 1))
        activations = filters.T @ patches.reshape(-1, len(filters)).T
        return patches, activations.reshape(-1, *patches.shape[:2]).transpose(1, 2, 0)

    def _classify(self, activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(activations.max(axis=0) + self.weights["filter_bias"], 0)
        logits = features @ self.weights["output"] + self.weights["output_bias"]
        return features, softmax_in_place(logits, axis=1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window. Requires at least one window."""
        batches = (
            windows[i : i + _BATCH_SIZE] for i in range(0, len(windows), _BATCH_SIZE)
        )
        return np.concatenate(
            [self._classify(self._convolve(batch)[1])[1] for batch in batches]
        )

    def gradients(self, windows: np.ndarray, classes: np.ndarray) -> Weights:
        """Compute gradients of the mean cross-entropy. Only max-pooled positions contribute."""
        weights = self.weights
        rows = np.arange(len(windows))
        patches, activations = self._convolve(windows)
        features, grad_logits = self._classify(activations)
        grad_logits[rows, classes] -= 1
        grad_logits /= len(windows)
        grad_features = (grad_logits @ weights["output"].T) * (features > 0)

        max_indices = activations.argmax(axis=0)
        grad_filters = np.einsum(
            "wfr,wf->rf", patches[max_indices, rows[:, None]], grad_features
        )
        patch_bytes = windows[
            rows[:, None, None],
            max_indices[:, :, None] + np.arange(max(self.shape.widths)),
        ]
        grad_patches = (grad_features[:, :, None] * weights["filters"].T).reshape(
            patch_bytes.size, -1
        )
        grad_embedding = [
            np.bincount(patch_bytes.reshape(-1), values, 256)
            for values in grad_patches.T
        ]
        return {
            "embedding": np.stack(grad_embedding, axis=1),
            "filters": grad_filters * self._taps,
            "filter_bias": grad_features.sum(axis=0),
            "output": features.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }

    def fit(
        self,
        windows: np.ndarray,
        classes: np.ndarray,
        steps: int,
        random: np.random.Generator,
    ) -> None:
        """Train with class-balanced sampling, randomly truncating some of the windows."""
        optimiser = Adam(self.weights)
        width = self.shape.window
        sample_weights = 1 / np.bincount(classes)[classes]
        batches = random.choice(
            len(classes), (steps, _BATCH_SIZE), p=sample_weights / sample_weights.sum()
        )
        for step, batch in enumerate(batches):
            lengths = random.integers(
                _MIN_EXAMPLE_LENGTH, width * 3 // 2, (_BATCH_SIZE, 1)
            )
            truncated = np.where(
                np.arange(width) < lengths, windows[batch], PADDING_BYTE
            )
            optimiser.step(
                self.gradients(truncated, classes[batch]), 0.02 * (1 - step / steps)
            )
