"""A byte-level CNN text classifier: embeddings, convolutions with several kernel widths, max pooling and softmax."""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import as_strided

WINDOW_BYTES = 128
KERNEL_WIDTHS = (2, 3, 4, 6)
FILTERS_PER_WIDTH = 24
EMBEDDING_DIM = 8
# Pads short windows. This byte never occurs in valid UTF-8.
PADDING_BYTE = 0xFF

MAX_KERNEL_WIDTH = max(KERNEL_WIDTHS)
# Windows overlap so that every filter position in a text falls in exactly one window.
STRIDE = WINDOW_BYTES - MAX_KERNEL_WIDTH + 1
_WINDOWS_PER_BATCH = 32


@dataclass
class ByteNetwork:
    """Model parameters. All filters are stored in one matrix, with narrower filters zero-padded to the maximum width."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(cls, n_classes: int, rng: np.random.Generator) -> "ByteNetwork":
        mask = _filter_mask()
        parameters = (
            rng.normal(size=(256, EMBEDDING_DIM)),
            rng.normal(size=mask.shape) * mask / np.sqrt(mask.sum(axis=0)),
            np.zeros(mask.shape[1]),
            rng.normal(scale=0.01, size=(mask.shape[1], n_classes)),
            np.zeros(n_classes),
        )
        return cls(*(values.astype(np.float32) for values in parameters))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities for each byte window, using small batches that fit in the CPU cache."""
        pooled = np.empty((len(windows), self.filters.shape[1]), self.filters.dtype)
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch_slice = slice(start, start + _WINDOWS_PER_BATCH)
            pooled[batch_slice] = self._convolve(windows[batch_slice])[1].max(axis=0)
        return self._classify(pooled)[1]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean cross-entropy loss for each parameter.

        Because of max pooling, gradients flow only through each filter's argmax position.
        """
        patches, activations = self._convolve(windows)
        rows = np.arange(len(windows))[:, None]
        max_positions = activations.argmax(axis=0)
        hidden, grad_logits = self._classify(activations.max(axis=0))
        grad_logits[rows[:, 0], labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = (grad_logits @ self.output.T) * (hidden > 0)
        patch_bytes = windows[
            rows[..., None], max_positions[..., None] + np.arange(MAX_KERNEL_WIDTH)
        ].astype(np.intp)
        flat_indices = patch_bytes[..., None] * EMBEDDING_DIM + np.arange(EMBEDDING_DIM)
        grad_embedding = np.bincount(
            flat_indices.ravel(),
            (grad_pooled[..., None] * self.filters.T).ravel(),
            self.embedding.size,
        )
        return {
            "embedding": grad_embedding.reshape(self.embedding.shape),
            "filters": np.einsum(
                "wfp,wf->pf", patches[max_positions, rows], grad_pooled
            )
            * _filter_mask(),
            "filter_bias": grad_pooled.sum(axis=0),
            "output": hidden.T @ grad_logits,
            "output_bias": grad_logits.sum(axis=0),
        }

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded input patches and the filter activations, both indexed by position, then window."""
        embedded = self.embedding.take(windows, axis=0)
        window_stride, position_stride, value_stride = embedded.strides
        shape = (STRIDE, len(windows), MAX_KERNEL_WIDTH * EMBEDDING_DIM)
        patches = np.ascontiguousarray(
            as_strided(embedded, shape, (position_stride, window_stride, value_stride))
        )
        return patches, (patches.reshape(-1, shape[2]) @ self.filters).reshape(
            *shape[:2], -1
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _filter_mask() -> np.ndarray:
    return np.arange(MAX_KERNEL_WIDTH * EMBEDDING_DIM)[
        :, None
    ] < EMBEDDING_DIM * np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    steps: int,
    seed: int,
    batch_size: int = 48,
    learning_rate: float = 0.01,
) -> ByteNetwork:
    """Train a network on zero-based class labels using Adam, with a learning rate that decays linearly to zero.

    About a third of the windows in each batch are randomly truncated so that the network also learns short texts.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork.initial(int(labels.max()) + 1, rng)
    moments = {
        name: (np.zeros_like(values), np.zeros_like(values))
        for name, values in vars(network).items()
    }
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(windows), size=batch_size)
        lengths = np.where(
            rng.random(batch_size) < 1 / 3,
            rng.integers(MAX_KERNEL_WIDTH, WINDOW_BYTES // 2, size=batch_size),
            WINDOW_BYTES,
        )
        inputs = np.where(
            np.arange(WINDOW_BYTES) < lengths[:, None],
            windows[batch_indices],
            PADDING_BYTE,
        )
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for name, gradient in network.gradients(inputs, labels[batch_indices]).items():
            first_moment, second_moment = moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            getattr(network, name)[...] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
    return network
