"""Histogram-based split finding: each task builds histograms of its rows, and their sum determines the splits.

Targets and leaf values are integers, so the sums are exact and results are independent of partitioning.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

NUM_BINS = 32
# ``step`` is the offset to the left child (0 for a leaf), and the right child is stored next. Bins <= ``cut`` go left.
NODE_DTYPE = np.dtype(
    [("input", "u1"), ("cut", "u1"), ("step", "<i4"), ("value", "<f8")]
)


class Splits(NamedTuple):
    """Best split per node: candidate feature, bin threshold, gain (0 if no split), and child row counts and means."""

    choice: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    sizes: np.ndarray
    means: np.ndarray


def make_leaf_nodes(shape: int | tuple[int, ...]) -> np.ndarray:
    """Create an array of leaf nodes, with a threshold above every bin so that no row goes right."""
    nodes = np.zeros(shape, NODE_DTYPE)
    nodes["cut"] = NUM_BINS
    return nodes


def splitmix64(seeds: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Generate SplitMix64 pseudorandom integers that are identical in every task. Supports NumPy broadcasting."""
    state = seeds.astype(np.uint64) + (
        salts.astype(np.uint64) + np.uint64(1)
    ) * np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ state >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    return (state ^ state >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)


def draw_row_uniforms(tree_seeds: np.ndarray, station_ids: np.ndarray) -> np.ndarray:
    """Draw a deterministic uniform value in [0, 1) for each tree and station."""
    return (splitmix64(tree_seeds[:, None], station_ids) >> np.uint64(11)).astype(
        np.int64
    ) / 2.0**53


def descend(
    nodes: np.ndarray,
    node_indices: np.ndarray,
    bins: np.ndarray,
    row_indices: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Traverse up to ``max_steps`` levels from ``node_indices`` and return the index of the node each row reaches.

    ``node_indices`` and ``row_indices`` are broadcast against each other.
    """
    child_offsets, split_features, thresholds = (
        nodes[name].copy() for name in ("step", "input", "cut")
    )
    node_indices = node_indices + np.zeros_like(row_indices)
    row_offsets = row_indices * bins.shape[1]
    for _ in range(max_steps):
        if not (left_offsets := child_offsets.take(node_indices)).any():
            break
        node_indices += left_offsets + (
            bins.take(row_offsets + split_features.take(node_indices))
            > thresholds.take(node_indices)
        )
    return node_indices


def build_histograms(
    num_nodes: int,
    node_indices: np.ndarray,
    feature_bins: Iterable[np.ndarray],
    weights: np.ndarray | None,
    targets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute row counts and target sums by node, candidate feature and bin. ``feature_bins`` has one array per feature.

    Counts and sums are accumulated in a single pass as the real and imaginary parts of a complex number.
    """
    feature_bins = list(feature_bins)
    histograms = np.zeros((num_nodes, len(feature_bins), NUM_BINS), complex)
    increments = np.empty(len(node_indices), complex)
    increments.real, increments.imag = (
        (1, targets) if weights is None else (weights, targets * weights)
    )
    node_offsets = node_indices * np.intp(len(feature_bins) * NUM_BINS)
    for feature_index, bins in enumerate(feature_bins):
        np.add.at(
            histograms.ravel()[feature_index * NUM_BINS :],
            node_offsets + bins,
            increments,
        )
    return histograms.real, histograms.imag


def added(left: tuple, right: tuple) -> tuple:
    """Return the element-wise sum of two task results."""
    return tuple(a + b for a, b in zip(left, right))


def find_best_splits(
    counts: np.ndarray, sums: np.ndarray, min_samples_leaf: int
) -> Splits:
    """Find the split of each node with the largest reduction in squared error.

    Ties go to the first candidate. A node without a valid split sends all its rows left.
    """
    node_counts = counts[:, 0].sum(axis=1, dtype=float)
    node_sums = sums[:, 0].sum(axis=1, dtype=float)
    rounded_means = np.rint(node_sums / np.maximum(node_counts, 1))
    residual_sums = node_sums - rounded_means * node_counts

    # Cumulative sums over non-empty bins only. Subtracting the node's totals at each feature's last bin resets them to zero.
    nonempty_bins = np.flatnonzero(counts != 0)
    node_indices = nonempty_bins // counts[0].size
    is_last_bin = np.diff(nonempty_bins // NUM_BINS, append=-1) != 0
    bin_counts = counts.reshape(-1)[nonempty_bins]
    parent_counts = node_counts.take(node_indices)
    parent_residuals = residual_sums.take(node_indices)
    left_counts = np.cumsum(bin_counts - is_last_bin * parent_counts)
    left_residuals = np.cumsum(
        sums.reshape(-1)[nonempty_bins]
        - bin_counts * rounded_means.take(node_indices)
        - is_last_bin * parent_residuals
    )
    right_counts = parent_counts - left_counts
    gains = (
        np.square(left_residuals - parent_residuals * left_counts / parent_counts)
        * parent_counts
        / np.maximum(left_counts * right_counts, 1)
    )
    gains *= np.minimum(left_counts, right_counts) >= min_samples_leaf

    best_gains = np.zeros(len(node_counts))
    nonempty_nodes = np.flatnonzero(node_counts)
    best_gains[nonempty_nodes] = np.maximum.reduceat(
        gains, node_indices.searchsorted(nonempty_nodes)
    )
    tied_indices = np.flatnonzero(
        (gains == best_gains.take(node_indices)) & (gains > 0.5)
    )
    best_indices = tied_indices[np.diff(node_indices[tied_indices], prepend=-1) != 0]
    split_nodes = node_indices[best_indices]
    best_features = np.zeros(len(node_counts), int)
    thresholds = np.full(len(node_counts), NUM_BINS)
    best_left_counts = node_counts.copy()
    best_left_residuals = residual_sums.copy()
    best_features[split_nodes], thresholds[split_nodes] = np.divmod(
        nonempty_bins[best_indices] % counts[0].size, NUM_BINS
    )
    best_left_counts[split_nodes], best_left_residuals[split_nodes] = (
        left_counts[best_indices],
        left_residuals[best_indices],
    )
    child_counts = np.column_stack([best_left_counts, node_counts - best_left_counts])
    child_means = rounded_means[:, None] + np.column_stack(
        [best_left_residuals, residual_sums - best_left_residuals]
    ) / np.maximum(child_counts, 1)
    return Splits(
        best_features,
        thresholds,
        best_gains * (thresholds < NUM_BINS),
        child_counts,
        child_means,
    )
