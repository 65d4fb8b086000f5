"""Merge per-shard Burrows-Wheeler transforms (BWTs) by interleave refinement (Holt and McMillan, 2014).

The interleave records the source shard of each row in the merged suffix order. Once it is correct for the first ``h``
bytes of the suffixes, one stable sort by their preceding bytes makes it correct for ``h + 1``. The pass in which two
adjacent rows diverge gives their longest common prefix (LCP) length (Egidi and Manzini, 2017). Suffixes from different
shards are never compared directly. To reduce the number of passes, a BWT symbol may pack several preceding bytes.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from roadtally.llm import arrays
from roadtally.llm.arrays import Texts
from roadtally.llm.suffixes import sort_rotations

SHARDS_PER_MERGE = 8


class MergedBwt(NamedTuple):
    """Result of a BWT merge. ``rows`` maps each row of the concatenated shards to its merged row; ``common_prefix``
    holds each merged row's LCP length with the previous row."""

    rows: np.ndarray
    common_prefix: np.ndarray


def transform(
    text: np.ndarray, suffix_array: np.ndarray, stride: int = 1
) -> np.ndarray:
    """Compute the BWT of a cyclic text, packing the ``stride`` bytes before each suffix into one symbol."""
    symbols = np.zeros(len(text), np.uint64)
    for shift in range(stride, 0, -1):
        symbols = symbols << np.uint64(8) | np.roll(text, shift)
    return symbols[suffix_array]


def merge_bwts(bwts: Sequence[np.ndarray], depth: int) -> MergedBwt:
    """Merge up to 256 BWTs, each sorted to ``depth`` symbols. LCP lengths are in symbols and capped at ``depth``."""
    concatenated = np.concatenate(bwts)
    interleave = np.repeat(
        np.arange(len(bwts), dtype=np.uint8), [len(bwt) for bwt in bwts]
    )
    # Pack the row index into the low bits of the sort key to make each pass stable.
    row_bits = np.uint64(len(concatenated).bit_length())
    row_indices = np.arange(len(concatenated), dtype=np.uint64)
    merged = np.empty_like(concatenated)
    is_boundary = np.zeros(len(concatenated), bool)
    lcp = np.full(len(concatenated), depth, np.min_scalar_type(depth))
    for _ in range(depth):
        merged[np.argsort(interleave, kind="stable")] = concatenated
        sorted_keys = np.sort(merged << row_bits | row_indices)
        symbols = sorted_keys >> row_bits
        source_rows = (sorted_keys - (symbols << row_bits)).view(np.int64)
        interleave = interleave.take(source_rows)
        is_boundary = arrays.flag_run_starts(
            symbols, np.cumsum(is_boundary, dtype=np.int32).take(source_rows)
        )
        lcp -= is_boundary
    return MergedBwt(np.argsort(interleave, kind="stable"), lcp)


def flag_first_occurrences(
    passages: Texts, ranks: np.ndarray, width: int
) -> np.ndarray:
    """Flag each offset that starts a ``width``-byte window of its passage not found in any lower-ranked passage."""
    data, size = passages.data, len(passages.raw)
    shard_bounds = np.unique(
        passages.bounds[
            np.searchsorted(passages.bounds, np.linspace(0, size, SHARDS_PER_MERGE + 1))
        ]
    )
    shards = np.split(data, shard_bounds[1:-1])
    suffix_arrays = [sort_rotations(shard, width) for shard in shards]
    stride = max(
        count
        for count in range(1, (64 - size.bit_length()) // 8 + 1)
        if width % count == 0
    )
    merged = merge_bwts(
        [transform(*shard, stride) for shard in zip(shards, suffix_arrays)],
        width // stride,
    )

    # Rows that share a `width`-byte prefix form a contiguous interval in the merged order.
    interval_ids = np.empty(size, np.int64)
    positions = np.concatenate(
        [
            suffix_array + start
            for suffix_array, start in zip(suffix_arrays, shard_bounds)
        ]
    )
    interval_ids[positions] = np.cumsum(merged.common_prefix < width // stride)[
        merged.rows
    ]

    window_counts = np.maximum(np.diff(passages.bounds) - width + 1, 0)
    window_starts = arrays.concat_ranges(passages.bounds[:-1], window_counts)
    window_ranks = np.repeat(ranks, window_counts)
    min_ranks = np.full(size + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, interval_ids[window_starts], window_ranks)
    is_first = np.zeros(size, bool)
    is_first[window_starts] = window_ranks == min_ranks[interval_ids[window_starts]]
    return is_first
