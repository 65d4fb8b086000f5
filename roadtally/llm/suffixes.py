"""Suffix sorting for one shard."""

import numpy as np

from roadtally.llm.arrays import flag_run_starts


def sort_rotations(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Return the start positions of a text's cyclic rotations, sorted by at least their first ``depth`` symbols.

    The initial sort uses as many symbols as fit in a 64-bit key. Prefix doubling then re-sorts only the tied rows.
    """
    size = len(symbols)
    bits_per_symbol = max(int(symbols.max()).bit_length(), 1)
    prefix_length = 64 // bits_per_symbol
    keys = np.zeros(size, np.uint64)
    wrapped_symbols = np.resize(symbols, size + prefix_length).astype(np.uint64)
    for offset in range(prefix_length):
        keys <<= np.uint64(bits_per_symbol)
        keys |= wrapped_symbols[offset : offset + size]
    order = np.argsort(keys)
    tied_rows = np.arange(size)
    is_run_start = flag_run_starts(keys[order])
    rank = np.empty(size, np.int64)
    while len(tied_rows) and prefix_length < min(depth or size, size):
        rank[order[tied_rows]] = np.maximum.accumulate(tied_rows * is_run_start)
        tied_rows = tied_rows[~(is_run_start & np.append(is_run_start[1:], True))]
        positions = order[tied_rows]
        keys = rank[positions] * size + rank.take(
            positions + prefix_length, mode="wrap"
        )
        key_order = np.argsort(keys)
        order[tied_rows], is_run_start = positions[key_order], flag_run_starts(
            keys[key_order]
        )
        prefix_length *= 2
    return order
