"""An FM-index over a shard's word ids, with batched pattern search (Ferragina and Manzini, 2000)."""

import numpy as np

from roadtally.llm import arrays
from roadtally.llm.suffixes import sort_rotations

SAMPLE_RATE = 16


class RankBitVector:
    """A packed bit vector that supports rank queries by storing a cumulative popcount per 64-bit word."""

    def __init__(self, bits: np.ndarray):
        padded = np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)])
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.ones_before = arrays.offsets(np.bitwise_count(self.words))
        self.zeros = len(bits) - int(self.ones_before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64)
            & np.uint64(1)
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_bits_mask = (
            np.uint64(1) << (positions & 63).astype(np.uint64)
        ) - np.uint64(1)
        return self.ones_before[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & low_bits_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions through a stable partition of zeros before ones, with ``bits`` selecting the side for each."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletTree:
    """A pointerless wavelet tree in which all nodes of a level share one bit vector.

    Levels partition on the least significant bit first, so the symbols are sorted after the last level. A rank query
    therefore returns the count of smaller symbols plus the rank, which is exactly what backward search needs.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for level in range(max(int(symbols.max()).bit_length(), 1)):
            bits = symbols & (1 << level) != 0
            self.levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the total count of smaller symbols plus the count of equal symbols before each position.

        ``symbols`` defaults to the symbol stored at each position.
        """
        for level, bit_vector in enumerate(self.levels):
            positions = bit_vector.descend(
                positions,
                bit_vector.get(positions) if symbols is None else symbols >> level & 1,
            )
        return positions


class FmIndex:
    """The Burrows-Wheeler transform of a sequence of positive symbols, with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = sort_rotations(text)
        is_sampled = suffix_array % SAMPLE_RATE == 0
        self.size = len(text)
        self.largest = int(text.max())
        self.transform = WaveletTree(text[suffix_array - 1])
        self.sampled_rows = RankBitVector(is_sampled)
        self.samples = suffix_array[is_sampled]

    def find(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and text position of every match. Patterns are non-empty spans of ``symbols``.

        A symbol below 1 matches nothing. Each step extends all patterns that still match by one symbol to the left.
        """
        row_ranges = np.tile(np.array([[0], [self.size]]), len(starts))
        active = np.arange(len(starts))
        for step in range(1, int(lengths.max(initial=0)) + 1):
            symbol = symbols[starts[active] + lengths[active] - step]
            low, high = self.transform.sorted_rank(row_ranges[:, active], symbol) * (
                (0 < symbol) & (symbol <= self.largest)
            )
            row_ranges[:, active] = low, high
            active = active[(low < high) & (lengths[active] > step)]
        counts = row_ranges[1] - row_ranges[0]
        return np.repeat(np.arange(len(starts)), counts), self._locate(
            arrays.concat_ranges(row_ranges[0], counts)
        )

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by applying the LF mapping until a sampled row is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_RATE):
            is_sampled = self.sampled_rows.get(rows)
            positions[pending[is_sampled]] = (
                self.samples[self.sampled_rows.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self.transform.sorted_rank(rows[~is_sampled])
        return positions
