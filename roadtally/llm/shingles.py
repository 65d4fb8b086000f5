"""Shingle sets, and signatures that any two similar sets are guaranteed to share.

Two sets above a Jaccard threshold differ in at most ``d`` shingles, where ``d`` is bounded by the size of either set.
If the hash range is split into more than ``d`` partitions, the sets are identical in all but at most ``d`` of them.
A partition's signature covers several shingles from across the text, so unrelated texts rarely collide even if they
share phrases, and selecting signatures requires no corpus statistics (partition filter; Deng, Li, Wen and Feng, 2015).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from roadtally.llm import arrays
from roadtally.llm.arrays import Texts
from roadtally.llm.shared_keys import Entries


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their ``width``-word shingle sets is at least ``percent`` percent."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive and percent between 1 and 100")

    def max_difference(self, size):
        """Return the maximum size of the symmetric difference between a set of ``size`` shingles and a matching set."""
        return size * (100 - self.percent) // self.percent


class Sets(NamedTuple):
    """Sets of 64-bit shingle hashes, each sorted; set ``i`` is ``tokens[bounds[i]:bounds[i + 1]]``."""

    tokens: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_texts(cls, values: pa.Array, width: int) -> "Sets":
        texts = Texts.of(values).lower()
        words = texts.words()
        tokens, bounds = arrays.window_hashes(
            texts.hashes(words.starts, words.ends), words.bounds, width
        )
        return cls.distinct(tokens, bounds)

    @classmethod
    def distinct(cls, tokens: np.ndarray, bounds: np.ndarray) -> "Sets":
        """Build sets by deduplicating unsorted token segments. Sorts each segment of ``tokens`` in place."""
        arrays.sort_segments(tokens, bounds)
        is_first_occurrence = arrays.flag_run_starts(tokens)
        is_first_occurrence[bounds[bounds < len(tokens)]] = True
        return cls(
            tokens[is_first_occurrence], arrays.offsets(is_first_occurrence)[bounds]
        )

    @classmethod
    def unpack(cls, values: pa.Array) -> "Sets":
        packed = Texts.of(values)
        return cls(np.frombuffer(packed.raw, "<u8"), packed.bounds // 8)

    def pack(self) -> pa.Array:
        return arrays.binary_array(self.tokens.astype("<u8"), 8 * self.bounds)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def select(self, indices: np.ndarray) -> "Sets":
        sizes = self.sizes[indices]
        return Sets(
            self.tokens[arrays.concat_ranges(self.bounds[indices], sizes)],
            arrays.offsets(sizes),
        )

    def fingerprints(self) -> pa.Array:
        """Return a 128-bit fingerprint per set; equal sets have equal fingerprints."""
        halves = [
            arrays.segment_sums(values, self.bounds)
            for values in (self.tokens, arrays.splitmix64(~self.tokens))
        ]
        return arrays.binary_array(
            np.column_stack(halves), 16 * np.arange(len(self.bounds))
        )


def num_skippable_signatures(num_partitions: int) -> int:
    """Return how many frequent signatures a set can safely skip; similar sets always share more than this many."""
    return num_partitions // 8 + 2


# A set is split into 2 ** level partitions, using the lowest level that supports its maximum symmetric difference.
LEVELS = range(40)
_MAX_DISTANCE_BY_LEVEL = np.array(
    [2**level - num_skippable_signatures(2**level) - 1 for level in LEVELS]
)


def signatures(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[Entries]:
    """Yield arrays of signatures, document ids and levels, for every level that a set or a smaller matching set can have.

    Two distinct matching sets share more than :func:`num_skippable_signatures` signatures at the smaller set's level.
    """
    sets = Sets.of_texts(batch["text"], similarity.width)
    doc_ids = batch["doc_id"].to_numpy()
    max_differences = similarity.max_difference(sets.sizes)
    min_match_sizes = -(-sets.sizes * similarity.percent // 100)
    min_levels = np.searchsorted(
        _MAX_DISTANCE_BY_LEVEL, similarity.max_difference(min_match_sizes)
    )
    levels = np.searchsorted(_MAX_DISTANCE_BY_LEVEL, max_differences)
    while len(
        active_indices := np.flatnonzero((max_differences > 0) & (levels >= min_levels))
    ):
        num_partitions = 1 << levels[active_indices]
        prefix_lengths = np.minimum(
            num_partitions,
            max_differences[active_indices]
            + 1
            + num_skippable_signatures(num_partitions),
        )
        keys = _select_prefix_signatures(
            sets.select(active_indices), levels[active_indices], prefix_lengths
        )
        yield keys, np.repeat(doc_ids[active_indices], prefix_lengths), np.repeat(
            levels[active_indices], prefix_lengths
        )
        levels = levels - 1


def _select_prefix_signatures(
    sets: Sets, levels: np.ndarray, prefix_lengths: np.ndarray
) -> np.ndarray:
    """Return the leading signatures of each set under a global ordering: shingle count descending, then hash."""
    num_partitions = 1 << levels
    bounds = arrays.offsets(num_partitions)
    partition_ids = (
        sets.tokens >> np.repeat(64 - levels, sets.sizes).astype(np.uint64)
    ).astype(np.int64)
    partition_sizes = np.bincount(
        partition_ids + np.repeat(bounds[:-1], sets.sizes), minlength=bounds[-1]
    )
    partition_seeds = (
        arrays.concat_ranges(num_partitions, num_partitions).astype(np.uint64)
        * arrays.GOLDEN_RATIO_64
    )
    partition_hashes = arrays.splitmix64(
        arrays.segment_sums(sets.tokens, arrays.offsets(partition_sizes))
        + partition_seeds
    )
    sort_keys = (15 - np.minimum(partition_sizes, 15)).astype(np.uint64) << np.uint64(
        60
    ) | partition_hashes >> np.uint64(4)
    arrays.sort_segments(sort_keys, bounds)
    return arrays.splitmix64(
        sort_keys[arrays.concat_ranges(bounds[:-1], prefix_lengths)]
    )
