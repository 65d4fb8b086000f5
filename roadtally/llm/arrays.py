"""Vectorised primitives for a batch of texts stored in one contiguous byte buffer."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching the regex to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


# By default, a word is a run of any characters other than ASCII whitespace.
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
WORD_BYTES = byte_class(WORD_CHARACTER.encode())


class WordSpans(NamedTuple):
    """Start and end byte offsets of each word. Text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


class Texts(NamedTuple):
    """Texts concatenated into one buffer; text ``i`` is ``raw[bounds[i]:bounds[i + 1]]``."""

    raw: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build from an Arrow binary array, treating nulls as empty texts."""
        texts = [value or b"" for value in values.to_pylist()]
        return cls(b"".join(texts), offsets([len(text) for text in texts]))

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.raw, np.uint8)

    def lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return self._replace(raw=self.raw.lower())

    def flags(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a :func:`byte_class`."""
        return np.frombuffer(self.raw.translate(table), bool)

    def words(self, table: bytes = WORD_BYTES) -> WordSpans:
        """Tokenise each text into maximal runs of a :func:`byte_class`."""
        in_word = np.concatenate([[False], self.flags(table), [False]])
        continues_word = in_word[1:] & in_word[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(in_word[1:] ^ continues_word)
        ends = np.flatnonzero(in_word[:-1] ^ continues_word)
        return WordSpans(starts, ends, np.searchsorted(starts, self.bounds))

    def eights(self) -> np.ndarray:
        """Return the eight bytes at each offset as a little-endian uint64, zero-padded after the last text."""
        return np.ndarray(len(self.raw), "<u8", self.raw + bytes(8), strides=(1,))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of the full content of each non-empty span."""
        chunk_counts = (ends - starts + 7) >> 3
        chunk_offsets = 8 * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        remaining = np.repeat(ends - starts, chunk_counts) - chunk_offsets
        chunks = (
            self.eights()[np.repeat(starts, chunk_counts) + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        return segment_sums(
            splitmix64(chunks + remaining.astype(np.uint64) * GOLDEN_RATIO_64),
            offsets(chunk_counts),
        )

    def without(
        self, starts: np.ndarray, ends: np.ndarray, span_bounds: np.ndarray
    ) -> list[bytes | None]:
        """Remove the sorted spans, grouped by ``span_bounds``, from each text. Texts with no spans yield None."""
        results = [None] * (len(self.bounds) - 1)
        for i in np.flatnonzero(np.diff(span_bounds)).tolist():
            span_slice = slice(span_bounds[i], span_bounds[i + 1])
            kept_ranges = zip(
                [self.bounds[i], *ends[span_slice].tolist()],
                [*starts[span_slice].tolist(), self.bounds[i + 1]],
            )
            results[i] = b"".join(self.raw[start:end] for start, end in kept_ranges)
        return results


def offsets(counts) -> np.ndarray:
    """Convert the lengths of consecutive segments to boundary offsets, starting at 0."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(counts, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment. Unsigned sums wrap around on overflow."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[bounds]
    )


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i`` into one array."""
    bounds = offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the rows that differ from the previous row in any column. The first row is always flagged."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_bounds(is_run_start: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of the runs that start at the flagged elements."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(
    word_hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every n-gram of ``width`` words in each text, returning the hashes and their per-text offsets.

    A non-empty text with fewer than ``width`` words yields a single hash of all its words.
    """
    lengths = np.diff(bounds)
    window_counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    padded_bounds = offsets(lengths + width)
    padded = np.zeros(padded_bounds[-1] + width, np.uint64)
    padded[concat_ranges(padded_bounds[:-1], lengths)] = word_hashes
    combined = np.zeros(padded_bounds[-1], np.uint64)
    for step in range(width):
        combined *= GOLDEN_RATIO_64
        combined ^= combined >> np.uint64(32)
        combined += padded[step : step + len(combined)]
    return splitmix64(
        combined[concat_ranges(padded_bounds[:-1], window_counts)]
    ), offsets(window_counts)


def sort_segments(values: np.ndarray, bounds: np.ndarray) -> None:
    """Sort each segment in place."""
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[start:end].sort()


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them sorted by start."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = starts[1:] > max_ends[:-1]
    return starts[is_run_start], max_ends[run_bounds(is_run_start)[1:] - 1]


def slice_by_capacity(sizes: np.ndarray, capacity: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``capacity``. An oversized item gets its own slice."""
    bounds, start = offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + capacity, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def binary_array(content, bounds: np.ndarray) -> pa.Array:
    """Wrap the segments of a buffer in an Arrow binary array without copying them."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def list_array(values, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def span_lists(starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array of ``(start, end)`` structs with one list per segment."""
    return list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), bounds
    )
