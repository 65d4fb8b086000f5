"""Document-level text statistics for distinguishing prose from spam, menus and generated filler."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadtally.llm import arrays
from roadtally.llm.arrays import Texts, WordSpans, byte_class
from roadtally.llm.batches import Columns, with_batch_columns, encode_utf8

REPEAT_WINDOW = 8
# The byte class counted by each statistic. A code point is counted by its leading byte.
_COUNTED_BYTES = {
    "word_chars": byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_capitals": byte_class(rb"[A-Z]"),
    "n_digits": byte_class(rb"[0-9]"),
    "n_exclamations": byte_class(rb"[!?]"),
    "n_stops": byte_class(rb"[.,;:]"),
}
STATISTICS = (
    "n_words",
    *_COUNTED_BYTES,
    "n_distinct_words",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the :data:`STATISTICS` columns computed from ``text``; all are 0 for null or empty text.

    Words are separated by ASCII whitespace. ``word_chars`` counts their code points, ``n_lines`` counts non-blank
    lines, and ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by an 8-gram that occurs more than once in the text, including its first occurrence. Words and n-grams are
    compared within each text using 64-bit hashes.
    """
    return with_batch_columns(
        docs,
        _compute_statistics,
        ", ".join(f"{name} long" for name in STATISTICS),
        text=encode_utf8("text"),
    )


def _compute_statistics(batch: pa.RecordBatch) -> Columns:
    texts = Texts.of(batch["text"])
    spans = list(zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist()))
    words = texts.words()
    word_hashes = texts.hashes(words.starts, words.ends)
    counts = {
        "n_words": np.diff(words.bounds),
        "n_repeat_words": _count_repeated_words(word_hashes, words),
    }
    for name, lookup_table in _COUNTED_BYTES.items():
        flags = texts.flags(lookup_table)
        counts[name] = [np.count_nonzero(flags[start:end]) for start, end in spans]

    arrays.sort_segments(word_hashes, words.bounds)
    counts["n_distinct_words"] = arrays.segment_sums(
        arrays.flag_run_starts(word_hashes, arrays.segment_ids(words.bounds)),
        words.bounds,
    )
    lines_by_doc = [
        list(filter(bytes.strip, texts.raw[start:end].split(b"\n")))
        for start, end in spans
    ]
    return counts | {
        "n_lines": list(map(len, lines_by_doc)),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_doc],
    }


def _count_repeated_words(word_hashes: np.ndarray, words: WordSpans) -> np.ndarray:
    ngram_hashes, bounds = arrays.window_hashes(
        word_hashes, words.bounds, REPEAT_WINDOW
    )
    ngram_hashes += (
        arrays.segment_ids(bounds).astype(np.uint64) * arrays.GOLDEN_RATIO_64
    )
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(~arrays.flag_run_starts(ngram_hashes[order]))
    ngram_starts = arrays.concat_ranges(words.bounds[:-1], np.diff(bounds))[
        order[np.concatenate([duplicate_indices - 1, duplicate_indices])]
    ]
    is_repeated = np.zeros(len(word_hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[ngram_starts + offset] = True
    return arrays.segment_sums(is_repeated, words.bounds)
