"""Detect benchmark contamination in training text, using one FM-index per shard.

Each task splits its documents into shards of about 2 MB, indexes each shard's words, runs a backward search for every
benchmark n-gram and merges the matches into spans. The corpus is never shuffled, and words are compared
exactly.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.llm import arrays
from roadtally.llm.arrays import Texts, WordSpans, byte_class
from roadtally.llm.batches import (
    Columns,
    with_batch_columns,
    temp_column_name,
    encode_utf8,
)
from roadtally.llm.fm_index import FmIndex
from roadtally.llm.prefix_sums import with_exclusive_prefix_sum
from roadtally.sources.scratch import materialize

# Matches digits, letters and all non-ASCII bytes. Assumes A-Z have already been lowercased.
_WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_SEPARATOR, _FIRST_WORD = 1, 2
_SPANS_TYPE = "array<struct<start: long, end: long>>"


class _BenchmarkNgrams(NamedTuple):
    """The distinct n-grams of a benchmark block as spans of word ids, with the items that contain each n-gram."""

    vocabulary: pa.Array
    word_ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    max_hit_percent: int = 5,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Annotate each row of ``docs`` with the overlap between its full ``text`` and ``benchmark`` (item_id, text).

    Every ``ngram_size`` consecutive words of an item form an n-gram; a shorter item counts as a single n-gram. A hit is
    a document word inside an n-gram match. These columns are added, replacing any with the same name: ``n_words``,
    ``n_hit``, ``spans`` (merged ranges of hits, by word position), ``clean_text`` (the text without those spans),
    ``item_ids`` (sorted distinct strings) and ``contaminated`` (true if there is at least one hit and hits make up at
    least ``max_hit_percent`` of the words).

    Null and empty texts have no words, in both documents and items, and an empty benchmark matches nothing. An item
    with a null id still matches but is omitted from ``item_ids``. Rows of ``docs`` are processed independently, so null
    and duplicate ids pass through. The benchmark is broadcast in blocks of ``block_bytes``, with one pass over the
    corpus per block.
    """
    result = docs.withColumns(
        {
            "spans": F.array().cast(_SPANS_TYPE),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    for block_index, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        result = _search_block(
            materialize(result) if block_index else result,
            _build_benchmark_ngrams(items, ngram_size),
        )
    n_hit = F.col("n_hit")
    return result.withColumn(
        "contaminated",
        (n_hit > 0) & (100 * n_hit >= max_hit_percent * F.col("n_words")),
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the items as Arrow tables of at most ``block_bytes`` plus one item, or one empty table if there are none."""
    items = benchmark.select(
        F.col("item_id").cast("string"), encode_utf8("text").alias("text")
    )
    item_bytes = (
        F.octet_length("text") + F.coalesce(F.octet_length("item_id"), F.lit(0)) + 1
    )
    if (items.agg(F.sum(item_bytes)).first()[0] or 0) <= block_bytes:
        yield items.toArrow()
        return
    with_offsets = with_exclusive_prefix_sum(
        items.distinct(), [], ["item_id", "text"], item_bytes, "before"
    )
    with_offsets = materialize(
        with_offsets.withColumn("block", F.expr(f"before DIV {block_bytes}"))
    )
    for block in range(with_offsets.agg(F.max("block")).first()[0] + 1):
        if len(table := with_offsets.filter(F.col("block") == block).toArrow()):
            yield table


def _search_block(docs: DataFrame, ngrams: _BenchmarkNgrams) -> DataFrame:
    broadcast_ngrams = docs.sparkSession.sparkContext.broadcast(tuple(ngrams))
    block_items_col = temp_column_name()

    def search(shard: pa.RecordBatch) -> Columns:
        columns = _search_shard(shard, _BenchmarkNgrams(*broadcast_ngrams.value))
        return columns | {block_items_col: columns["item_ids"]}

    added_schema = f"n_words long, n_hit long, spans {_SPANS_TYPE}, clean_text string, {block_items_col} array<string>"
    annotated = with_batch_columns(
        docs, search, added_schema, text=encode_utf8("text"), spans=F.col("spans")
    )
    item_ids = F.array_sort(F.array_compact(F.array_union("item_ids", block_items_col)))
    return annotated.withColumns(
        {"item_ids": item_ids, "clean_text": F.coalesce("clean_text", "text")}
    ).drop(block_items_col)


def _encode_words(texts: Texts) -> tuple[WordSpans, pa.DictionaryArray]:
    texts = texts.lower()
    words = texts.words(_WORD_BYTES)
    word_bytes = texts.data.compress(texts.flags(_WORD_BYTES))
    return (
        words,
        arrays.binary_array(
            word_bytes, arrays.offsets(words.ends - words.starts)
        ).dictionary_encode(),
    )


def _build_benchmark_ngrams(items: pa.Table, ngram_size: int) -> _BenchmarkNgrams:
    words, encoded = _encode_words(Texts.of(items["text"]))
    word_ids = encoded.indices.to_numpy()
    word_counts = np.diff(words.bounds)
    ngram_counts = np.maximum(word_counts - ngram_size + 1, np.minimum(word_counts, 1))
    starts = arrays.concat_ranges(words.bounds[:-1], ngram_counts)
    lengths = np.repeat(np.minimum(word_counts, ngram_size), ngram_counts)
    sort_keys = [
        np.where(
            offset < lengths, word_ids[starts + np.minimum(offset, lengths - 1)], -1
        )
        for offset in range(ngram_size)
    ]
    order = np.lexsort(sort_keys)
    item_bounds = arrays.run_bounds(
        arrays.flag_run_starts(*(key[order] for key in sort_keys))
    )
    distinct = order[item_bounds[:-1]]
    item_indices = arrays.segment_ids(arrays.offsets(ngram_counts))[order]
    item_ids = items["item_id"].combine_chunks()
    return _BenchmarkNgrams(
        encoded.dictionary,
        word_ids,
        starts[distinct],
        lengths[distinct],
        item_bounds,
        item_indices,
        item_ids,
    )


def _search_shard(shard: pa.RecordBatch, ngrams: _BenchmarkNgrams) -> dict:
    """Index the shard's words, with a separator after each document, and look up all benchmark n-grams."""
    texts = Texts.of(shard["text"])
    words, encoded = _encode_words(texts)
    index = FmIndex(
        np.insert(
            encoded.indices.to_numpy() + _FIRST_WORD, words.bounds[1:], _SEPARATOR
        )
    )
    doc_starts = words.bounds + np.arange(len(words.bounds))

    benchmark_word_ids = (
        pc.index_in(encoded.dictionary, ngrams.vocabulary).fill_null(-1).to_numpy()
    )
    symbols = np.zeros(len(ngrams.vocabulary) + 1, np.int64)
    symbols[benchmark_word_ids] = np.arange(len(benchmark_word_ids)) + _FIRST_WORD
    ngram_indices, positions = index.find(
        symbols[ngrams.word_ids], ngrams.starts, ngrams.lengths
    )

    previous_spans = shard["spans"].flatten()
    previous_offsets = np.repeat(doc_starts[:-1], shard["spans"].value_lengths())
    starts, ends = arrays.merge_spans(
        np.concatenate(
            [positions, previous_offsets + previous_spans.field("start").to_numpy()]
        ),
        np.concatenate(
            [
                positions + ngrams.lengths[ngram_indices],
                previous_offsets + previous_spans.field("end").to_numpy(),
            ]
        ),
    )
    bounds = np.searchsorted(starts, doc_starts)
    doc_indices = arrays.segment_ids(bounds)
    return {
        "n_words": np.diff(words.bounds),
        "n_hit": arrays.segment_sums(ends - starts, bounds),
        "spans": arrays.span_lists(
            starts - doc_starts[doc_indices], ends - doc_starts[doc_indices], bounds
        ),
        "clean_text": [
            None if cleaned is None else cleaned.decode(errors="replace")
            for cleaned in texts.without(
                words.starts[starts - doc_indices],
                words.ends[ends - doc_indices - 1],
                bounds,
            )
        ],
        "item_ids": _group_items_by_document(
            ngrams,
            ngram_indices,
            np.searchsorted(doc_starts, positions, "right") - 1,
            len(shard),
        ),
    }


def _group_items_by_document(
    ngrams: _BenchmarkNgrams,
    ngram_indices: np.ndarray,
    doc_indices: np.ndarray,
    n_docs: int,
) -> pa.Array:
    doc_indices, ngram_indices = np.divmod(
        np.unique(doc_indices << 32 | ngram_indices), 1 << 32
    )
    item_counts = (
        ngrams.item_bounds[ngram_indices + 1] - ngrams.item_bounds[ngram_indices]
    )
    item_indices = ngrams.items[
        arrays.concat_ranges(ngrams.item_bounds[ngram_indices], item_counts)
    ]
    doc_indices, item_indices = np.divmod(
        np.unique(np.repeat(doc_indices, item_counts) << 32 | item_indices), 1 << 32
    )
    return arrays.list_array(
        ngrams.item_ids.take(item_indices),
        np.searchsorted(doc_indices, np.arange(n_docs + 1)),
    )
