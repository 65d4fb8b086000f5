"""Exact substring deduplication: remove every passage that appears in an earlier document of the corpus.

A *window* is a substring of the minimum length. Identical windows must reach the same task without shuffling every byte:

1. Exact duplicates of earlier documents are handled separately.
2. Each window selects an *anchor* (its minimizer) from its own content, so identical windows have identical anchors.
   A window whose anchor appears in no other document cannot be a duplicate.
3. The remaining windows are extracted as passages and partitioned by a routing key (``route``) derived from the first
   document containing their anchor, which keeps long duplicates contiguous. Hot anchors are their own routing keys,
   and identical passages are deduplicated so each is shuffled once.
4. Each task splits its passages into shards, merges their Burrows-Wheeler transforms and derives the duplicate intervals
   from the common prefixes (:mod:`roadtally.llm.bwt_merge`). Hashes are only used for partitioning; matching compares bytes.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.llm import arrays
from roadtally.llm.arrays import GOLDEN_RATIO_64, Texts
from roadtally.llm.batches import (
    Columns,
    with_batch_columns,
    arrow_schema,
    map_text_batches,
    record_batch,
    repartition_for_compute,
    encode_utf8,
)
from roadtally.llm.bwt_merge import flag_first_occurrences
from roadtally.llm.documents import find_exact_duplicates, deduplicate_by_id
from roadtally.llm.shared_keys import Entries, find_shared_keys
from roadtally.operators.joins import broadcast_if_small, join_lookup
from roadtally.sources.scratch import materialize_as_table, materialize

# Number of windows scanned at a time. An anchor's `note` encodes its run as start * _STRETCH + (window count - 1).
_STRETCH = 1 << 15
# A route is split into single windows when it exceeds this many buckets, or this multiple of the average task size.
_MAX_BUCKETS_PER_TASK = 16
_MAX_SKEW_FACTOR = 2
# Runs of consecutive windows, as ranges of window start positions; the end is exclusive.
_RUNS_SCHEMA = "doc_id long, start long, end long"
_SPANS_SCHEMA = "doc_id long, spans array<struct<start: long, end: long>>"
_PASSAGES_SCHEMA = "route long, text binary, doc_id long, starts array<long>"


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 50, bucket_bytes: int = 128 << 10
) -> DataFrame:
    """Remove from ``text`` every substring of ``min_bytes`` bytes that also occurs in a document with a smaller ``doc_id``.

    Texts are compared as UTF-8 bytes, substrings never span documents, and all matches are evaluated against the original
    input. Repeats within a single document are retained. Adds (or overwrites) the columns ``n_bytes``, ``n_removed``,
    ``spans`` (the maximal removed byte ranges) and ``kept`` (the remaining bytes, binary because a span may end
    mid-character).

    Null text is treated as empty. Rows are deduplicated by id, keeping the text that sorts last. Rows with a null id
    cannot be ordered, so they are returned intact and do not affect other rows. ``bucket_bytes`` controls how much text
    is merged at once and does not affect the result. Empty input produces an empty result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    docs = deduplicate_by_id(docs)
    texts = docs.select(F.col("doc_id").cast("long"), encode_utf8("text").alias("text"))
    texts = texts.filter(F.col("doc_id").isNotNull() & (F.length("text") >= min_bytes))
    fingerprints = materialize_as_table(
        texts.selectExpr(
            "doc_id", "unhex(sha2(text, 256)) AS fingerprint", "length(text) AS n_bytes"
        )
    )
    exact_duplicates = find_exact_duplicates(fingerprints).selectExpr(
        "doc_id", "0L AS start", f"n_bytes - {min_bytes - 1}L AS end"
    )

    total_bytes = fingerprints.agg(F.sum("n_bytes")).first()[0] or 0
    distinct_texts = texts.join(
        broadcast_if_small(exact_duplicates.select("doc_id")), "doc_id", "anti"
    )
    candidate_runs = _find_candidate_runs(distinct_texts, total_bytes, min_bytes)
    passages = _split_skewed_partitions(
        _extract_passages(texts, candidate_runs, min_bytes), min_bytes, bucket_bytes
    )
    first_occurrences = _find_first_occurrence_runs(passages, min_bytes, bucket_bytes)

    runs = exact_duplicates.unionByName(candidate_runs.drop("route")).unionByName(
        first_occurrences
    )
    # Most documents have removed spans, so this side grows with the corpus and is not worth a broadcast size check.
    docs_with_spans = docs.drop("spans").join(
        _compute_removed_spans(runs, min_bytes), "doc_id", "left"
    )
    docs_with_spans = docs_with_spans.withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    affected_text = F.when(F.size("spans") > 0, encode_utf8("text")).otherwise(
        F.lit(b"")
    )
    deduplicated = with_batch_columns(
        docs_with_spans,
        _remove_spans,
        "kept binary",
        text=affected_text,
        spans=F.col("spans"),
    )
    n_bytes = F.length(encode_utf8("text")).cast("long")
    remaining_text = F.coalesce("kept", encode_utf8("text"))
    return deduplicated.withColumns(
        {
            "n_bytes": n_bytes,
            "n_removed": n_bytes - F.length(remaining_text),
            "kept": remaining_text,
        }
    )


def _anchor_bytes(width: int) -> int:
    return 8 * max(1, width // 16)


def _find_candidate_runs(texts: DataFrame, total_bytes: int, width: int) -> DataFrame:
    """Return the runs of windows with shared anchors. All occurrences of an anchor get the same routing key."""
    expected_entries = 2 * total_bytes // (width - _anchor_bytes(width) + 2)
    anchors = find_shared_keys(
        texts, partial(_extract_anchors, width=width), expected_entries
    ).selectExpr(
        "doc_id",
        f"note DIV {_STRETCH} AS start",
        f"note DIV {_STRETCH} + note % {_STRETCH} + 1 AS end",
        f"if(holders IS NULL, key, xxhash64(first_doc, least_note DIV {_STRETCH**2})) AS route",
    )
    ddl = f"{_RUNS_SCHEMA}, route long"
    schema = arrow_schema(ddl)

    def merge_adjacent_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_id, start, end, route = (column.to_numpy() for column in batch.columns)
            is_run_start = arrays.flag_run_starts(doc_id, route, start // _STRETCH)
            is_run_start[1:] |= start[1:] != end[:-1]
            merged = {
                "doc_id": doc_id[is_run_start],
                "start": start[is_run_start],
                "route": route[is_run_start],
            }
            yield record_batch(
                merged | {"end": end[arrays.run_bounds(is_run_start)[1:] - 1]}, schema
            )

    return materialize_as_table(
        anchors.repartition("doc_id")
        .sortWithinPartitions("doc_id", "start")
        .mapInArrow(merge_adjacent_runs, ddl)
    )


def _extract_anchors(batch: pa.RecordBatch, width: int) -> Iterator[Entries]:
    """Yield one entry per run of windows with the same anchor. An anchor starts at the 8-byte n-gram with the smallest hash."""
    texts = Texts.of(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()
    byte_ngrams = texts.eights()
    num_candidates = width - _anchor_bytes(width) + 1
    # Windows that start between an even-indexed boundary and the next one lie within a single text.
    boundaries = np.column_stack(
        [texts.bounds[:-1], texts.bounds[1:] - width + 1]
    ).ravel()
    position_mask = np.uint64((1 << (_STRETCH + num_candidates).bit_length()) - 1)
    for chunk_start in range(0, boundaries[-1], _STRETCH):
        num_windows = min(_STRETCH, boundaries[-1] - chunk_start)
        min_hashes = (
            byte_ngrams[chunk_start : chunk_start + num_windows + num_candidates - 1]
            * GOLDEN_RATIO_64
            & ~position_mask
        )
        min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
        num_covered = 1
        while num_covered < num_candidates:
            step = min(num_covered, num_candidates - num_covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            num_covered = num_covered + step

        is_run_start = arrays.flag_run_starts(min_hashes)
        is_run_start[
            boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, [chunk_start, chunk_start + num_windows]
                    )
                )
            ]
            - chunk_start
        ] = True
        starts = np.flatnonzero(is_run_start)
        anchor_starts = chunk_start + (min_hashes[starts] & position_mask).astype(
            np.int64
        )
        keys = np.zeros(len(starts), np.uint64)
        for offset in range(0, _anchor_bytes(width), 8):
            keys = arrays.splitmix64(keys + byte_ngrams[anchor_starts + offset])

        segment_ids = np.searchsorted(boundaries, chunk_start + starts, "right") - 1
        is_new_key = arrays.flag_run_starts(keys, segment_ids)
        starts = starts[is_new_key]
        keys = keys[is_new_key]
        segment_ids = segment_ids[is_new_key]
        encoded_runs = (
            (chunk_start + starts - boundaries[segment_ids]) * _STRETCH
            + np.diff(starts, append=num_windows)
            - 1
        )
        is_within_text = segment_ids % 2 == 0
        yield keys[is_within_text], doc_ids[
            segment_ids[is_within_text] // 2
        ], encoded_runs[is_within_text]


def _extract_passages(
    texts: DataFrame, candidate_runs: DataFrame, width: int
) -> DataFrame:
    """Return the distinct candidate passages per route, each with its first document and its offsets in that document."""

    def slice_passages(batch: pa.RecordBatch) -> Columns:
        starts_by_passage = defaultdict(list)
        runs = batch["runs"].flatten()
        documents = list(zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()))
        row_indices = np.repeat(
            np.arange(len(batch)), batch["runs"].value_lengths()
        ).tolist()
        for row_index, start, end, route in zip(
            row_indices, *(field.to_numpy().tolist() for field in runs.flatten())
        ):
            doc_id, text = documents[row_index]
            starts_by_passage[route, text[start : end + width - 1], doc_id].append(
                start
            )
        return _to_passage_columns(starts_by_passage)

    runs_by_doc = candidate_runs.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end", "route")).alias("runs")
    )
    candidate_texts = texts.join(
        broadcast_if_small(materialize(candidate_runs.select("doc_id").distinct())),
        "doc_id",
        "semi",
    )
    return materialize_as_table(
        _deduplicate_passages(
            map_text_batches(
                candidate_texts.join(runs_by_doc, "doc_id"),
                slice_passages,
                _PASSAGES_SCHEMA,
            )
        )
    )


def _to_passage_columns(
    starts_by_passage: dict[tuple[int, bytes, int], list[int]],
) -> Columns:
    routes, texts, doc_ids = zip(*starts_by_passage)
    return {
        "route": routes,
        "text": texts,
        "doc_id": doc_ids,
        "starts": list(starts_by_passage.values()),
    }


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    """Keep only the first document for each passage; in later documents all of its windows are known duplicates."""
    first_occurrence = F.min(F.struct("doc_id", "starts")).alias("first")
    return (
        passages.groupBy("route", "text")
        .agg(first_occurrence)
        .select("route", "text", "first.*")
    )


def _split_skewed_partitions(
    passages: DataFrame, width: int, bucket_bytes: int
) -> DataFrame:
    """Split routes that would cause oversized or straggler tasks into single windows, each routed by its own hash."""

    def explode_windows(batch: pa.RecordBatch) -> Columns:
        starts_by_window = defaultdict(list)
        for row in batch.to_pylist():
            for offset in range(len(row["text"]) - width + 1):
                window = row["text"][offset : offset + width]
                starts_by_window[0, window, row["doc_id"]] += [
                    start + offset for start in row["starts"]
                ]
        return _to_passage_columns(starts_by_window)

    num_partitions = int(passages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bytes_per_task = max(bucket_bytes, _count_text_bytes(passages) // num_partitions)
    max_route_bytes = min(
        _MAX_BUCKETS_PER_TASK * bucket_bytes, _MAX_SKEW_FACTOR * bytes_per_task
    )
    route_sizes = passages.groupBy("route").agg(F.sum(F.length("text")).alias("load"))
    skewed_routes = materialize(route_sizes.filter(F.col("load") > max_route_bytes))
    if skewed_routes.isEmpty():
        return passages
    flagged_passages = join_lookup(
        passages, skewed_routes, ["route"], spread_by=["text"], how="left"
    )
    windows = (
        map_text_batches(
            flagged_passages.filter("load IS NOT NULL"),
            explode_windows,
            _PASSAGES_SCHEMA,
            max_bytes=128 << 10,
        )
        .groupBy("text", "doc_id")
        .agg(F.flatten(F.collect_list("starts")).alias("starts"))
        .withColumn("route", F.xxhash64("text"))
    )
    return (
        flagged_passages.filter("load IS NULL")
        .drop("load")
        .unionByName(materialize_as_table(_deduplicate_passages(windows)))
    )


def _count_text_bytes(passages: DataFrame) -> int:
    return passages.agg(F.sum(F.length("text"))).first()[0] or 0


def _find_first_occurrence_runs(
    passages: DataFrame, width: int, bucket_bytes: int
) -> DataFrame:
    """Return the runs of windows in ``passages`` that do not occur in any earlier document."""
    schema = arrow_schema(_RUNS_SCHEMA)

    def find_runs_in_bucket(bucket: pa.Table) -> pa.Table:
        texts = Texts.of(bucket["text"])
        doc_ids = bucket["doc_id"].to_numpy()
        passage_starts = bucket["starts"]
        endpoints = np.flatnonzero(
            np.diff(flag_first_occurrences(texts, doc_ids, width), prepend=False)
        )
        passage_ids = np.searchsorted(texts.bounds, endpoints[::2], "right") - 1
        passage_starts = passage_starts.combine_chunks().take(passage_ids)
        run_ids = np.repeat(np.arange(len(passage_ids)), passage_starts.value_lengths())
        shifts = (
            passage_starts.flatten().to_numpy() - texts.bounds[passage_ids[run_ids]]
        )
        runs = {
            "doc_id": doc_ids[passage_ids[run_ids]],
            "start": endpoints[::2][run_ids] + shifts,
            "end": endpoints[1::2][run_ids] + shifts,
        }
        return pa.table(record_batch(runs, schema))

    num_buckets = _count_text_bytes(passages) // bucket_bytes + 1
    bucketed = repartition_for_compute(
        passages.withColumn("bucket", F.pmod("route", F.lit(num_buckets))).drop(
            "route"
        ),
        "bucket",
    )
    return bucketed.groupBy("bucket").applyInArrow(find_runs_in_bucket, _RUNS_SCHEMA)


def _compute_removed_spans(runs: DataFrame, width: int) -> DataFrame:
    """Return the merged byte spans to remove, for each document that has any.

    First occurrences lie inside candidate runs, so a window is a duplicate if an odd number of run endpoints precede it.
    """
    schema = arrow_schema(_SPANS_SCHEMA)

    def build_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Offset each document into its own widely spaced position range so spans never merge across documents.
            doc_offsets = np.arange(len(batch) + 1) << 32
            endpoints = np.sort(
                batch["edges"].flatten().to_numpy()
                + np.repeat(doc_offsets[:-1], batch["edges"].value_lengths())
            )
            is_nonempty = endpoints[::2] < endpoints[1::2]
            starts, ends = arrays.merge_spans(
                endpoints[::2][is_nonempty], endpoints[1::2][is_nonempty] + width - 1
            )
            spans = arrays.span_lists(
                starts % doc_offsets[1],
                ends % doc_offsets[1],
                np.searchsorted(starts, doc_offsets),
            )
            yield record_batch({"doc_id": batch["doc_id"], "spans": spans}, schema)

    endpoints_by_doc = runs.groupBy("doc_id").agg(
        F.flatten(F.collect_list(F.array("start", "end"))).alias("edges")
    )
    return materialize_as_table(
        endpoints_by_doc.mapInArrow(build_spans, _SPANS_SCHEMA).filter(
            "size(spans) > 0"
        )
    )


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    texts = Texts.of(batch["text"])
    bounds = arrays.offsets(batch["spans"].value_lengths())
    spans = batch["spans"].flatten()
    text_offsets = texts.bounds[arrays.segment_ids(bounds)]
    starts, ends = (
        text_offsets + spans.field(name).to_numpy() for name in ("start", "end")
    )
    return {"kept": texts.without(starts, ends, bounds)}
