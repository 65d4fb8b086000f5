"""Find hash keys shared by multiple documents, among billions of mostly unique keys.

Entries are shuffled as packed binary payloads, one per key bucket, with unused bytes omitted. A key that is already
hot within one flush is known to be shared: one flagged entry is sent to the key's own bucket to mark it as hot, and
the rest are salted across buckets. This avoids skew by limiting each key to :data:`HOT_KEY_THRESHOLD` unsalted entries per flush.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadtally.llm import arrays
from roadtally.llm.batches import arrow_schema, split_batch, record_batch

HOT_KEY_THRESHOLD = 16
ENTRIES_PER_FLUSH = 1 << 18
ENTRIES_PER_BUCKET = 1 << 18

_ENTRY_DTYPE = np.dtype(
    [("key", "<u8"), ("doc_id", "<i8"), ("note", "<i8"), ("crowded", "?")]
)
_MASK_BYTES = -(-_ENTRY_DTYPE.itemsize // 8)
_PACKED_ENTRIES_SCHEMA = "bucket long, parcel binary"
_SHARED_KEYS_SCHEMA = (
    "key long, doc_id long, note long, holders long, first_doc long, least_note long"
)

Entries = tuple[np.ndarray, np.ndarray, np.ndarray]


def find_shared_keys(
    texts: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Iterator[Entries]],
    expected_entries: int,
) -> DataFrame:
    """Return the entries whose key occurs in multiple documents or is hot (over :data:`HOT_KEY_THRESHOLD` entries).

    ``extract_entries`` takes a size-bounded batch of ``texts`` and yields arrays of uniformly hashed keys, document ids
    and a caller-defined ``note``. ``expected_entries`` estimates the total entry count. Alongside those three columns,
    the result has each key's entry count (``holders``), minimum document id (``first_doc``) and minimum note
    (``least_note``). These aggregates are null for hot keys.
    """
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(num_partitions, -(-expected_entries // ENTRIES_PER_BUCKET))
    packed_schema = arrow_schema(_PACKED_ENTRIES_SCHEMA)
    shared_schema = arrow_schema(_SHARED_KEYS_SCHEMA)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entry_chunks = (
            chunk
            for batch in batches
            for sub_batch in split_batch(batch)
            for chunk in extract_entries(sub_batch)
        )
        return (
            record_batch(_pack_entries(entries, num_buckets), packed_schema)
            for entries in _loads(entry_chunks)
        )

    def reduce_bucket(bucket: pa.Table) -> pa.Table:
        return pa.table(
            record_batch(
                _select_shared_entries(_unpack_entries(bucket["parcel"].to_pylist())),
                shared_schema,
            )
        )

    return (
        texts.mapInArrow(pack_partition, _PACKED_ENTRIES_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(reduce_bucket, _SHARED_KEYS_SCHEMA)
    )


def _loads(entry_chunks: Iterator[Entries]) -> Iterator[np.ndarray]:
    buffer, num_buffered = [], 0
    for keys, doc_ids, notes in entry_chunks:
        entries = np.zeros(len(keys), _ENTRY_DTYPE)
        entries["key"], entries["doc_id"], entries["note"] = keys, doc_ids, notes
        buffer.append(entries)
        num_buffered += len(entries)
        if num_buffered >= ENTRIES_PER_FLUSH:
            yield np.concatenate(buffer)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield np.concatenate(buffer)


def _pack_entries(entries: np.ndarray, num_buckets: int) -> dict:
    """Serialize entries into one payload per bucket: a bitmask of the non-zero byte planes, followed by those planes."""
    order = np.argsort(entries["key"])
    partition_keys = entries["key"][order]
    is_run_start = arrays.flag_run_starts(partition_keys)
    counts = np.diff(arrays.run_bounds(is_run_start))
    is_hot = np.repeat(counts > HOT_KEY_THRESHOLD, counts)
    entries["crowded"][order[is_hot]] = True
    salted_indices = np.flatnonzero(is_hot & ~is_run_start)
    partition_keys[salted_indices] = arrays.splitmix64(
        partition_keys[salted_indices] + salted_indices.astype(np.uint64)
    )

    bucket_ids = (partition_keys % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    bucket_order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[bucket_order]
    rows = (
        entries.view(np.uint8)
        .reshape(len(entries), -1)
        .take(order[bucket_order], axis=0)
    )
    planes = np.ascontiguousarray(rows.T)
    starts = np.flatnonzero(arrays.flag_run_starts(bucket_ids))
    # Always include the first plane so the entry count can be recovered even if every entry is all zeros.
    is_plane_used = np.append(True, planes[1:].any(axis=1))
    mask = np.packbits(is_plane_used).tobytes()
    bodies = np.split(planes[is_plane_used], starts[1:], axis=1)
    return {
        "bucket": bucket_ids[starts],
        "parcel": [mask + body.tobytes() for body in bodies],
    }


def _unpack_entries(payloads: list[bytes]) -> np.ndarray:
    bodies_by_mask, rows = defaultdict(list), []
    for payload in payloads:
        bodies_by_mask[payload[:_MASK_BYTES]].append(
            np.frombuffer(payload, np.uint8, offset=_MASK_BYTES)
        )
    for mask, bodies in bodies_by_mask.items():
        plane_indices = np.flatnonzero(np.unpackbits(np.frombuffer(mask, np.uint8)))
        planes = np.hstack([body.reshape(len(plane_indices), -1) for body in bodies])
        rows.append(np.zeros((planes.shape[1], _ENTRY_DTYPE.itemsize), np.uint8))
        rows[-1][:, plane_indices] = planes.T
    return np.concatenate(rows).view(_ENTRY_DTYPE).ravel()


def _select_shared_entries(entries: np.ndarray) -> dict:
    order = np.argsort(entries["key"])
    keys, doc_ids, notes, hot_flags = (
        entries[name][order] for name in _ENTRY_DTYPE.names
    )
    bounds = arrays.run_bounds(arrays.flag_run_starts(keys))
    starts, counts = bounds[:-1], np.diff(bounds)
    is_hot = (counts > HOT_KEY_THRESHOLD) | np.logical_or.reduceat(hot_flags, starts)
    min_doc_ids = np.minimum.reduceat(doc_ids, starts)
    shared_groups = np.flatnonzero(
        is_hot | (min_doc_ids < np.maximum.reduceat(doc_ids, starts))
    )
    row_indices = arrays.concat_ranges(starts[shared_groups], counts[shared_groups])
    group_ids = np.repeat(shared_groups, counts[shared_groups])
    aggregates = {
        "holders": counts,
        "first_doc": min_doc_ids,
        "least_note": np.minimum.reduceat(notes, starts),
    }
    aggregates = {
        name: pa.array(values[group_ids], mask=is_hot[group_ids])
        for name, values in aggregates.items()
    }
    return aggregates | {
        "key": keys[row_indices].view(np.int64),
        "doc_id": doc_ids[row_indices],
        "note": notes[row_indices],
    }
