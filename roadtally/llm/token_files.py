"""On-disk format for tokenized corpora: shards of compressed bit or byte planes, plus a chunk index.

A dataset is a directory. ``shards/`` holds one file per range of document ids. Each file is a sequence of chunks with a
fixed number of token ids (see :mod:`roadtally.llm.planes`); only its last chunk may be shorter. ``index/`` is a Parquet
table with one row per chunk: its ``shard``, ``chunk`` number, byte ``offset``, the dataset-wide position ``start`` of its
first token, ``n_ids``, and the ``documents`` that begin in it. The index is written last, so a dataset without
one is incomplete.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from pathlib import Path
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.llm import task_files
from roadtally.llm.batches import (
    arrow_schema,
    split_batch,
    bounded_transfers,
    record_batch,
    release_freed_memory,
    repartition_for_compute,
    encode_utf8,
)
from roadtally.llm.planes import PLANE_BITS, pack_chunk, read_chunk
from roadtally.llm.prefix_sums import with_exclusive_prefix_sum
from roadtally.llm.tokenizing import BatchEncoder
from roadtally.sources import files
from roadtally.sources.scratch import materialize_as_table

MAX_TOKENIZER_BYTES = 64 << 20
# Encoding needs about 15x the text size in memory. Sized to fit one Arrow batch, which can exceed its limit by one row.
_ENCODING_BYTES = 3 << 20
_CHUNKS_PER_READ = 8
_CHUNKS_SCHEMA = (
    "shard int, chunk int, offset long, n_ids long, "
    "documents array<struct<doc_id: long, position: int, n_tokens: long>>"
)
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


@dataclass(frozen=True)
class StorageLayout:
    """Storage options for token ids: ``bit`` or ``byte`` planes, ids per block, and Zstandard compression level."""

    planes: str = "byte"
    block_ids: int = 1 << 17
    level: int = 3

    def __post_init__(self):
        if self.planes not in PLANE_BITS or self.block_ids < 1:
            raise ValueError("planes must be 'bit' or 'byte', and block_ids positive")


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_token_id: int = 0,
    layout: StorageLayout = StorageLayout(),
) -> None:
    """Tokenize each row's full ``text``, append ``eos_token_id`` and write the token ids in ascending ``doc_id`` order.

    ``path`` must not exist yet and must be accessible to all executors. ``tokenizer_file`` is a local JSON file for the
    ``tokenizers`` library. Null or empty text produces only the EOS token, and long text spans as many chunks as needed.
    Every row is written: null ids sort first and rows with the same id are ordered by text. Other columns are ignored,
    and empty input produces an empty index. A shard's content depends only on its range, so task retries are idempotent.
    """
    spark = docs.sparkSession
    if files.exists(spark, path):
        raise FileExistsError(path)
    if Path(tokenizer_file).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{tokenizer_file} is too large to send to every executor")
    # Workers reuse their copy of a broadcast across tasks, so storing the encoder in it also preserves its word cache.
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )
    dataset_dir = files.qualify_path(spark, path)
    schema = arrow_schema(_CHUNKS_SCHEMA)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        if "encoder" not in tokenizer_broadcast.value:
            release_freed_memory()
            tokenizer_broadcast.value["encoder"] = BatchEncoder(
                tokenizer_broadcast.value["definition"]
            )
        encoder = tokenizer_broadcast.value["encoder"]
        shard = TaskContext.get().partitionId()
        with task_files.create_file(_shard_path(dataset_dir, shard)) as stream:
            writer = _ShardWriter(stream, shard, layout)
            for batch in chain([first_batch], batches):
                for sub_batch in split_batch(batch, _ENCODING_BYTES):
                    token_ids, bounds = encoder.encode(sub_batch["text"])
                    writer.add(
                        sub_batch["doc_id"].to_pylist(),
                        np.diff(bounds) + 1,
                        np.insert(token_ids, bounds[1:], eos_token_id),
                    )
                    yield pa.RecordBatch.from_pylist(
                        writer.write_blocks(layout.block_ids), schema
                    )
                    release_freed_memory()
            yield pa.RecordBatch.from_pylist(writer.write_blocks(1), schema)

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    # Also partition by a text prefix to spread rows with null or duplicate ids; a prefix is enough to preserve their order.
    partitioned = texts.select(
        "doc_id", encode_utf8("text").alias("text")
    ).repartitionByRange("doc_id", F.substring("text", 1, 16))
    with bounded_transfers(spark):
        chunks = materialize_as_table(
            partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
                write_shard, _CHUNKS_SCHEMA
            )
        )
    with_exclusive_prefix_sum(
        chunks, [], ["shard", "chunk"], F.col("n_ids"), "start"
    ).write.parquet(f"{path}/index")


def read_tokens(
    spark: SparkSession, path: str, doc_ids: tuple[int, int] | None = None
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (its token offset in the dataset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian uint32 token ids, including the EOS token. If ``doc_ids`` is given as an
    inclusive (min, max) range, only the chunks containing those documents are read. A corrupt chunk fails the job.
    """
    dataset_dir = files.qualify_path(spark, path)
    schema = arrow_schema(_DOCUMENTS_SCHEMA)
    index = spark.read.parquet(f"{path}/index")
    if doc_ids:
        index = index.withColumn(
            "documents",
            F.filter(
                "documents", lambda document: document["doc_id"].between(*doc_ids)
            ),
        )

    def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker that previously wrote shards has dropped its encoder by now, so release that memory.
        release_freed_memory()
        entries = (
            batch.slice(row, 1).to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        )
        for shard, shard_entries in groupby(entries, lambda entry: entry["shard"]):
            with task_files.open_file(_shard_path(dataset_dir, shard)) as stream:
                yield from (
                    record_batch(columns, schema)
                    for columns in _read_documents(stream, shard_entries)
                )

    partitioned_index = repartition_for_compute(
        index.filter("size(documents) > 0"),
        "shard",
        F.expr(f"chunk DIV {_CHUNKS_PER_READ}"),
    )
    return partitioned_index.sortWithinPartitions("shard", "chunk").mapInArrow(
        read_chunks, _DOCUMENTS_SCHEMA
    )


def _shard_path(dataset_dir: str, shard: int) -> str:
    return f"{dataset_dir}/shards/{shard:06d}.planes"


class _ShardWriter:
    """Buffers the token ids of consecutive documents, splits them into blocks and writes each block as a chunk."""

    def __init__(self, stream: BinaryIO, shard: int, layout: StorageLayout):
        self.stream = stream
        self.shard = shard
        self.layout = layout
        self.written = 0
        self.pending = np.zeros(0, np.uint32)
        self.documents_by_chunk: dict[int, list[dict]] = {}

    def add(
        self, doc_ids: list[int | None], lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        position = len(self.pending)
        for doc_id, length in zip(doc_ids, lengths.tolist()):
            relative_chunk, position_in_chunk = divmod(position, self.layout.block_ids)
            entry = {
                "doc_id": doc_id,
                "position": position_in_chunk,
                "n_tokens": length,
            }
            self.documents_by_chunk.setdefault(
                self.written + relative_chunk, []
            ).append(entry)
            position += length
        self.pending = np.concatenate([self.pending, token_ids])

    def write_blocks(self, min_pending: int) -> list[dict]:
        """Write chunks while at least ``min_pending`` token ids are buffered, and return their index rows."""
        entries = []
        while len(self.pending) >= min_pending:
            block, self.pending = np.split(self.pending, [self.layout.block_ids])
            entry = {
                "shard": self.shard,
                "chunk": self.written,
                "offset": self.stream.tell(),
                "n_ids": len(block),
            }
            entries.append(
                entry | {"documents": self.documents_by_chunk.pop(self.written, [])}
            )
            self.stream.write(
                pack_chunk(block, PLANE_BITS[self.layout.planes], self.layout.level)
            )
            self.written += 1
        return entries


def _read_documents(
    stream: BinaryIO, entries: Iterator[dict]
) -> Iterator[dict[str, list]]:
    """Yield the documents that begin in each chunk, caching the last chunk read for reuse by the next index entry."""
    cached_chunk_id, cached_block = None, None
    for entry in entries:
        if entry["chunk"] != cached_chunk_id:
            stream.seek(entry["offset"])
            cached_block = read_chunk(stream)
        documents, blocks = entry["documents"], [cached_block]
        remaining_tokens = (
            documents[-1]["position"] + documents[-1]["n_tokens"] - len(cached_block)
        )
        while remaining_tokens > 0:
            blocks.append(read_chunk(stream))
            remaining_tokens -= len(blocks[-1])
        cached_chunk_id, cached_block, token_ids = (
            entry["chunk"] + len(blocks) - 1,
            blocks[-1],
            np.concatenate(blocks),
        )
        yield {
            "doc_id": [document["doc_id"] for document in documents],
            "start": [entry["start"] + document["position"] for document in documents],
            "n_tokens": [document["n_tokens"] for document in documents],
            "ids": [
                token_ids[document["position"] :][: document["n_tokens"]].tobytes()
                for document in documents
            ],
        }
