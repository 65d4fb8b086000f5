"""Write pages as WARC files, deduplicated with revisit records, and recover valid records from corrupt archives."""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.llm import task_files
from roadtally.llm.batches import BATCH_BYTES, arrow_schema, split_batch, encode_utf8
from roadtally.llm.warc_ranges import compute_aligned_ranges
from roadtally.llm.warc_records import Gap, Record, encode_record, scan_records
from roadtally.operators.joins import join_lookup
from roadtally.sources import files
from roadtally.sources.scratch import materialize

# WARC extension fields: the record's page id, the page id a revisit refers to, and the revisit's payload size.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE = "Refers-To-Page-ID"
PAYLOAD_LENGTH = "Payload-Length"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_FILE_SUMMARY_SCHEMA = "file string, n_records long, n_bytes long"
_SCAN_SCHEMA = (
    "file string, offset long, length long, gap_reason string, "
    "record_type string, url string, headers map<string, string>, payload binary"
)


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    level: int | None = 4,
) -> DataFrame:
    """Write one record per (page_id, url, html) row to the new shared directory ``path`` and return the file manifest.

    The payload is the UTF-8 encoded html, or empty if null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest id is written as a response and the others as revisits of it. Each record
    is a separate gzip member, or uncompressed if ``level`` is None. Only digests are shuffled: each task writes its
    partition to one file, which is fully overwritten on retry.

    Every row is written, so duplicate rows with the smallest id each produce a response. Null ids sort last, and null
    ids and urls are omitted from the record. Whitespace and control characters in urls are percent-encoded. Other
    columns are ignored, and empty input produces a directory with no archives.
    """
    spark = pages.sparkSession
    if files.exists(spark, path):
        raise FileExistsError(path)
    output_dir = files.qualify_path(spark, path)
    schema = arrow_schema(_FILE_SUMMARY_SCHEMA)
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in split_batch(batch)
            for row in chunk.to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        file_path = f"{output_dir}/pages-{TaskContext.get().partitionId():06d}.warc{'' if level is None else '.gz'}"
        with task_files.create_file(file_path) as stream:
            for count, row in enumerate(chain([first_row], rows), 1):
                stream.write(encode_record(*_build_record(row, warc_date), level))
            summary = {"file": file_path, "n_records": count, "n_bytes": stream.tell()}
        yield pa.RecordBatch.from_pylist([summary], schema)

    metadata_cols = F.col("page_id").cast("long"), F.make_valid_utf8("url").alias("url")
    rows = pages.select(*metadata_cols, encode_utf8("html").alias("text")).withColumn(
        "digest", F.sha2("text", 256)
    )
    by_digest = rows.filter(F.length("text") >= min_revisit_bytes).groupBy("digest")
    originals = by_digest.agg(
        F.min("page_id").alias("original"), F.count("*").alias("rows")
    ).filter("rows > 1")
    joined = join_lookup(
        rows,
        materialize(originals.drop("rows")),
        ["digest"],
        spread_by=["page_id"],
        how="left",
    )
    joined.mapInArrow(write_partition, _FILE_SUMMARY_SCHEMA).write.parquet(
        f"{path}/manifest"
    )
    return spark.read.schema(_FILE_SUMMARY_SCHEMA).parquet(f"{path}/manifest")


def scan_warc(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = 1 << 30,
    split_bytes: int = 2 << 30,
) -> DataFrame:
    """Return one row per valid record or gap (unreadable range) in the ``.warc`` and ``.warc.gz`` files under ``path``.

    All rows have ``file``, ``offset`` and ``length``. Records also have ``record_type``, ``url``, ``headers`` (keyed by
    lowercase name) and ``payload``; gaps have only a ``gap_reason``. A record is valid if its gzip member decompresses
    with the correct checksum, its header is complete, it ends at its declared length and its digest matches. Records
    or members larger than ``max_record_bytes`` are reported as gaps, and empty files produce no rows.

    Tasks stream one record at a time. Files larger than ``split_bytes`` are split across tasks, which gives the same
    result at the cost of reading them twice. Typical 1 GB archives are read once.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be positive")
    schema = arrow_schema(_SCAN_SCHEMA)

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for byte_range in chain.from_iterable(batch.to_pylist() for batch in batches):
            with task_files.open_buffered(byte_range["path"]) as stream:
                for entry in scan_records(
                    stream, max_record_bytes, byte_range["start"], byte_range["end"]
                ):
                    rows.append(_to_scan_row(byte_range["path"], entry))
                    buffered_bytes += len(rows[-1].get("payload", b"")) + 1024
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    archives = reader.load(path).select("path", "length")
    is_large = F.col("length") > split_bytes
    ranges = archives.filter(~is_large).selectExpr(
        "path", "0L AS start", "length AS end"
    )
    if not archives.filter(is_large).isEmpty():
        ranges = ranges.unionByName(
            compute_aligned_ranges(
                archives.filter(is_large), split_bytes, max_record_bytes
            )
        )
    return ranges.mapInArrow(read_ranges, _SCAN_SCHEMA)


def salvage_warc(
    spark: SparkSession, path: str, destination: str, **scan_options: int
) -> tuple[DataFrame, DataFrame]:
    """Run :func:`scan_warc` with ``scan_options``, write a new table, and return valid records and quarantined gaps."""
    scan = scan_warc(spark, path, **scan_options).withColumn(
        "status", F.expr("if(gap_reason IS NULL, 'valid', 'quarantined')")
    )
    scan.write.partitionBy("status").parquet(destination)
    stored = spark.read.schema(scan.schema).parquet(destination)
    gaps = stored.filter("status = 'quarantined'").select(
        "file", "offset", "length", "gap_reason"
    )
    return stored.filter("status = 'valid'").drop("status", "gap_reason"), gaps


def _build_record(page: dict, warc_date: str) -> tuple[dict, bytes]:
    """Build the WARC headers and content block for a page."""
    is_revisit = page["original"] not in (None, page["page_id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": page["url"]
        and re.sub(
            r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", page["url"]
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID: page["page_id"],
    }
    http_header = _HTTP_HEADER % len(page["text"])
    if not is_revisit:
        return headers, http_header + page["text"]
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(page["original"], page["digest"]),
    }
    return (
        headers
        | revisit_headers
        | {REFERS_TO_PAGE: page["original"], PAYLOAD_LENGTH: len(page["text"])},
        http_header,
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _to_scan_row(file: str, entry: Record | Gap) -> dict:
    location = {"file": file, "offset": entry.offset, "length": entry.length}
    if isinstance(entry, Gap):
        return location | {"gap_reason": entry.reason}
    metadata = {
        "record_type": entry.headers["warc-type"],
        "url": entry.headers.get("warc-target-uri"),
    }
    return (
        location
        | metadata
        | {"headers": list(entry.headers.items()), "payload": entry.payload}
    )
