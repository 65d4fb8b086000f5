"""Split large archives into byte ranges that can be scanned in parallel with the same result as a sequential read.

A task that starts mid-file resynchronizes at the next valid record, as it would after corruption. That record may be
a false positive embedded in another record's payload. Each range is therefore scanned first to find its end offset,
and any range that does not start where the preceding ranges end is rescanned from there, until all are contiguous.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtally.llm import task_files
from roadtally.llm.batches import arrow_schema
from roadtally.llm.warc_records import find_first_record_offset, scan_records
from roadtally.sources.scratch import materialize

_RANGE_SCHEMA = "path string, cut long, start long, end long"


def compute_aligned_ranges(
    archives: DataFrame, split_bytes: int, max_record_bytes: int
) -> DataFrame:
    """Return contiguous (path, start, end) ranges covering ``archives`` (path, length), about one per partition.

    A range contains the records that start within ``split_bytes`` of its split offset (``cut``), plus the gaps that
    follow them.
    """
    splits = archives.selectExpr(
        "path", f"explode(sequence(0L, length - 1, {split_bytes}L)) AS cut"
    )
    splits = splits.withColumn("start", F.expr("if(cut = 0, 0L, NULL)"))
    ranges = materialize(_resolve_range_bounds(splits, split_bytes, max_record_bytes))
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("cut")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    while True:
        with_prev_end = ranges.withColumn(
            "reached", F.coalesce(F.max("end").over(preceding_window), F.lit(0))
        )
        misaligned = with_prev_end.filter("NOT start <=> reached").selectExpr(
            "path", "cut", "reached AS start"
        )
        if misaligned.isEmpty():
            return _repartition_per_range(ranges.filter("start < end").drop("cut"))
        aligned = with_prev_end.filter("start = reached").drop("reached")
        ranges = materialize(
            aligned.unionByName(
                _resolve_range_bounds(misaligned, split_bytes, max_record_bytes)
            )
        )


def _resolve_range_bounds(
    ranges: DataFrame, split_bytes: int, max_record_bytes: int
) -> DataFrame:
    """Add each range's ``end``. A null ``start`` resolves to the first valid record; if there is none, both are null."""
    schema = arrow_schema(_RANGE_SCHEMA)

    def resolve_range(path: str, cut: int, start: int | None) -> dict:
        stop, end = cut + split_bytes, None
        with task_files.open_buffered(path) as stream:
            if start is None:
                start = find_first_record_offset(stream, max_record_bytes, cut, stop)
            if start is not None:
                entries = scan_records(stream, max_record_bytes, start, stop)
                end = max(
                    (entry.offset + entry.length for entry in entries), default=start
                )
        return {"path": path, "cut": cut, "start": start, "end": end}

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(
                [resolve_range(**row) for row in batch.to_pylist()], schema
            )
            for batch in batches
        )

    return _repartition_per_range(ranges).mapInArrow(resolve_partition, _RANGE_SCHEMA)


def _repartition_per_range(ranges: DataFrame) -> DataFrame:
    return ranges.repartition(max(ranges.count(), 1))
