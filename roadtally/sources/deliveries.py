"""Read delivered bulletin files as a file listing and as numbered physical lines.

An input directory has one of three layouts:

* plain ``*.csv`` files, with one subdirectory per sending office if there are several;
* the same files plus a manifest, ``bulletin_files.parquet``, with each file's ID, kind, office and delivery time;
* the manifest and an archive of the files' lines, ``bulletin_lines.parquet``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from roadtally.functions.literals import sql_list
from roadtally.operators.joins import join_lookup
from roadtally.sources import files
from roadtally.sources.scratch import materialize
from roadtally.sources.tables import has_table, read_table, stream_table

REGISTER = "bulletin_files"
ARCHIVE = "bulletin_lines"

# Without a manifest, a file's kind is inferred from the first pattern that matches its name.
KIND_PATTERNS = {
    "legend": "legend",
    "classes": "classes",
    "notes": "notes|station",
    "annual": "annual",
}

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILE_NAME_BUCKET_SQL = "pmod(hash(file_name), 65536)"
_CSV_LISTING_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.[cC][sS][vV]",
}


class MissingDeliveryError(FileNotFoundError):
    """Raised when the input directory does not exist or is missing a required kind of file."""


@dataclass(frozen=True)
class Deliveries:
    """Reader for the files delivered to an input directory."""

    spark: SparkSession
    folder: str

    def files(self, stream_reader: DataStreamReader | None = None) -> DataFrame:
        """Return one row per file: ``file_id``, ``file_name``, ``kind``, ``office`` and ``delivered_at``.

        Pass a stream reader to get a streaming DataFrame of files as they arrive. File contents are not read.
        """
        if has_table(self.spark, self.folder, REGISTER):
            if stream_reader:
                return stream_table(stream_reader, self.folder, REGISTER)
            return read_table(self.spark, self.folder, REGISTER)
        if not files.exists(self.spark, self.folder):
            raise MissingDeliveryError(f"the input folder {self.folder} does not exist")
        reader = stream_reader or self.spark.read
        listing = (
            reader.format("binaryFile")
            .schema(_LISTING_SCHEMA)
            .options(**_CSV_LISTING_OPTIONS)
            .load(self.folder)
        )
        name = self._relative("path")
        kind_exprs = (
            F.when(name.rlike(f"(?i)({pattern})[^/]*$"), kind)
            for kind, pattern in KIND_PATTERNS.items()
        )
        return listing.select(
            F.xxhash64(name).alias("file_id"),
            name.alias("file_name"),
            F.coalesce(*kind_exprs, F.lit("unknown")).alias("kind"),
            F.regexp_extract(name, "^(.*)/", 1).alias("office"),
            F.col("modificationTime").alias("delivered_at"),
        )

    def of_kind(self, *kinds: str) -> DataFrame:
        """Return the file listing filtered to the given kinds."""
        return self.files().filter(F.col("kind").isin(*kinds))

    def require(self, kinds: Sequence[str]) -> None:
        """Raise :class:`MissingDeliveryError` listing any of the given kinds that have no delivered file."""
        found = {
            row.kind for row in self.of_kind(*kinds).select("kind").distinct().collect()
        }
        missing = [kind for kind in kinds if kind not in found]
        if missing:
            raise MissingDeliveryError(
                f"no file of kind {', '.join(map(repr, missing))} in {self.folder}"
            )

    def lines(self, selected_files: DataFrame) -> DataFrame:
        """Read the selected files' lines: ``file_id``, ``line_no``, ``line_bytes``, ``kind`` and ``delivered_at``."""
        file_cols = ["file_id", "kind", "delivered_at"]
        if has_table(self.spark, self.folder, ARCHIVE):
            archive = read_table(self.spark, self.folder, ARCHIVE)
            return join_lookup(
                archive,
                selected_files.select(*file_cols),
                ["file_id"],
                spread_by=["line_no"],
            )
        return self._csv_lines(selected_files.select("file_name", *file_cols)).select(
            "line_no", "line_bytes", *file_cols
        )

    def _csv_lines(self, selected_files: DataFrame) -> DataFrame:
        """Assign line numbers to CSV files that Spark reads in parallel splits.

        The text source is used because it preserves empty lines, which count towards the header's position, and
        returns undecoded bytes. A line number is the line's position in its split plus the line count of all earlier
        splits. A filter on file name hash buckets, which are bounded in number, prunes Spark's file listing so that
        few unselected files are opened; the join on file name then removes those false positives.
        """
        buckets = selected_files.selectExpr(
            f"collect_set({_FILE_NAME_BUCKET_SQL})"
        ).first()[0]
        raw_lines = self.spark.read.text(self.folder, recursiveFileLookup=True).select(
            self._relative(
                "url_decode(replace(_metadata.file_path, '+', '%2B'))"
            ).alias("file_name"),
            F.expr("_metadata.file_block_start AS _split"),
            F.expr("binary(value) AS line_bytes"),
        )
        # Scan only once: split boundaries depend on the number of executors and could differ in a second scan.
        candidate_lines = raw_lines.filter(
            f"{_FILE_NAME_BUCKET_SQL} IN ({sql_list(buckets) or 'NULL'})"
        )
        lines = materialize(
            candidate_lines.withColumn("_id", F.monotonically_increasing_id())
        )
        split_keys = ["file_name", "_split"]
        last_line_no = F.sum("n_lines").over(
            Window.partitionBy("file_name").orderBy("_split")
        )
        offsets = (
            lines.groupBy(*split_keys)
            .agg(F.count("*").alias("n_lines"), F.max("_id").alias("last_id"))
            .select(*split_keys, (last_line_no - F.col("last_id")).alias("_offset"))
            .join(selected_files, "file_name")
        )
        with_offsets = join_lookup(
            lines, materialize(offsets), split_keys, spread_by=["_id"]
        )
        return with_offsets.withColumn("line_no", F.expr("_id + _offset"))

    def _relative(self, path_expr: str) -> Column:
        return F.expr(
            f"substring({path_expr}, {len(files.qualify_path(self.spark, self.folder)) + 2})"
        )
