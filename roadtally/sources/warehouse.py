"""Output store for all jobs: ``schema.table`` names stored as versioned directories and registered in the Spark catalog."""

import logging
import threading
import zlib
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace
from typing import Any, Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadtally.functions.literals import sql_literal
from roadtally.sources import files
from roadtally.sources.schemas import check_schema
from roadtally.sources.scratch import new_scratch_path
from roadtally.sources.tables import has_table, read_table, table_path
from roadtally.sources.versions import COMMIT_FILE, Version, VersionedFolder

log = logging.getLogger(__name__)

# Preserve whitespace, quotes and line breaks in CSV. Nulls are written as empty fields and empty strings as "";
# reading with a nullValue sentinel that never occurs in the data keeps the two distinct.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {"csv": _CSV_OPTIONS, "json": {"ignoreNullFields": "false"}}
_READ_OPTIONS = {"csv": _CSV_OPTIONS | {"multiLine": "true", "nullValue": "\uffff"}}

# Open partition file writers per task. Spark falls back to sorting only if a task writes to more partitions.
MAX_OPEN_WRITERS = 16
_MAX_OPEN_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

_CATALOG_LOCK = threading.Lock()
_WRITERS_LOCK = threading.Lock()


class MissingTableError(LookupError):
    """Raised when a job requires a table that an upstream stage has not written."""


@dataclass(frozen=True)
class Warehouse:
    """Versioned tables stored under ``root/<schema>/<table>``.

    Attributes:
        root: Destination directory, created when the first table is written.
        raw_dir: External data directory. Raw tables found there are read in place and override the warehouse's own.
        catalog_prefix: Prefix for schema names in the catalog, to isolate trial runs from production.
    """

    spark: SparkSession
    root: str
    raw_dir: str | None = None
    catalog_prefix: str = ""

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        destination: str | None = None,
        raw_dir: str | None = None,
    ) -> Self:
        """Open the warehouse at ``destination``, or a new temporary one with schemas prefixed by ``scratch_``."""
        if destination is None:
            return cls(
                spark, new_scratch_path(spark), raw_dir, catalog_prefix="scratch_"
            )
        return cls(spark, files.qualify_path(spark, str(destination)), raw_dir)

    def folder(self, name: str) -> VersionedFolder:
        """Return the versioned directory for a ``schema.table`` name."""
        return VersionedFolder(self.spark, f"{self.root}/{name.replace('.', '/')}")

    def names(self) -> list[str]:
        """List all objects with a current version: tables, views, model bundles and the build journal."""
        return [name for name in self._ever_written() if self.exists(name)]

    def superseded_paths(self) -> list[str]:
        """List the paths of old, unreferenced versions. They are never deleted here, as readers may still use them."""
        return [
            path
            for name in self._ever_written()
            for path in self.folder(name).superseded()
        ]

    def exists(self, name: str) -> bool:
        """Return whether the table has a committed version and has not been soft-deleted."""
        return self._current_or_none(name) is not None

    def require(self, *names: str) -> None:
        """Raise :class:`MissingTableError` if any of the tables are missing, listing all that are."""
        missing = [name for name in names if not self.exists(name)]
        if missing:
            raise self._missing(*missing)

    def current(self, name: str) -> Version:
        """Return the current version, or raise :class:`MissingTableError`."""
        version = self._current_or_none(name)
        if version is None:
            raise self._missing(name)
        return version

    def row_count(self, name: str) -> int:
        """Return the row count recorded at publish time, or count the rows if none was recorded."""
        details = self.current(name).details
        return details["rows"] if "rows" in details else self.read(name).count()

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table. The DataFrame stays valid if the table is replaced later."""
        if self.reads_in_place(name):
            return read_table(self.spark, self.raw_dir, name.removeprefix("raw."))
        return self._load(self.current(name))

    def publish(
        self, name: str, df: DataFrame, file_format: str = "parquet", **details: Any
    ) -> DataFrame:
        """Write and commit a new version of a table, then read it back. See :meth:`write` for the arguments."""
        return self.commit(name, self.write(name, df, file_format, **details))

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        partition_by: Sequence[str] = (),
        **details: Any,
    ) -> Version:
        """Validate the schema and write a new, uncommitted version, counting rows during the write.

        ``options`` are passed to the format's writer and reader. Both they and ``details`` are saved as version metadata.
        """
        check_schema(name, df)
        path = self.folder(name).next_path()
        options = dict(options or {})
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        writer = observed_df.write.format(file_format).options(
            **_WRITE_OPTIONS.get(file_format, {}) | options
        )
        with (
            _concurrent_partition_writers(df.sparkSession)
            if partition_by
            else nullcontext()
        ):
            writer.partitionBy(*partition_by).save(path)
        details |= {
            "format": file_format,
            "options": options,
            "schema": df.schema.jsonValue(),
        }
        num_rows = observation.get["rows"]
        return Version(
            path,
            details
            | {"rows": num_rows, "partitioned": bool(partition_by and num_rows)},
        )

    def commit(self, name: str, version: Version) -> DataFrame:
        """Commit a written version, register it in the catalog and log its row and column counts."""
        self.folder(name).commit(version.path, version.details)
        committed_df = self._load(version)
        self._list_table(name, version)
        log.info(
            "%s: %d rows, %d columns",
            name,
            version.details["rows"],
            len(committed_df.columns),
        )
        return committed_df

    def publish_view(
        self, name: str, query: str, inputs: dict[str, str], **details: Any
    ) -> DataFrame:
        """Create or replace ``name`` as a view. ``inputs`` maps each ``{placeholder}`` in the query to a warehouse table."""
        folder = self.folder(name)
        raw_dir = self.raw_dir and files.qualify_path(self.spark, self.raw_dir)
        version = Version(
            folder.next_path(),
            details | {"query": query, "inputs": inputs, "raw_dir": raw_dir},
        )
        view_df = self._load(version)
        check_schema(name, view_df)
        folder.commit(version.path, version.details)
        self.register(name)
        return view_df

    def withdraw(self, name: str) -> None:
        """Soft-delete a table, if it exists. Its files are retained, as for any superseded version."""
        if self.exists(name):
            self.folder(name).commit(self.folder(name).next_path(), {"withdrawn": True})
            with _CATALOG_LOCK:
                self._claim_entry(name, keep=None)

    def register(self, name: str) -> str:
        """Register a table or view in the session catalog for use in SQL, and return its catalog name."""
        if self.reads_in_place(name):
            path = files.qualify_path(
                self.spark, table_path(self.raw_dir, name.removeprefix("raw."))
            )
            details = {
                "format": "parquet",
                "schema": self.read(name).schema.jsonValue(),
            }
            return self._list_table(name, Version(path, details))
        version = self.current(name)
        details = version.details
        if "query" not in details:
            return self._list_table(name, version)
        query = details["query"]
        source = replace(self, raw_dir=details["raw_dir"])
        for placeholder, table in details["inputs"].items():
            query = query.replace(f"{{{placeholder}}}", source.register(table))
        return self._list_view(name, query)

    def register_all(self) -> list[str]:
        """Register every table and view in the session catalog."""
        return [
            self.register(name)
            for name in self.names()
            if {"format", "query"} & self.current(name).details.keys()
        ]

    def reads_in_place(self, name: str) -> bool:
        """Return whether ``name`` is a raw table that is read directly from ``raw_dir``."""
        schema, _, table = name.partition(".")
        return (
            schema == "raw"
            and self.raw_dir is not None
            and has_table(self.spark, self.raw_dir, table)
        )

    def _missing(self, *names: str) -> MissingTableError:
        return MissingTableError(
            f"{', '.join(names)} not found in {self.root}; run the earlier stages first"
        )

    def _load(self, version: Version) -> DataFrame:
        details = version.details
        if "query" in details:
            source = replace(self, raw_dir=details["raw_dir"])
            inputs = {
                placeholder: source.read(table)
                for placeholder, table in details["inputs"].items()
            }
            return self.spark.sql(details["query"], **inputs)
        schema = StructType.fromJson(details["schema"])
        df = self.spark.read.load(
            version.path, details["format"], schema, **_read_options(details)
        )
        return df.selectExpr(*schema.names) if details.get("partitioned") else df

    def _ever_written(self) -> list[str]:
        commit_paths = files.glob_paths(self.spark, f"{self.root}/*/*/v*/{COMMIT_FILE}")
        return sorted({".".join(path.split("/")[-4:-2]) for path in commit_paths})

    def _current_or_none(self, name: str) -> Version | None:
        version = self.folder(name).latest()
        return None if version is None or version.details.get("withdrawn") else version

    def _list_table(self, name: str, version: Version) -> str:
        """Register a table version in the catalog.

        If the schema, format and options are unchanged, only the location is updated, so SQL readers always find it.
        """
        details = version.details
        schema = StructType.fromJson(version.details["schema"])
        if details.get("partitioned"):
            return self._list_view(
                name,
                f"SELECT {', '.join(schema.names)} FROM {details['format']}.`{version.path}`",
            )
        identifier = f"{self.catalog_prefix}{name}"
        options = _read_options(details)
        fingerprint = f"layout {zlib.crc32(repr((details['format'], options, schema.simpleString())).encode()):08x}"
        with _CATALOG_LOCK:
            if self._claim_entry(name, keep=fingerprint):
                self.spark.sql(
                    f"ALTER TABLE {identifier} SET LOCATION {sql_literal(version.path)}"
                )
            else:
                self.spark.catalog.createTable(
                    identifier,
                    version.path,
                    details["format"],
                    schema,
                    fingerprint,
                    **options,
                )
        return identifier

    def _list_view(self, name: str, query: str) -> str:
        identifier = f"{self.catalog_prefix}{name}"
        with _CATALOG_LOCK:
            self._claim_entry(name, keep="VIEW")
            self.spark.sql(f"CREATE OR REPLACE VIEW {identifier} AS {query}")
        return identifier

    def _claim_entry(self, name: str, keep: str | None) -> bool:
        """Create the schema if needed, and return whether the existing catalog entry can be reused.

        An entry is reused if its table type or layout fingerprint equals ``keep``. Otherwise it is dropped, without
        deleting its files.
        """
        schema = name.partition(".")[0]
        identifier = f"{self.catalog_prefix}{name}"
        if not self.spark.catalog.tableExists(identifier):
            location = sql_literal(f"{self.root}/{schema}")
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.catalog_prefix}{schema} LOCATION {location}"
            )
            return False
        existing_table = self.spark.catalog.getTable(identifier)
        if existing_table.tableType == "MANAGED":
            raise FileExistsError(
                f"{identifier} is a managed table; taking over its name would delete its data"
            )
        if keep and keep in (existing_table.tableType, existing_table.description):
            return True
        self.spark.sql(
            f"DROP {'VIEW' if existing_table.tableType == 'VIEW' else 'TABLE'} {identifier}"
        )
        return False


@contextmanager
def _concurrent_partition_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers, avoiding the default per-task sort before a partitioned write."""
    with _WRITERS_LOCK:
        previous_limit = spark.conf.get(_MAX_OPEN_WRITERS_KEY)
        spark.conf.set(
            _MAX_OPEN_WRITERS_KEY, max(int(previous_limit), MAX_OPEN_WRITERS)
        )
        try:
            yield
        finally:
            spark.conf.set(_MAX_OPEN_WRITERS_KEY, previous_limit)


def _read_options(details: Mapping[str, Any]) -> dict[str, str]:
    return _READ_OPTIONS.get(details["format"], {}) | details.get("options", {})
