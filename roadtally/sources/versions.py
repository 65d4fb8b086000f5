"""Versioned storage that replaces output atomically instead of overwriting it in place.

Each write goes to a new subdirectory and is committed once its ``_commit.json`` exists. Readers use the latest
committed version, so a job that fails mid-write leaves the previous output intact and readable. Concurrent writers
are not supported.
"""

import json
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from roadtally.sources import files

COMMIT_FILE = "_commit.json"


@dataclass(frozen=True)
class Version:
    """The path and commit metadata of a committed version."""

    path: str
    details: dict[str, Any]


@dataclass(frozen=True)
class VersionedFolder:
    """A directory of numbered versions of one table, model or journal."""

    spark: SparkSession
    path: str

    def latest(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        path = self._latest_path()
        return (
            Version(
                path, json.loads(files.read_text(self.spark, f"{path}/{COMMIT_FILE}"))
            )
            if path
            else None
        )

    def next_path(self) -> str:
        """Return a path for the next version. A random suffix avoids collisions with output from failed writes."""
        path = self._latest_path()
        latest_version = int(path.rpartition("/v")[2].partition("-")[0]) if path else 0
        return f"{self.path}/v{latest_version + 1:08d}-{uuid.uuid4().hex[:8]}"

    def commit(self, path: str, metadata: dict[str, Any]) -> Version:
        """Commit a fully written version, making it the current one."""
        files.write_text(
            self.spark, f"{path}/{COMMIT_FILE}", json.dumps(metadata, indent=2)
        )
        return Version(path, metadata)

    def superseded(self) -> list[str]:
        """Return the paths of versions older than the current one, excluding those it references in ``parts``."""
        current = self.latest()
        earlier = [
            path
            for path in files.glob_paths(self.spark, f"{self.path}/v*")
            if current and path < current.path
        ]
        return [
            path
            for path in earlier
            if path.rpartition("/")[2] not in current.details.get("parts", [])
        ]

    def _latest_path(self) -> str | None:
        newest_first = reversed(files.glob_paths(self.spark, f"{self.path}/v*"))
        return next(
            (
                path
                for path in newest_first
                if files.exists(self.spark, f"{path}/{COMMIT_FILE}")
            ),
            None,
        )
