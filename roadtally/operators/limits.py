"""Thresholds at which operators switch from their simple plan to one for large or skewed data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ConfigLimit:
    """A Spark session config key and its default. It affects only the execution plan, never the results."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the DataFrame's session, or the default."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# Maximum size of a broadcast lookup table.
BROADCAST_BYTES = ConfigLimit("spark.roadtally.broadcastBytes", 32 * 1024 * 1024)
# Maximum rows of a single key per task before the key is split across tasks.
ROWS_PER_TASK = ConfigLimit("spark.roadtally.rowsPerTask", 500_000)
# Approximate maximum rows, across all keys, that one task groups or sorts.
MAX_IN_MEMORY_ROWS = ConfigLimit("spark.roadtally.heldRows", 250_000)

# Maximum number of hot keys to split. Any other key holds under 0.01% of the rows and is processed by a single task.
MAX_HOT_KEYS = 10_000
