"""SparkSession setup for the CLI and tests. Jobs run on any session passed to them."""

from pyspark.sql import SparkSession

_DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Each bulletin row explodes into twelve monthly rows after the shuffle, so avoid coalescing small partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A build generates more classes than fit in the default 100-entry codegen cache, and reuses many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Long-running streams checkpoint every batch; let Spark remove the checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Upload a state store changelog for each micro-batch instead of a full snapshot.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Sketches are aggregated for a few hundred groups; above this threshold, Spark uses sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Capturing the Python call site for every column costs more than query planning for most of these jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("roadtally").config(
        map=_DEFAULT_CONFIG | (config or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
