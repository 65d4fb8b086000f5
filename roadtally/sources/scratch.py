"""Checkpoints and scratch storage in the shared directory configured by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from functools import cache

from pyspark import RDD, SparkContext, StorageLevel
from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, which must be set except in local mode."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or _get_local_temp_dir().name)
    return sc.getCheckpointDir()


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="roadtally-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/roadtally-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but for large DataFrames: write compressed Parquet and clean up the shuffle files."""
    spark = df.sparkSession
    path = new_scratch_path(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def release_finished_shuffles(spark: SparkSession) -> None:
    """Trigger JVM garbage collection, since Spark only detects and deletes unreferenced shuffle files after a GC."""
    spark._jvm.System.gc()


def kept(rdd: RDD) -> RDD:
    """Persist an RDD for later iterations and eagerly checkpoint it so that it survives executor loss."""
    rdd.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    rdd.count()
    return rdd


class RollingCheckpoint:
    """Checkpoints the state of an iterative computation, retaining only the latest checkpoint.

    The previous checkpoint is deleted once the next is complete. Only directories written by this instance are deleted.
    """

    def __init__(self, sc: SparkContext):
        self._context = sc
        self._own_folder: str | None = None
        self._cached: RDD | None = None

    def keep(self, rdd: RDD) -> RDD:
        """Persist and checkpoint an RDD, replacing the previous checkpoint. It must not already be checkpointed."""
        if rdd.isCheckpointed():
            raise ValueError(
                "the state has a checkpoint already, which others may rely on"
            )
        kept(rdd)
        self.close()
        self._own_folder, self._cached = rdd.getCheckpointFile(), rdd
        return rdd

    def keep_table(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame as compressed Parquet, replacing the previous checkpoint, and read it back."""
        path = new_scratch_path(df.sparkSession)
        df.write.parquet(path, compression="zstd")
        self.close()
        self._own_folder = path
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def close(self) -> None:
        """Unpersist and delete the current checkpoint. It cannot be read afterwards."""
        if self._cached is not None:
            self._cached.unpersist()
        if self._own_folder is not None:
            hadoop_path = getattr(self._context._jvm, "org.apache.hadoop.fs.Path")(
                self._own_folder
            )
            hadoop_path.getFileSystem(self._context._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )
        self._own_folder = self._cached = None
