"""Helpers for running streaming queries, configuring triggers and writing micro-batches idempotently."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from roadtally.sources import files, incremental
from roadtally.sources.tables import stream_table
from roadtally.sources.warehouse import Warehouse

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class TriggerOptions:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        files_per_batch: Maximum number of input files per micro-batch, which bounds batch size when there is a backlog.
        poll_interval: Processing-time trigger interval, such as ``"5 minutes"``. If unset, the query processes the
            available input and stops; restarting it with the same destination resumes from the checkpoint.
    """

    files_per_batch: int = 1000
    poll_interval: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a rate-limited file stream reader that picks up files regardless of their modification time."""
        return spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )


DEFAULT_TRIGGER = TriggerOptions()


def read_feed(spark: SparkSession, data_dir: str, trigger: TriggerOptions) -> DataFrame:
    """Read the ``monthly_feed`` table as a stream."""
    return stream_table(trigger.reader(spark), data_dir, "monthly_feed")


def run_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    trigger: TriggerOptions,
) -> None:
    """Run ``process_batch`` on each micro-batch's new or updated rows, checkpointing under the warehouse root.

    Spark replays an unfinished batch after a restart, so ``process_batch`` must be idempotent. If no input has arrived
    yet, it is called with an empty batch so that its output tables exist. State grows with the station network, so it
    is kept in RocksDB rather than on the executor heap, unless the session configures another state store.
    """
    spark = warehouse.spark
    checkpoint_dir = f"{warehouse.root}/checkpoints/{name}"
    spark.conf.set(
        _STATE_STORE_PROVIDER_KEY,
        spark.conf.get(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER),
    )
    trigger_kwargs = (
        {"processingTime": trigger.poll_interval}
        if trigger.poll_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger_kwargs)
    )
    writer.option("checkpointLocation", checkpoint_dir).start().awaitTermination()
    if not files.glob_paths(spark, f"{checkpoint_dir}/commits/*"):
        process_batch(spark.createDataFrame([], stream_df.schema), -1)


def is_batch_committed(warehouse: Warehouse, name: str, batch_id: int) -> bool:
    """Return whether this batch is already committed to the table. The batch ID is committed atomically with its rows."""
    return (
        warehouse.exists(name)
        and warehouse.current(name).details.get("batch_id") == batch_id
    )


def append_idempotent(
    warehouse: Warehouse, name: str, batch_df: DataFrame, batch_id: int
) -> None:
    """Append a batch's rows to a table, unless the batch is already committed."""
    if not is_batch_committed(warehouse, name, batch_id):
        incremental.append(warehouse, name, batch_df, batch_id=batch_id)


def merge_aggregates_idempotent(
    warehouse: Warehouse,
    name: str,
    partial_df: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> None:
    """Merge a batch's partial aggregates into a table, unless the batch is already committed.

    ``partial_df`` has one row per key and is read twice. ``combine`` reduces each key's existing and new rows to one.
    """
    if is_batch_committed(warehouse, name, batch_id):
        return
    if warehouse.exists(name):
        existing_df = warehouse.read(name).select(*partial_df.columns)
        matched_df = existing_df.join(
            partial_df,
            [existing_df[key].eqNullSafe(partial_df[key]) for key in keys],
            "left_semi",
        )
        partial_df = matched_df.unionByName(partial_df)
    incremental.upsert(warehouse, name, combine(partial_df), keys, batch_id=batch_id)
