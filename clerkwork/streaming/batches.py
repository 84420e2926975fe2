"""Start streaming queries that process micro-batches with ``foreachBatch``."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clerkwork.session import temporary_settings
from clerkwork.sinks.deliveries import append_once
from clerkwork.storage import make_folder

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"

# Late rows must never be dropped, so stateful streams have no watermark and their state is unbounded.
# RocksDB keeps the state on disk, and changelog checkpointing uploads only each batch's changes.
ROCKSDB_STATE_SETTINGS = {
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a streaming query.

    Without ``every``, the query processes all available data and stops, to be restarted by a scheduler.
    With an interval such as '1 minute', it keeps running. ``files_per_batch`` limits the micro-batch size.
    """

    every: str | None = None
    files_per_batch: int | None = None


def start_foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], None],
    checkpoint_dir: str,
    trigger_config: Pace,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler(batch_df, batch_name)`` for each micro-batch, checkpointing to ``checkpoint_dir``.

    On restart, an unfinished batch is replayed with the same rows and name, so an idempotent
    handler (one that merges, or appends once per batch name) gives exactly-once results.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        handler(batch_df, f"{query_id}-{batch_id}")

    trigger = (
        {"availableNow": True}
        if trigger_config.every is None
        else {"processingTime": trigger_config.every}
    )
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    has_custom_state_store = spark.conf.get(STATE_STORE_SETTING, None) is not None
    with temporary_settings(
        spark, {} if has_custom_state_store else ROCKSDB_STATE_SETTINGS
    ):
        return writer.option("checkpointLocation", checkpoint_dir).start()


def propagate_inserts(
    stream_df: DataFrame,
    columns: Sequence[str],
    target: str,
    checkpoint_dir: str,
    trigger_config: Pace,
) -> StreamingQuery:
    """Append ``columns`` of each incoming row to ``target`` exactly once, preserving existing data."""
    make_folder(stream_df.sparkSession, target)
    return start_foreach_batch(
        stream_df.select(*columns),
        lambda batch_df, batch_name: append_once(batch_df, target, batch_name),
        checkpoint_dir,
        trigger_config,
    )
