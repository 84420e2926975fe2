"""Stream files as they arrive in a landing folder."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clerkwork.operators.joins import join_summary
from clerkwork.schemas import select_fields
from clerkwork.sinks.deliveries import append_once, delivery_path, read_deliveries
from clerkwork.sources.files import LISTING, VERSION, list_files, read_files
from clerkwork.storage import exists, materialize
from clerkwork.streaming.batches import Pace, start_foreach_batch

# By default Spark ignores files over a week older than the newest one. Late files must never be skipped.
MAX_FILE_AGE = "36500d"


def read_parquet_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    files_per_batch: int | None,
) -> DataFrame:
    """Read the Parquet files arriving in ``landing_dir`` as a streaming DataFrame."""
    reader = spark.readStream.schema(schema).options(
        maxFileAge=MAX_FILE_AGE, recursiveFileLookup=True
    )
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    ).parquet(landing_dir)


def start_file_stream(
    spark: SparkSession,
    landing_dir: str,
    pattern: str,
    handler: Callable[[DataFrame, str], DataFrame],
    checkpoint_dir: str,
    trigger_config: Pace,
) -> StreamingQuery:
    """Call ``handler(files_df, batch_name)`` with the ``path`` and ``content`` of new files in ``landing_dir``.

    The handler returns the ``path`` of each file it accepts, and those files are never reprocessed. Other files
    are retried whenever their size or modification time changes, so a partially copied file is not lost.

    The stream itself is only a timer. Each trigger lists the folder and records new file versions under a batch
    name in the write-ahead log ``<checkpoint_dir>/files`` before processing them, so a replayed trigger passes
    the same files under the same batch names.
    """
    seen_log = f"{checkpoint_dir}/files"
    accepted_log = f"{checkpoint_dir}/taken"

    def find_new_versions(listing_df: DataFrame) -> DataFrame:
        pending_df = join_summary(
            listing_df,
            read_deliveries(spark, accepted_log, select_fields(LISTING, "name")),
            ["name"],
            "left_anti",
        )
        new_df = join_summary(
            pending_df, read_deliveries(spark, seen_log, LISTING), VERSION, "left_anti"
        )
        return (
            new_df
            if trigger_config.files_per_batch is None
            else new_df.orderBy("modified", "name").limit(
                trigger_config.files_per_batch
            )
        )

    def process_new_files(_: DataFrame, trigger_name: str) -> None:
        listing_df = list_files(spark, landing_dir, pattern)
        for batch_name in (f"{trigger_name}-{index}" for index in count()):
            if not exists(spark, delivery_path(seen_log, batch_name)):
                new_df = materialize(find_new_versions(listing_df))
                if new_df.isEmpty():
                    return
                append_once(new_df, seen_log, batch_name)
            if not exists(spark, delivery_path(accepted_log, batch_name)):
                files_df = read_deliveries(
                    spark, delivery_path(seen_log, batch_name), LISTING
                )
                accepted_df = (
                    handler(read_files(files_df, landing_dir), batch_name)
                    .select("path")
                    .distinct()
                )
                append_once(
                    join_summary(files_df, accepted_df, ["path"], "left_semi").select(
                        "name"
                    ),
                    accepted_log,
                    batch_name,
                )

    return start_foreach_batch(
        spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1),
        process_new_files,
        checkpoint_dir,
        trigger_config,
    )
