"""Intermediate tables in shared storage, and other DataFrame helpers for the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct

from clerkwork.session import temporary_settings
from clerkwork.storage import make_run_path

# Upstream shuffle files are no longer needed once a result is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stored(
    frame: DataFrame, label: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Materialize ``frame`` as a new Parquet table in shared storage, where it survives executor loss.

    Unlike a checkpoint, the table is compressed and supports column pruning in downstream reads.
    """
    spark = frame.sparkSession
    path = make_run_path(spark, label)
    with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
        frame.write.parquet(path, partitionBy=partition_by, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid collisions with an operator's columns. Unpack with ``row.*``."""
    return struct("*").alias("row")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length(text_or_empty()))).first()[0] or 0


def get_shuffle_partitions(frame: DataFrame) -> int:
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
