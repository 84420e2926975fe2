"""Increase parallelism for work that is much more expensive than reading its input."""

from pyspark.sql import DataFrame


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a file-backed DataFrame to the default parallelism if it has fewer partitions than that.

    Documents compress so well that a few input splits can take minutes to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
