"""Deduplicate a stream without a watermark, so duplicates are dropped however late they arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, first


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, in the micro-batch where the key first appears. Requires update output mode.

    ``dropDuplicates`` would shuffle every duplicate of a hot key to one task, whereas partial aggregation
    combines them before the shuffle. A key is new if its earliest and latest batch are the same. Batches
    are identified by their timestamp, which Spark preserves when it replays a batch after a restart.
    """
    first_values = [
        first(name).alias(name) for name in stream_df.columns if name not in keys
    ]
    return (
        stream_df.withColumn("_batch", current_timestamp())
        .groupBy(*keys)
        .agg(*first_values, (F.min("_batch") == F.max("_batch")).alias("_is_new"))
        .where("_is_new")
        .select(*stream_df.columns)
    )
