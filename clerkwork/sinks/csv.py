"""Read and write headerless UTF-8 CSV with minimal quoting and CRLF line endings, per RFC 4180."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, replace, when
from pyspark.sql.types import StructType

from clerkwork.storage import require_safe_to_overwrite
from clerkwork.versions import get_current_version_path, replace_folder

LINE_TERMINATOR = "\r\n"


def write_csv(rows: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite ``folder`` or, if ``partition_by`` is set, only the partitions present in ``rows``.

    New data is fully written before old data is removed, so a failed write leaves the existing files intact.
    Lines are formatted manually because Spark's CSV writer replaces line breaks inside a value with
    the file's line terminator, which alters the value.
    """
    require_safe_to_overwrite(rows.sparkSession, folder)
    fields = [
        _escape_field(col(name)) for name in rows.columns if name not in partition_by
    ]
    lines = rows.select(concat_ws(",", *fields).alias("_line"), *partition_by)
    if partition_by:
        writer = lines.write.mode("overwrite").partitionBy(*partition_by)
        writer.option("partitionOverwriteMode", "dynamic").text(
            folder, lineSep=LINE_TERMINATOR
        )
    else:
        replace_folder(
            rows.sparkSession,
            folder,
            partial(lines.write.text, lineSep=LINE_TERMINATOR),
        )


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_csv``, treating empty fields as null."""
    path = get_current_version_path(spark, folder)
    return spark.read.csv(
        path,
        schema,
        escape='"',
        multiLine=True,
        lineSep=LINE_TERMINATOR,
        mode="FAILFAST",
    )


def _escape_field(value: Column) -> Column:
    text = coalesce(value.cast("string"), lit(""))
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[,"\r\n]'), quoted).otherwise(text)
