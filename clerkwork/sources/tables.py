"""Read tables by catalog name or Parquet path, and create small DataFrames from literals."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clerkwork.operators.columns import conform_to_schema
from clerkwork.schemas import TABLES
from clerkwork.versions import get_current_version_path


def is_path(name_or_path: str) -> bool:
    """Return whether the identifier is a Parquet path (contains a slash) rather than a catalog name."""
    return "/" in name_or_path


def read_table(
    spark: SparkSession, name_or_path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table. If ``schema`` is given, select and cast to its columns, failing if any is missing."""
    df = (
        spark.read.parquet(get_current_version_path(spark, name_or_path))
        if is_path(name_or_path)
        else spark.table(name_or_path)
    )
    return df if schema is None else conform_to_schema(df, schema)


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load an input table from ``data_dir`` with its declared schema."""
    return read_table(spark, input_path(data_dir, name), TABLES[name])


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame with exactly ``schema`` from literal rows, using Arrow to avoid a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    return create_dataframe(spark, [], schema)
