"""An append-only Parquet table with exactly-once writes, keyed by delivery ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clerkwork.storage import exists, make_folder, rename


def delivery_path(folder: str, delivery_id: str) -> str:
    return f"{folder}/delivery={delivery_id}"


def append_once(rows: DataFrame, folder: str, delivery_id: str) -> None:
    """Idempotently append ``rows`` as ``delivery=<delivery_id>``, skipping the write if that directory exists.

    Rows are written to a hidden staging directory that is then renamed, so on file systems with atomic
    renames readers never see a partial delivery. Existing rows are preserved.
    """
    spark = rows.sparkSession
    final_path = delivery_path(folder, delivery_id)
    staging_path = f"{folder}/.writing-{delivery_id}"
    if not exists(spark, final_path):
        rows.write.mode("overwrite").parquet(staging_path)
        rename(spark, staging_path, final_path)


def read_deliveries(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read all deliveries, creating an empty table if it does not exist."""
    make_folder(spark, folder)
    return spark.read.schema(schema).parquet(folder, recursiveFileLookup=True)
