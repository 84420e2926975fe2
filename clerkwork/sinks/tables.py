"""Create, overwrite and append to tables identified by catalog name or Parquet path.

An overwrite writes a complete new version before switching the table to it, so a failed or interrupted run
leaves the previous data readable. For path-based tables, see ``clerkwork.versions``. A catalog table's location
is set to a new directory under ``.<name>.versions``; previous versions are kept and need a retention policy.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clerkwork.sources.tables import create_empty_dataframe, is_path, read_table
from clerkwork.storage import exists, require_safe_to_overwrite, make_run_path
from clerkwork.versions import (
    hidden_sibling_path,
    get_current_version_path,
    replace_folder,
    generate_version_name,
)


def ensure_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> None:
    """Create a catalog namespace if it does not exist, at ``location`` or in the default warehouse."""
    statement = "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:namespace)"
    if location is None:
        spark.sql(statement, args={"namespace": namespace})
    else:
        spark.sql(
            f"{statement} LOCATION :location",
            args={"namespace": namespace, "location": location},
        )


def make_run_namespace(spark: SparkSession, label: str) -> tuple[str, str]:
    """Create a namespace unique to this run and return its name and its run path under the shared directory."""
    run_path = make_run_path(spark, label)
    namespace = run_path.rpartition("/")[2].replace("-", "_")
    ensure_namespace(spark, namespace, f"{run_path}/tables")
    return namespace, run_path


def ensure_table(spark: SparkSession, address: str, schema: StructType) -> None:
    """Create an empty table with ``schema``, and its namespace, if missing. Existing rows are preserved."""
    if is_path(address):
        if not exists(spark, get_current_version_path(spark, address)):
            replace_folder(
                spark, address, create_empty_dataframe(spark, schema).write.parquet
            )
    elif not spark.catalog.tableExists(address):
        _ensure_parent_namespace(spark, address)
        spark.catalog.createTable(address, source="parquet", schema=schema)


def append_rows(rows: DataFrame, address: str) -> None:
    """Append rows to an existing table, raising ``ValueError`` if the column names or types do not match."""
    writer = _align_to_table_schema(rows, address).write.mode("append")
    if is_path(address):
        writer.parquet(get_current_version_path(rows.sparkSession, address))
    else:
        writer.insertInto(address)


def replace_rows(rows: DataFrame, address: str) -> None:
    """Overwrite the rows of an existing table, preserving its definition. The schemas must match.

    Catalog tables that are partitioned, bucketed or not Parquet use their format's native overwrite.
    """
    rows = _align_to_table_schema(rows, address)
    if is_path(address) or _get_plain_parquet_location(rows.sparkSession, address):
        rebuild_table(rows, address)
    else:
        rows.write.insertInto(address, overwrite=True)


def rebuild_table(rows: DataFrame, address: str, **options: str) -> DataFrame:
    """Create or replace the table from ``rows`` and return its new contents."""
    spark = rows.sparkSession
    writer = rows.write.options(**options)
    if is_path(address):
        require_safe_to_overwrite(spark, address)
        replace_folder(spark, address, writer.parquet)
        return spark.read.schema(rows.schema).parquet(address)
    _ensure_parent_namespace(spark, address)
    if location := spark.catalog.tableExists(address) and _get_plain_parquet_location(
        spark, address
    ):
        parent = location.rpartition("/")[0]
        version_path = f"{parent if parent.endswith('.versions') else hidden_sibling_path(location, 'versions')}/{generate_version_name()}"
        writer.parquet(version_path)
        _set_table_location(spark, address, version_path, rows.schema)
    else:
        writer.saveAsTable(address, "parquet", "overwrite")
    return spark.table(address)


def write_new_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet and read them back, failing if ``path`` already exists."""
    rows.write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _align_to_table_schema(rows: DataFrame, address: str) -> DataFrame:
    table_dtypes = read_table(rows.sparkSession, address).dtypes
    if sorted(rows.dtypes) != sorted(table_dtypes):
        raise ValueError(
            f"{address} has the columns {table_dtypes}, but the rows have {rows.dtypes}"
        )
    return rows.select(*(name for name, _ in table_dtypes))


def _get_plain_parquet_location(spark: SparkSession, table: str) -> str | None:
    """Return a catalog table's location if it is unpartitioned, unbucketed Parquet, otherwise None."""
    metadata = json.loads(
        spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:table) AS JSON", args={"table": table}
        ).first()[0]
    )
    is_plain_parquet = metadata.get("provider") == "parquet" and not metadata.keys() & {
        "partition_columns",
        "bucket_columns",
    }
    return metadata["location"].rstrip("/") if is_plain_parquet else None


def _set_table_location(
    spark: SparkSession, table: str, location: str, schema: StructType
) -> None:
    """Point the table at ``location``. A schema change drops and recreates it, so it is briefly unavailable."""
    if spark.table(table).schema.simpleString() == schema.simpleString():
        spark.sql(
            "ALTER TABLE IDENTIFIER(:table) SET LOCATION :folder",
            args={"table": table, "folder": location},
        )
    else:
        spark.sql("DROP TABLE IDENTIFIER(:table)", args={"table": table})
        spark.catalog.createTable(table, location, "parquet", schema)


def _ensure_parent_namespace(spark: SparkSession, table: str) -> None:
    namespace = table.rpartition(".")[0]
    if namespace:
        ensure_namespace(spark, namespace)
