"""Test helpers for comparing results and running reference SQL over the same tables in DuckDB."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clerkwork.schemas import TABLES
from clerkwork.sinks.merged import MergedTable


class Tables:
    """A directory of Parquet input tables, registered as DuckDB views."""

    def __init__(self, folder: Path):
        self.path = str(folder)
        self._duckdb = duckdb.connect()
        for name in TABLES:
            if (folder / f"{name}.parquet").exists():
                self.add_view(name)

    def add_view(self, name: str) -> None:
        self._duckdb.read_parquet(f"{self.path}/{name}.parquet").create_view(name)

    @classmethod
    def write(cls, folder: Path, **rows_by_table: Iterable) -> "Tables":
        folder.mkdir(parents=True, exist_ok=True)
        for name, table_rows in rows_by_table.items():
            pq.write_table(
                make_arrow_table(table_rows, TABLES[name]), folder / f"{name}.parquet"
            )
        return cls(folder)

    def rows(self, sql: str) -> list[tuple]:
        return self._duckdb.sql(sql).fetchall()

    def records(self, sql: str) -> list[dict]:
        result = self._duckdb.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]

    def value(self, sql: str):
        return self.rows(sql)[0][0]

    def assert_matches(self, df: DataFrame, sql: str) -> None:
        assert df.columns == self._duckdb.sql(sql).columns
        assert_rows_equal(df, self.rows(sql))


def make_arrow_table(rows: Iterable, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable, schema: StructType) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_parquet_file(path: str, rows: Iterable, schema: StructType) -> str:
    """Write a single Parquet file to simulate input from an upstream system."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return path


def assert_rows_equal(actual: DataFrame | Iterable, expected: Iterable) -> None:
    """Assert that rows match in any order, counting duplicates and comparing floats to nine significant digits."""
    actual_counts = Counter(
        map(
            _normalize_value,
            actual.collect() if isinstance(actual, DataFrame) else actual,
        )
    )
    expected_counts = Counter(map(_normalize_value, expected))
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:3]}, missing: {list(expected_counts - actual_counts)[:3]}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on ``df``, this is the final adaptive query execution (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def uncommit_last_batch(checkpoint_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a micro-batch and committing it."""
    commits_dir = Path(checkpoint_dir, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.9g}")
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return bytes(value) if isinstance(value, bytearray) else value


def capture_merged_table_writes(monkeypatch) -> list[tuple[list[str], str]]:
    """Return a list that captures the columns and physical plan of each subsequent ``MergedTable`` write."""
    writes, original_method = [], MergedTable._placed

    def capture_write(*args):
        df = original_method(*args)
        writes.append((df.columns, get_physical_plan(df)))
        return df

    monkeypatch.setattr(MergedTable, "_placed", capture_write)
    return writes
