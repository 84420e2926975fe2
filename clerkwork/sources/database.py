"""Read tables of a relational database through JDBC."""

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StringType, StructType

SETTINGS_PREFIX = "spark.clerkwork.database"
READ_OPTIONS = {"fetchsize": "20000", "preferTimestampNTZ": "true"}
HISTOGRAM_BINS = 256
BINS_PER_RANGE = 8

# A partition boundary: a key value followed by as many tiebreaker values as needed.
Bound = tuple[int | None, ...]


@dataclass(frozen=True)
class Database:
    """JDBC connection settings, including the maximum number of concurrent connections per job."""

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    driver: str | None = None
    max_connections: int = 4

    @classmethod
    def from_settings(cls, spark: SparkSession, name: str) -> "Database":
        """Load the settings from ``spark.clerkwork.database.<name>.{url,user,password,driver,maxConnections}``."""

        def get_setting(key: str) -> str | None:
            return spark.conf.get(f"{SETTINGS_PREFIX}.{name}.{key}", None)

        if get_setting("url") is None:
            raise ValueError(
                f"set {SETTINGS_PREFIX}.{name}.url to the database's JDBC address"
            )
        max_connections = int(get_setting("maxConnections") or cls.max_connections)
        return cls(
            get_setting("url"),
            get_setting("user"),
            get_setting("password"),
            get_setting("driver"),
            max_connections,
        )

    def options(self, table: str) -> dict[str, str]:
        jdbc_options = {
            "url": self.url,
            "dbtable": table,
            "user": self.user,
            "password": self.password,
            "driver": self.driver,
        }
        return {key: value for key, value in jdbc_options.items() if value is not None}


def read_jdbc_table(spark: SparkSession, database: Database, table: str) -> DataFrame:
    """Read a table over a single connection, with predicate pushdown and column pruning."""
    return spark.read.load(format="jdbc", **READ_OPTIONS, **database.options(table))


def read_jdbc_partitioned(
    spark: SparkSession,
    database: Database,
    table: str,
    key: str,
    bounds: Sequence[int] | None = None,
    tiebreakers: Sequence[str] | None = None,
) -> DataFrame:
    """Read a whole table in parallel, range-partitioned on the integer column ``key``.

    The first range has no lower bound and the last no upper bound, so each row is read exactly once for any
    ``bounds``. By default, balanced bounds are computed from histograms in the database, and rows with a null
    or skewed key are split further by the ``tiebreakers`` columns; see ``RowOrder``.
    """
    row_order = RowOrder(spark, database, table, key, tiebreakers)
    split_points = (
        row_order.even_bounds()
        if bounds is None
        else [(bound,) for bound in sorted(set(bounds))]
    )
    if not split_points:
        return read_jdbc_table(spark, database, table)
    is_before = [row_order.before(split_point) for split_point in split_points]
    predicates = [
        is_before[0],
        *(f"NOT {low} AND {high}" for low, high in pairwise(is_before)),
        f"NOT {is_before[-1]}",
    ]
    df = spark.read.jdbc(
        database.url,
        table,
        predicates=predicates,
        properties=READ_OPTIONS | database.options(table),
    )
    return df.coalesce(database.max_connections)


class HistogramBin(NamedTuple):
    """The count of ``rows`` whose leading sort terms equal ``fixed`` and whose next is between ``low`` and ``high``."""

    fixed: Bound
    low: int | None
    high: int | None
    rows: int


class RowOrder:
    """A sort order for range-partitioning a table: by ``key``, then by further integer terms, nulls first.

    Each column in ``tiebreakers`` adds a sort term: its value if an integer, its length if a string. By default,
    all integer and string columns are used. A term is only queried when the preceding ones cannot split the rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        table: str,
        key: str,
        tiebreakers: Sequence[str] | None = None,
    ):
        self._spark = spark
        self._database = database
        self._table = table
        fields = {
            column.name.lower(): column
            for column in get_table_schema(spark, database, table)
        }
        if tiebreakers is None:
            dtypes = IntegralType, StringType
            tiebreakers = [
                name
                for dtype in dtypes
                for name, column in fields.items()
                if isinstance(column.dataType, dtype)
            ]
        self._terms = []
        for name in dict.fromkeys(name.lower() for name in (key, *tiebreakers)):
            if name not in fields:
                raise ValueError(f"{table} has no column {name}")
            column = quote_identifier(spark, database, fields[name].name)
            self._terms.append(
                f"{{fn LENGTH({column})}}"
                if isinstance(fields[name].dataType, StringType)
                else column
            )

    def even_bounds(self) -> list[Bound]:
        """Compute bounds for one balanced range per connection, fetching only histograms from the database.

        A bin that straddles a range boundary is split into finer bins. Rows that are equal in every
        sort term cannot be split, so the remaining rows are balanced across the other ranges.
        """
        bins = deque(self._extent(()) if self._database.max_connections > 1 else [])
        bounds = []
        remaining_rows = sum(bin_.rows for bin_ in bins)
        for remaining_ranges in range(self._database.max_connections, 1, -1):
            target_rows = remaining_rows / remaining_ranges
            assigned_rows = 0
            while bins and assigned_rows < target_rows:
                excess = assigned_rows + bins[0].rows - target_rows
                if excess > max(1, target_rows / BINS_PER_RANGE) and (
                    finer_bins := self._finer(bins[0])
                ):
                    bins.popleft()
                    bins.extendleft(reversed(finer_bins))
                elif assigned_rows and excess > target_rows - assigned_rows:
                    break
                else:
                    assigned_rows += bins.popleft().rows
            if bins:
                bounds.append((*bins[0].fixed, bins[0].low))
            remaining_rows -= assigned_rows
        return bounds

    def before(self, bound: Bound) -> str:
        """Build the SQL predicate for rows before ``bound``. It is never null, so its negation matches all others."""
        condition = "(1 = 0)"
        for term, value in reversed(list(zip(self._terms, bound))):
            if value is None:
                condition = f"({term} IS NULL AND {condition})"
            else:
                condition = f"({term} IS NULL OR ({term} <= {value} AND ({term} < {value} OR {condition})))"
        return condition

    def _finer(self, bin_: HistogramBin) -> list[HistogramBin]:
        if bin_.low == bin_.high:
            return (
                self._extent((*bin_.fixed, bin_.low))
                if len(bin_.fixed) + 1 < len(self._terms)
                else []
            )
        width = (bin_.high - bin_.low) // HISTOGRAM_BINS + 1
        binned_sql = f"SELECT term, FLOOR(term / {width}) AS cell FROM {self._values(bin_.fixed)}"
        grouped_sql = f"({binned_sql} WHERE term >= {bin_.low} AND term <= {bin_.high}) placed GROUP BY cell"
        bins = sorted(
            HistogramBin(bin_.fixed, low, high, total)
            for low, high, total, _ in self._summaries(grouped_sql)
        )
        return bins if len(bins) > 1 else []

    def _extent(self, prefix: Bound) -> list[HistogramBin]:
        """Split the rows matching ``prefix`` into up to two bins, by whether the next sort term is null."""
        ((low, high, non_null, total),) = self._summaries(self._values(prefix))
        return [
            bin_
            for bin_ in (
                HistogramBin(prefix, None, None, total - non_null),
                HistogramBin(prefix, low, high, non_null),
            )
            if bin_.rows
        ]

    def _values(self, prefix: Bound) -> str:
        filters = [
            f"{term} IS NULL" if value is None else f"{term} = {value}"
            for term, value in zip(self._terms, prefix)
        ]
        return f"(SELECT {self._terms[len(prefix)]} AS term FROM {self._table} WHERE {' AND '.join(filters) or '1 = 1'}) v"

    def _summaries(self, source: str) -> list[list[int | None]]:
        query = f"SELECT MIN(term) AS low, MAX(term) AS high, COUNT(term) AS known, COUNT(*) AS n FROM {source}"
        rows = read_jdbc_table(
            self._spark, self._database, f"({query}) cells"
        ).collect()
        return [
            [None if value is None else int(value) for value in row] for row in rows
        ]


def get_table_schema(spark: SparkSession, database: Database, table: str) -> StructType:
    return read_jdbc_table(
        spark, database, f"(SELECT * FROM {table} WHERE 1 = 0) no_rows"
    ).schema


def count_rows(spark: SparkSession, database: Database, table: str) -> int:
    """Return the table's row count, computed in the database."""
    return int(
        read_jdbc_table(
            spark, database, f"(SELECT COUNT(*) AS row_count FROM {table}) counted"
        ).first()[0]
    )


def quote_identifier(spark: SparkSession, database: Database, column: str) -> str:
    """Quote a column name for the database's SQL dialect."""
    return (
        getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        .get(database.url)
        .quoteIdentifier(column)
    )
