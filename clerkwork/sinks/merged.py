"""A partitioned copy-on-write Parquet table whose updates rewrite only the affected partitions."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_and, bool_or, col, concat, lit, pmod, xxhash64
from pyspark.sql.types import DataType, StructField, StructType

from clerkwork.functions.dates import to_date, week_start
from clerkwork.functions.numbers import integer_divide
from clerkwork.operators.columns import conform_to_schema
from clerkwork.operators.lookups import anti_join_keys
from clerkwork.operators.ranking import deduplicate_by_max
from clerkwork.schemas import DATE, INT, TEXT
from clerkwork.session import temporary_settings
from clerkwork.sources.tables import create_empty_dataframe
from clerkwork.storage import (
    exists,
    make_folder,
    list_folder,
    read_marker,
    rename,
    write_marker,
)
from clerkwork.versions import generate_version_name

DEFAULT_NUM_BUCKETS = 64
IDS_PER_BLOCK = 4096
PUBLISHING, IDLE = "publishing", "idle"
COMPRESSION = "zstd"

# Already clustered rows are written without a shuffle or sort until partitions average more than this many files.
FILES_PER_PARTITION = 8
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


@dataclass(frozen=True)
class Partitioning:
    """A table's partition spec. ``value`` must depend only on key columns and must never be null."""

    name: str
    data_type: DataType
    value: Column
    description: str


@dataclass(frozen=True)
class Placement:
    """The partitions affected by a write (``touches``) and the expression for each row's target ``partition``."""

    touches: list[str]
    partition: Column
    moves_rows: bool = False


def partition_by_day(column: str, name: str = "day") -> Partitioning:
    return Partitioning(name, DATE, to_date(col(column)), f"day of {column}")


def partition_by_week(column: str) -> Partitioning:
    return Partitioning("week", DATE, week_start(col(column)), f"week of {column}")


def partition_by_id(
    column: str,
    num_buckets: int = DEFAULT_NUM_BUCKETS,
    ids_per_block: int = IDS_PER_BLOCK,
) -> Partitioning:
    """Hash-partition by an integer key that has no date. More buckets mean a small update rewrites less data.

    Blocks of consecutive IDs share a bucket because they tend to be updated together, such as the
    locations in one catalogue or the employees hired in one month.
    """
    bucket = pmod(
        xxhash64(integer_divide(col(column), ids_per_block)), lit(num_buckets)
    ).cast("int")
    return Partitioning(
        "bucket",
        INT,
        bucket,
        f"{num_buckets} buckets of {column} in blocks of {ids_per_block}",
    )


def replacing(keys: DataFrame, rows: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that replaces all rows matching ``keys`` (materialized and distinct) with ``rows``."""
    return lambda existing: anti_join_keys(existing, keys).unionByName(rows)


class MergedTable:
    """A plain Parquet table stored in ``<folder>/rows``, created if it does not exist.

    New partitions are written once, to ``<folder>/pending``, and then renamed into place. If publishing is
    interrupted, readers load the remaining partitions from there and the next merge completes it. Replaced
    partitions are kept in ``<folder>/replaced``, which needs a retention policy. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        partitioning: Partitioning,
    ):
        self.spark = spark
        self.schema = schema
        self.partitioning = partitioning
        self._rows = f"{folder}/rows"
        self._pending = f"{folder}/pending"
        self._state = f"{folder}/state"
        self._replaced = f"{folder}/replaced"
        data_fields = [field for field in schema if field.name != partitioning.name]
        self._stored_schema = StructType(
            [*data_fields, StructField(partitioning.name, partitioning.data_type)]
        )

        layout = read_marker(spark, f"{folder}/layout")
        if not layout:
            make_folder(spark, self._rows)
            write_marker(spark, f"{folder}/layout", partitioning.description)
        elif layout != partitioning.description:
            raise ValueError(
                f"{folder} is partitioned by {layout}, not by {partitioning.description}"
            )

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the table. If ``near`` is given, list and scan only the partitions its rows map to."""
        if near is None and not self._is_publishing():
            return (
                self.spark.read.schema(self._stored_schema)
                .parquet(self._rows)
                .select(*self.schema.names)
            )
        partitions = (
            self._stored_partitions() if near is None else self._partitions_of(near)
        )
        return self._scan(partitions).select(*self.schema.names)

    def upsert(
        self, updates: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> None:
        """Insert new keys and, for existing keys, keep the row with the greatest ``order_by`` values.

        The result is independent of batching, row order and duplicates.
        ``updates`` is evaluated twice, so materialize it if it is expensive to compute.
        """
        updates = conform_to_schema(updates, self.schema)
        self.rewrite(
            updates,
            lambda existing: deduplicate_by_max(
                existing.unionByName(updates), keys, order_by
            ),
        )

    def rewrite(
        self,
        near: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        gathered: bool = False,
    ) -> None:
        """Overwrite the partitions that ``near`` maps to with the result of applying ``transform`` to their rows.

        ``transform`` should be idempotent, because an interrupted run is recovered by rerunning it. Set ``gathered``
        if its output is already clustered (each task holds only a few partitions) to avoid another shuffle.
        """
        self._finish_stopped_run()
        self._rewrite(self._place(near), transform, gathered)

    def append(self, rows: DataFrame, near: DataFrame | None = None) -> None:
        """Append rows, rewriting existing ones only if they change partition. An interrupted append may be partial.

        If ``rows`` is expensive to compute, pass a cheaper superset as ``near`` to determine the affected partitions.
        """
        self._finish_stopped_run()
        rows, placement = conform_to_schema(rows, self.schema), self._place(
            rows if near is None else near
        )
        if placement.moves_rows:
            self._rewrite(placement, lambda existing: existing.unionByName(rows))
        else:
            writer = self._placed(rows, placement).write.partitionBy(
                self.partitioning.name
            )
            writer.parquet(self._rows, "append", compression=COMPRESSION)

    def purge_replaced(self, flag_erased: Callable[[DataFrame], DataFrame]) -> None:
        """Delete rows from previous versions where ``flag_erased`` sets the ``erased`` column to true.

        Only partitions containing flagged rows are rewritten, in place. An interruption can also lose the
        unflagged rows of such a partition, but never affects the live table.
        """
        if not exists(self.spark, self._replaced):
            return
        partition_col = self.partitioning.name
        is_erased = col("erased").eqNullSafe(True)
        schema = StructType([*self._stored_schema, StructField("merge", TEXT)])
        flagged = flag_erased(self.spark.read.schema(schema).parquet(self._replaced))
        partition_path = concat(
            lit("merge="),
            "merge",
            lit(f"/{partition_col}="),
            col(partition_col).cast("string"),
        )
        partition_flags = flagged.groupBy(partition_path).agg(
            bool_and(is_erased), bool_or(is_erased).alias("touched")
        )
        fully_erased_by_path = dict(
            partition_flags.where("touched").drop("touched").collect()
        )
        if not all(fully_erased_by_path.values()):
            retained = flagged.where(
                partition_path.isin(*fully_erased_by_path) & ~is_erased
            ).select(*schema.names)
            writer = retained.write.option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy("merge", partition_col)
            with temporary_settings(self.spark, _CONCURRENT_WRITER_SETTINGS):
                writer.parquet(self._replaced, "overwrite", compression=COMPRESSION)
        for erased_path in filter(fully_erased_by_path.get, fully_erased_by_path):
            create_empty_dataframe(self.spark, schema[:-2]).write.mode(
                "overwrite"
            ).parquet(f"{self._replaced}/{erased_path}")

    def _partition(self) -> Column:
        return self.partitioning.value

    def _place(self, near: DataFrame) -> Placement:
        return Placement(self._partitions_of(near), self._partition())

    def _rewrite(
        self,
        placement: Placement,
        transform: Callable[[DataFrame], DataFrame],
        gathered: bool = False,
    ) -> None:
        if not placement.touches:
            return
        existing = self._scan(placement.touches).select(*self.schema.names)
        gathered = gathered and len(existing.inputFiles()) <= FILES_PER_PARTITION * len(
            placement.touches
        )
        updated = self._placed(transform(existing), placement, gathered)
        writer = updated.write.option("partitionOverwriteMode", "static").partitionBy(
            self.partitioning.name
        )
        with temporary_settings(
            self.spark, _CONCURRENT_WRITER_SETTINGS if gathered else {}
        ):
            writer.parquet(self._pending, "overwrite", compression=COMPRESSION)
        # Spark writes no directory for a partition that is now empty, so create one to replace its old data.
        for empty_partition in set(placement.touches) - self._partitions_in(
            self._pending
        ):
            make_folder(self.spark, self._path(self._pending, empty_partition))
        write_marker(self.spark, self._state, PUBLISHING)
        self._publish()

    def _placed(
        self, rows: DataFrame, placement: Placement, gathered: bool = False
    ) -> DataFrame:
        """Add the partition column, rebalancing multi-partition writes to avoid small files and split skewed partitions."""
        partitioned = conform_to_schema(rows, self.schema).withColumn(
            self.partitioning.name, placement.partition
        )
        spans_partitions = placement.moves_rows or len(placement.touches) > 1
        return (
            partitioned.hint("rebalance", self.partitioning.name)
            if spans_partitions and not gathered
            else partitioned
        )

    def _finish_stopped_run(self) -> None:
        if self._is_publishing():
            self._publish()

    def _publish(self) -> None:
        archive_path = f"{self._replaced}/merge={generate_version_name()}"
        pending = self._partitions_in(self._pending)
        existing = {
            partition
            for partition in pending
            if exists(self.spark, self._path(self._rows, partition))
        }
        if existing:
            make_folder(self.spark, archive_path)
        for partition in pending:
            if partition in existing:
                rename(
                    self.spark,
                    self._path(self._rows, partition),
                    self._path(archive_path, partition),
                )
            rename(
                self.spark,
                self._path(self._pending, partition),
                self._path(self._rows, partition),
            )
        write_marker(self.spark, self._state, IDLE)

    def _is_publishing(self) -> bool:
        return read_marker(self.spark, self._state) == PUBLISHING

    def _waiting(self) -> set[str]:
        """Return the committed partitions that an interrupted publish has not yet moved into place."""
        return self._partitions_in(self._pending) if self._is_publishing() else set()

    def _stored_partitions(self) -> set[str]:
        return self._partitions_in(self._rows) | self._waiting()

    def _scan(self, partitions: Collection[str]) -> DataFrame:
        pending = self._waiting().intersection(partitions)
        published = [
            partition
            for partition in set(partitions) - pending
            if exists(self.spark, self._path(self._rows, partition))
        ]
        rows = (
            self._scan_in(self._rows, published)
            if published
            else create_empty_dataframe(self.spark, self._stored_schema)
        )
        return (
            rows.unionByName(self._scan_in(self._pending, pending)) if pending else rows
        )

    def _scan_in(self, folder: str, partitions: Collection[str]) -> DataFrame:
        reader = self.spark.read.schema(self._stored_schema).option("basePath", folder)
        return reader.parquet(
            *(self._path(folder, partition) for partition in sorted(partitions))
        )

    def _partitions_in(self, folder: str) -> set[str]:
        prefix = f"{self.partitioning.name}="
        return {
            name.removeprefix(prefix)
            for name in list_folder(self.spark, folder)
            if name.startswith(prefix)
        }

    def _partitions_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition values of ``rows``; the result is bounded by the date range or bucket count."""
        values = rows.select(self._partition().alias("value")).distinct()
        return [row[0] for row in values.select(col("value").cast("string")).collect()]

    def _path(self, folder: str, partition: str) -> str:
        return f"{folder}/{self.partitioning.name}={partition}"
