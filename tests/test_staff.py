import pytest

from clerkwork.plans.staff import queries, sql, streams
from clerkwork.schemas import STAFF_INSERTS
from clerkwork.sinks.deliveries import read_deliveries
from tests.support import assert_rows_equal, uncommit_last_batch, write_parquet_file


def test_current_staff_takes_all_columns_from_latest_statement(spark, folder):
    batches = [
        [(1, "new", 40, 5), (2, "old", 20, 1), (3, "a", 99, 2), (None, "nobody", 1, 1)],
        [(1, "late", 39, 4), (2, None, None, 2), (3, "b", 1, 2), (4, "added", 5, 1)],
    ]
    for index, rows in enumerate(batches):
        write_parquet_file(folder(f"inbox/{index}.parquet"), rows, STAFF_INSERTS)
        streams.maintain_current_staff(
            spark, *map(folder, ("inbox", "staff", "aside", "progress"))
        ).awaitTermination()
        uncommit_last_batch(folder("progress"))
    current_df = streams.current_staff_table(spark, folder("staff")).read()
    assert_rows_equal(
        current_df,
        [(1, "new", 40, 5), (2, None, None, 2), (3, "b", 1, 2), (4, "added", 5, 1)],
    )
    assert_rows_equal(
        read_deliveries(spark, folder("aside"), STAFF_INSERTS), [(None, "nobody", 1, 1)]
    )
