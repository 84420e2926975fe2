import csv
import io
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel

from clerkwork import storage
from clerkwork.ml.scoring import save_model
from clerkwork.schemas import BIGINT, DATE, INT, TEXT, build_schema
from clerkwork.sinks import tables
from clerkwork.sinks.csv import read_csv, write_csv
from clerkwork.sinks.deliveries import append_once, read_deliveries
from clerkwork.sinks.merged import MergedTable, partition_by_day, partition_by_id
from clerkwork.sources.tables import create_dataframe, read_table
from tests.support import assert_rows_equal, make_df, write_parquet_file

NOTES = build_schema(id=BIGINT, note=TEXT)
VERSIONS = build_schema(id=BIGINT, day=DATE, version=INT)
DAY_1, DAY_2, DAY_3 = (date(2022, 3, day) for day in (1, 2, 3))


@pytest.fixture(params=["catalog", "path"])
def address(request, spark, folder):
    return (
        folder("table")
        if request.param == "path"
        else f"new_{tables.make_run_namespace(spark, 'test')[0]}.notes"
    )


def test_tables_support_idempotent_create_then_append_and_overwrite(spark, address):
    tables.ensure_table(spark, address, NOTES)
    assert read_table(spark, address).dtypes == [("id", "bigint"), ("note", "string")]
    for _ in range(2):
        tables.ensure_table(spark, address, NOTES)
        tables.append_rows(
            create_dataframe(spark, [(1, None)], NOTES).select("note", "id"), address
        )
    assert_rows_equal(read_table(spark, address), [(1, None)] * 2)
    tables.replace_rows(create_dataframe(spark, [(2, "")], NOTES), address)
    assert_rows_equal(read_table(spark, address), [(2, "")])
    assert_rows_equal(tables.rebuild_table(spark.range(1), address), [(0,)])


@pytest.mark.parametrize(
    "schema",
    [
        build_schema(id=BIGINT),
        build_schema(id=TEXT, note=TEXT),
        build_schema(id=BIGINT, remark=TEXT),
    ],
)
def test_append_rejects_schema_mismatch(spark, address, schema):
    tables.ensure_table(spark, address, NOTES)
    with pytest.raises(ValueError, match="has the columns"):
        tables.append_rows(create_dataframe(spark, [], schema), address)


def test_write_new_table_rejects_existing_path(spark, folder):
    tables.write_new_table(spark.range(2), folder("result"))
    with pytest.raises(AnalysisException, match="already exists"):
        tables.write_new_table(spark.range(2), folder("result"))


def test_overlapping_paths_are_rejected(spark, folder):
    storage.require_disjoint_paths(spark, folder("in"), folder("in-2"), folder("inbox"))
    for overlapping_path in ("in", "in/out", "out/../in/"):
        with pytest.raises(ValueError, match="overlap"):
            storage.require_disjoint_paths(
                spark, folder(overlapping_path), folder("in-2"), "file:" + folder("in")
            )


def test_overwrite_rejects_paths_with_unrelated_files(spark, folder):
    unrelated_file = Path(
        write_parquet_file(folder("home/notes.parquet"), [(1, "keep me")], NOTES)
    )
    df = create_dataframe(spark, [(2, "new")], NOTES)
    for overwrite in (tables.rebuild_table, tables.replace_rows, write_csv):
        for path in (unrelated_file, unrelated_file.parent):
            with pytest.raises(ValueError, match="would not have written"):
                overwrite(df, str(path))
    with pytest.raises(ValueError, match="would not have written"):
        save_model(PipelineModel([]), folder("home"))
    assert unrelated_file.exists()


def test_run_path_is_under_configured_shared_folder(spark):
    assert storage.make_run_path(spark, "test").startswith(
        "file:" + spark.conf.get(storage.SHARED_FOLDER_SETTING)
    )


def test_csv_matches_stdlib_output_and_round_trips(spark, folder):
    texts = [
        "line\nbreak",
        "a\r\nb",
        "a\rb",
        " padded ",
        'say "hi"',
        '"',
        "a,b",
        "#",
        "\\",
        '\\"',
        "Талер",
        None,
    ]
    rows = [(text, "x") for text in texts] + [("x", text) for text in texts]
    schema = build_schema(a=TEXT, b=TEXT)
    write_csv(make_df(spark, [("old", "old")], schema), folder("csv"))
    write_csv(make_df(spark, rows, schema).coalesce(1), folder("csv"))
    expected = io.StringIO()
    csv.writer(expected).writerows(rows)
    assert [path.read_bytes() for path in Path(folder("csv")).glob("part-*")] == [
        expected.getvalue().encode()
    ]
    assert_rows_equal(read_csv(spark, folder("csv"), schema), rows)


def test_append_once_is_idempotent_and_preserves_existing_rows(spark, folder):
    write_parquet_file(folder("table/earlier.parquet"), [(0, "kept")], NOTES)
    write_parquet_file(
        folder("table/.writing-b/part-0.parquet"), [(9, "half written")], NOTES
    )
    assert_rows_equal(read_deliveries(spark, folder("table"), NOTES), [(0, "kept")])
    for batch_name in ("a", "a", "b"):
        append_once(
            make_df(spark, [(1, batch_name)], NOTES), folder("table"), batch_name
        )
    assert_rows_equal(
        read_deliveries(spark, folder("table"), NOTES),
        [(0, "kept"), (1, "a"), (1, "b")],
    )


def upsert(table, *rows):
    table.upsert(make_df(table.spark, rows, VERSIONS), ["id", "day"], ["version"])


def test_merge_rewrites_only_affected_partitions(spark, folder):
    table = MergedTable(spark, folder("table"), VERSIONS, partition_by_day("day"))
    assert table.read().count() == 0
    upsert(table, (1, DAY_1, 1), (1, DAY_2, 5), (2, DAY_2, 1))
    unaffected_files = sorted(Path(folder("table/rows/day=2022-03-01")).iterdir())
    upsert(table, (1, DAY_2, 4), (2, DAY_2, 2), (3, DAY_3, None))
    upsert(table)
    assert_rows_equal(
        table.read(), [(1, DAY_1, 1), (1, DAY_2, 5), (2, DAY_2, 2), (3, DAY_3, None)]
    )
    assert (
        sorted(Path(folder("table/rows/day=2022-03-01")).iterdir()) == unaffected_files
    )
    assert_rows_equal(
        table.read(near=make_df(spark, [(0, DAY_3, 0)], VERSIONS)), [(3, DAY_3, None)]
    )


def test_sentinel_dates_are_valid_partition_values(spark, folder):
    table = MergedTable(spark, folder("table"), VERSIONS, partition_by_day("day"))
    for version in (1, 2):
        upsert(table, (1, date.min, version), (version, date.max, version))
    assert_rows_equal(
        table.read(), [(1, date.min, 2), (1, date.max, 1), (2, date.max, 2)]
    )


def test_merge_recovers_from_interrupted_partition_swap_without_data_loss(
    spark, folder, monkeypatch
):
    table = MergedTable(spark, folder("table"), VERSIONS, partition_by_day("day"))
    upsert(table, (1, DAY_1, 1), (1, DAY_2, 1), (2, DAY_2, 1))

    def interrupt_partition_swap(session, path, new_path):
        if "/pending/" in path:
            raise KeyboardInterrupt
        storage.rename(session, path, new_path)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr("clerkwork.sinks.merged.rename", interrupt_partition_swap)
        upsert(table, (2, DAY_2, 2))
    assert not Path(folder("table/rows/day=2022-03-02")).exists()

    reopened_table = MergedTable(
        spark, folder("table"), VERSIONS, partition_by_day("day")
    )
    expected = [(1, DAY_1, 1), (1, DAY_2, 1), (2, DAY_2, 2)]
    assert_rows_equal(reopened_table.read(), expected)
    upsert(reopened_table, (1, DAY_3, 1))
    assert_rows_equal(
        spark.read.parquet(folder("table/rows")).select(*VERSIONS.names),
        [*expected, (1, DAY_3, 1)],
    )


def test_bucketing_colocates_adjacent_ids_and_distributes_distant_ids(spark, folder):
    table = MergedTable(spark, folder("table"), VERSIONS, partition_by_id("id", 4))
    upsert(table, *((index, DAY_1, 1) for index in range(1000)))
    assert len(list(Path(folder("table/rows")).glob("bucket=*"))) == 1
    upsert(table, *((index * 10**15, DAY_1, 2) for index in range(-50, 50)))
    assert len(list(Path(folder("table/rows")).glob("bucket=*"))) == 4
    assert table.read().count() == 1099


def test_changing_bucket_count_is_rejected(spark, folder):
    MergedTable(spark, folder("table"), VERSIONS, partition_by_id("id", 4))
    with pytest.raises(ValueError, match="4 buckets"):
        MergedTable(spark, folder("table"), VERSIONS, partition_by_id("id", 8))
