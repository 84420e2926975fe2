from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from clerkwork.plans.meetings import queries, streams
from clerkwork.schemas import BIGINT, BINARY, MEETINGS, build_schema
from clerkwork.sinks.deliveries import read_deliveries
from clerkwork.sources.tables import load
from clerkwork.streaming.batches import Pace
from tests.builders import RawCell, make_calendar_export, make_invitation
from tests.support import assert_rows_equal, uncommit_last_batch

UPLOADS = build_schema(file_id=BIGINT, content=BINARY)

# Each case is (cell, expected string, expected integer, expected timestamp); INVALID means the row is dropped.
INVALID = object()
CELL_CASES = [
    ("", None, None, None),
    (" x ", " x ", INVALID, INVALID),
    ("007", "007", 7, INVALID),
    (" 7", " 7", INVALID, INVALID),
    ("7.0", "7.0", INVALID, INVALID),
    (True, "TRUE", 1, INVALID),
    (-7, "-7", -7, datetime(1899, 12, 23)),
    (44627.375, "44627.375", INVALID, datetime(2022, 3, 7, 9)),
    (44627.9999999, "44627.9999999", INVALID, datetime(2022, 3, 8)),
    (2**31, "2147483648", INVALID, INVALID),
    (1e22, "10000000000000000000000", INVALID, INVALID),
    (RawCell("<c{address}><v>1.01E2</v></c>"), "101", 101, datetime(1900, 4, 10)),
    (
        "2022-03-27 02:30:00",
        "2022-03-27 02:30:00",
        INVALID,
        datetime(2022, 3, 27, 2, 30),
    ),
    ("2022-02-30 09:00:00", "2022-02-30 09:00:00", INVALID, INVALID),
    ("2022-03-07", "2022-03-07", INVALID, INVALID),
    (
        RawCell('<c{address} t="d"><v>2022-03-07T09:00:00</v></c>'),
        "2022-03-07T09:00:00",
        INVALID,
        datetime(2022, 3, 7, 9),
    ),
    (RawCell('<c{address} t="e"><v>#N/A</v></c>'), "#N/A", INVALID, INVALID),
    (RawCell('<c{address} t="str"><f>A1</f><v>12</v></c>'), "12", 12, INVALID),
    (
        RawCell(
            '<c{address} t="inlineStr"><is><r><t>a</t></r><r><t>b</t></r><rPh><t>x</t></rPh></is></c>'
        ),
        "ab",
        INVALID,
        INVALID,
    ),
]


def to_meeting_row(record):
    return tuple(record[name] for name in MEETINGS.names)


def put(directory, filename, content):
    Path(directory).mkdir(exist_ok=True)
    Path(directory, filename).write_bytes(content)


def test_arriving_workbooks_are_loaded_exactly_once(spark, folder):
    def run_stream():
        paths = map(folder, ("in", "target", "quarantine", "progress"))
        streams.load_arriving_workbooks(
            spark, *paths, Pace(files_per_batch=2)
        ).awaitTermination()
        return read_deliveries(
            spark, folder("target"), streams.LOADED_INVITATIONS_SCHEMA
        ).select("file_id", "tabnum")

    put(
        folder("in"),
        "1.xlsx",
        make_calendar_export(make_invitation(), make_invitation()),
    )
    put(folder("in"), "2-cut-off.xlsx", make_calendar_export(make_invitation())[:100])
    put(
        folder("in"),
        "3-march.xlsx",
        make_calendar_export(make_invitation(), make_invitation()),
    )
    put(folder("in"), "_5.xlsx", make_calendar_export(make_invitation(tabnum=7)))
    put(folder("in"), "6.xlsx", b"")
    initial_rows = [(1, 2), (1, 2), (3, 2), (3, 2), (None, 7)]
    assert_rows_equal(run_stream(), initial_rows)
    uncommit_last_batch(folder("progress"))
    put(folder("in"), "4.xlsx", make_calendar_export(make_invitation(tabnum=5)))
    put(folder("in"), "8.xlsx", b"")
    assert_rows_equal(run_stream(), [*initial_rows, (4, 5)])
    put(folder("in"), "6.xlsx", make_calendar_export(make_invitation(tabnum=6)))
    for _ in range(2):
        assert_rows_equal(run_stream(), [*initial_rows, (4, 5), (6, 6)])
    quarantined_df = spark.read.parquet(folder("quarantine")).select(
        "file_id", "reason"
    )
    assert_rows_equal(
        quarantined_df, [(2, "unreadable"), (6, "unreadable"), (8, "unreadable")]
    )


@pytest.mark.parametrize("stopped", [False, True])
def test_partially_copied_workbook_is_loaded_once_complete(
    spark, folder, monkeypatch, stopped
):
    def run_stream():
        paths = map(folder, ("in", "target", "quarantine", "progress"))
        streams.load_arriving_workbooks(spark, *paths).awaitTermination()
        return read_deliveries(
            spark, folder("target"), streams.LOADED_INVITATIONS_SCHEMA
        ).select("file_id", "tabnum")

    put(folder("in"), "1 (copy).xlsx", make_calendar_export(make_invitation()))
    put(folder("in"), "2.xlsx", make_calendar_export(make_invitation(tabnum=3))[:300])
    if stopped:
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.delattr(streams, "read_deliveries")
            run_stream()
    else:
        assert_rows_equal(run_stream(), [(1, 2)])
    put(
        folder("in"),
        "1 (copy).xlsx",
        make_calendar_export(make_invitation(), make_invitation()),
    )
    put(folder("in"), "2.xlsx", make_calendar_export(make_invitation(tabnum=3)))
    for _ in range(2):
        assert_rows_equal(run_stream(), [(1, 2), (2, 3)])
