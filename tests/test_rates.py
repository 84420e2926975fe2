from collections import Counter, defaultdict
from datetime import date, timedelta
from pathlib import Path

import pytest

from clerkwork.plans.rates import jobs, queries, streams
from clerkwork.plans.rates.backfill import Backfill
from clerkwork.plans.rates.sheets import FIRST_DAY, LAST_DAY
from clerkwork.schemas import RATE_DOCUMENTS
from tests import brute_force
from tests.builders import make_currency, make_rate_fetch, make_rate_sheet
from tests.support import (
    Tables,
    assert_rows_equal,
    make_df,
    uncommit_last_batch,
    write_parquet_file,
)

MARCH_DATES = [date(2022, 2, 28) + timedelta(offset) for offset in range(32)]
VALID_RATE_SHEET = make_rate_sheet(make_currency())

# Synthetic malformed and edge-case rate sheets, each with its expected audit status.
BODY_CASES = [
    (VALID_RATE_SHEET, "ok"),
    (VALID_RATE_SHEET.replace(b"ValCurs", b"Other"), "ok"),
    (
        make_rate_sheet(
            make_currency(name=' Грош &amp; "новый",\n&#13;&#x1F600;', CharCode="")
        ),
        "ok",
    ),
    (
        make_rate_sheet(
            make_currency(name="first</Name><Name>second", Note="extra"),
            make_currency(value="н/д"),
        ),
        "ok",
    ),
    (make_rate_sheet(make_currency("", value=" "), day=""), "ok"),
    (make_rate_sheet(make_currency(value="1,2,3"), day="2022-03-01"), "ok"),
    (make_rate_sheet(make_currency(), day="31.02.2022"), "ok"),
    (
        make_rate_sheet(
            make_currency("C1", "1"),
            make_currency("C1", "0"),
            make_currency("C1", "bad"),
            day="02.03.2022",
        ),
        "ok",
    ),
    (
        make_rate_sheet(
            make_currency("C1", "250,5", "010"),
            make_currency("C2", "1,23456"),
            make_currency("C3", nominal="00"),
            day="04.03.2022",
        ),
        "ok",
    ),
    (
        make_rate_sheet(
            make_currency("C2", "99999999999999,9999", "999999999"),
            make_currency("C3", " 1"),
            day="01.01.1999",
        ),
        "ok",
    ),
    (make_rate_sheet(make_currency("C1", "7"), day="15.03.2022"), "ok"),
    (make_rate_sheet(), "empty"),
    (make_rate_sheet(day=None), "empty"),
    (VALID_RATE_SHEET.replace(b"Valute", b"valute"), "empty"),
    (make_rate_sheet(f"<Group>{make_currency()}</Group>"), "empty"),
    (make_rate_sheet(make_currency(), day=None), "incomplete"),
    (make_rate_sheet(make_currency(), make_currency(None)), "incomplete"),
    (make_rate_sheet(make_currency(), make_currency(value="")), "incomplete"),
    (VALID_RATE_SHEET.replace(b"Name", b"name"), "incomplete"),
    (None, "malformed"),
    (b"", "malformed"),
    (VALID_RATE_SHEET[:-3], "malformed"),
    (VALID_RATE_SHEET + b"trailing", "malformed"),
    (VALID_RATE_SHEET.replace(b"QQA", b"\x98"), "malformed"),
    (b"<html><hr></html>", "malformed"),
]
EDGE_CASE_FETCHES = [
    make_rate_fetch(index * 2 + feed, body, feed, MARCH_DATES[index % 9 + feed])
    for index, (body, _) in enumerate(BODY_CASES)
    for feed in (0, 1)
]


@pytest.fixture(scope="module", params=["sample", "odd sheets"])
def fetched(request, sample, tmp_path_factory):
    """Return the input table directory and its fetch records."""
    tables = sample
    if request.param == "odd sheets":
        tables = Tables.write(
            tmp_path_factory.mktemp("rates"), rate_documents=EDGE_CASE_FETCHES
        )
    return tables.path, tables.records(
        "SELECT * FROM rate_documents ORDER BY hash(fetch_id)"
    )


def test_audit_assigns_expected_statuses(spark, tmp_path):
    tables = Tables.write(
        tmp_path,
        rate_documents=[
            make_rate_fetch(fetch_id, body)
            for fetch_id, (body, _) in enumerate(BODY_CASES)
        ],
    )
    audit_df = queries.rate_document_audit(spark, tables.path)
    assert_rows_equal(
        audit_df.select("fetch_id", "status"),
        [(fetch_id, status) for fetch_id, (_, status) in enumerate(BODY_CASES)],
    )


def test_audit_matches_brute_force(spark, fetched):
    def build_expected_row(fetch):
        sheet = brute_force.parse_rate_sheet(fetch["body"])
        day = sheet and brute_force.parse_date(sheet[0])
        completeness_status = (
            "ok" if brute_force.parse_valid_rate_sheet(fetch["body"]) else "incomplete"
        )
        status = (
            "malformed"
            if sheet is None
            else completeness_status if sheet[1] else "empty"
        )
        keys = fetch["fetch_id"], fetch["feed_id"], fetch["request_date"]
        return (
            *keys,
            status,
            sheet and len(sheet[1]),
            day,
            day and day != fetch["request_date"],
        )

    assert_rows_equal(
        queries.rate_document_audit(spark, fetched[0]),
        map(build_expected_row, fetched[1]),
    )


def test_backfill_requests_match_brute_force(spark, fetched):
    path, fetches = fetched
    attempts = Counter((fetch["feed_id"], fetch["request_date"]) for fetch in fetches)
    completed_keys = {
        (fetch["feed_id"], fetch["request_date"])
        for fetch in fetches
        if brute_force.expected_csv_rows(fetch["body"])
    }
    expected = [
        (
            feed,
            day,
            attempts[feed, day],
            f"https://rates.example/{feed}/daily?date_req={day:%d/%m/%Y}",
        )
        for feed in {fetch["feed_id"] for fetch in fetches}
        for day in MARCH_DATES
        if FIRST_DAY <= day <= LAST_DAY and (feed, day) not in completed_keys
    ]
    assert_rows_equal(queries.rate_backfill_requests(spark, path), expected)


def test_rate_series_match_brute_force(spark, fetched):
    path, fetches = fetched
    series = defaultdict(list)
    for (
        feed,
        day,
        key,
        _,
        nominal,
        value,
        _,
    ) in brute_force.expected_deduplicated_quotes(fetches):
        series[feed, key].append((day, float(value) / nominal))
    forward_filled = [
        (*key, day, *max(quote for quote in quotes if quote[0] <= day))
        for key, quotes in series.items()
        for day in MARCH_DATES
        if FIRST_DAY <= day <= LAST_DAY and day.weekday() < 5 and quotes[0][0] <= day
    ]
    assert_rows_equal(queries.business_day_rates(spark, path), forward_filled)
    changes = [
        (*key, day, rate, previous_day, rate / previous_rate if previous_rate else None)
        for key, quotes in series.items()
        for (previous_day, previous_rate), (day, rate) in zip(
            [(None, None), *quotes], quotes
        )
    ]
    assert_rows_equal(queries.rate_daily_changes(spark, path), changes)


def test_downloads_only_days_without_usable_sheet(spark, folder):
    def download():
        template = f"file://{folder('service')}/{{feed_id}}-{{day:dd.MM}}.xml"
        audit_df = jobs.download_sheets(
            spark,
            template,
            folder("fetches"),
            MARCH_DATES[1],
            MARCH_DATES[3],
            feed_id=7,
        )
        return audit_df.select("request_date", "status")

    Path(folder("service")).mkdir()
    Path(folder("service/7-01.03.xml")).write_bytes(VALID_RATE_SHEET)
    Path(folder("service/7-02.03.xml")).write_bytes(make_rate_sheet())
    assert_rows_equal(
        download(),
        [
            (MARCH_DATES[1], "ok"),
            (MARCH_DATES[2], "empty"),
            (MARCH_DATES[3], "malformed"),
        ],
    )
    Path(folder("service/7-02.03.xml")).write_bytes(
        make_rate_sheet(make_currency(), make_currency("C2"))
    )
    assert_rows_equal(
        download(), [(MARCH_DATES[2], "ok"), (MARCH_DATES[3], "malformed")]
    )
    summary_df = jobs.backfill_csv(
        spark, folder("fetches"), folder("out"), MARCH_DATES[1], MARCH_DATES[3]
    )
    assert_rows_equal(
        summary_df,
        [(MARCH_DATES[1], 1, 1), (MARCH_DATES[2], 1, 2), (MARCH_DATES[3], 0, 0)],
    )


def test_download_to_csv_rerun_skips_completed_days_and_converts_new_sheets(
    spark, folder
):
    def run():
        template = f"file://{folder('service')}/{{day:dd}}.xml"
        return jobs.download_to_csv(
            spark,
            template,
            folder("fetches"),
            folder("out"),
            MARCH_DATES[1],
            MARCH_DATES[2],
        )

    Path(folder("service")).mkdir()
    Path(folder("service/01.xml")).write_bytes(VALID_RATE_SHEET)
    assert_rows_equal(run(), [(MARCH_DATES[1], 1, 1), (MARCH_DATES[2], 0, 0)])
    Path(folder("service/02.xml")).write_bytes(
        make_rate_sheet(make_currency(), make_currency("C2"))
    )
    for _ in range(2):
        assert_rows_equal(run(), [(MARCH_DATES[1], 1, 1), (MARCH_DATES[2], 1, 2)])
    assert_rows_equal(
        spark.read.parquet(folder("fetches")).select("request_date"),
        [(MARCH_DATES[1],), (MARCH_DATES[2],), (MARCH_DATES[2],)],
    )


def test_conversion_matches_brute_force_and_quarantines_whole_sheets(
    spark, fetched, folder
):
    bodies = [fetch["body"] or b"" for fetch in fetched[1]]
    Path(folder("in")).mkdir()
    for index, body in enumerate(bodies):
        Path(folder(f"in/{index}.xml")).write_bytes(body)
    for _ in range(2):
        csv_df = jobs.convert_sheets(
            spark, folder("in"), folder("csv"), folder("quarantine")
        )
    assert_rows_equal(
        csv_df, [row for body in bodies for row in brute_force.expected_csv_rows(body)]
    )
    invalid_bodies = [
        (body,) for body in bodies if not brute_force.parse_valid_rate_sheet(body)
    ]
    assert_rows_equal(
        spark.read.parquet(folder("quarantine")).select("body"), invalid_bodies
    )


def test_conversion_writes_expected_csv_bytes(spark, folder):
    Path(folder("in")).mkdir()
    Path(folder("in/day.xml")).write_bytes(
        make_rate_sheet(
            make_currency(),
            make_currency("C2", "80,9712", "100", 'Грош, "новый"', CharCode=""),
        )
    )
    jobs.convert_sheets(spark, folder("in"), folder("csv"), folder("quarantine"))
    csv_bytes = b"".join(
        path.read_bytes() for path in sorted(Path(folder("csv")).glob("part-*"))
    )
    expected_lines = [
        "01.03.2022,C1,036,QQA,1,Талер,12.5\r\n",
        '01.03.2022,C2,036,,100,"Грош, ""новый""",80.9712\r\n',
    ]
    assert csv_bytes.decode() == "".join(expected_lines)
    with pytest.raises(ValueError, match="overlap"):
        jobs.convert_sheets(spark, folder("in"), folder("in"), folder("quarantine"))


def test_backfill_matches_brute_force(spark, fetched):
    path, fetches = fetched
    latest_row_counts = {
        (fetch["request_date"], fetch["feed_id"]): len(
            brute_force.expected_csv_rows(fetch["body"])
        )
        for fetch in sorted(fetches, key=lambda fetch: fetch["fetch_id"])
        if brute_force.parse_valid_rate_sheet(fetch["body"])
    }
    first_day, last_day = (
        aggregate(fetch["request_date"] for fetch in fetches)
        for aggregate in (min, max)
    )
    days = [
        first_day + timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    counts_by_day = {
        day: [
            count
            for (request_date, _), count in latest_row_counts.items()
            if request_date == day
        ]
        for day in days
    }
    assert_rows_equal(
        queries.rates_daily_backfill(spark, path),
        [(day, len(counts), sum(counts)) for day, counts in counts_by_day.items()],
    )


def test_backfill_resumes_and_reprocesses_single_days(spark, folder):
    def list_part_files(day):
        return sorted(Path(folder(f"out/csv/day={day}")).glob("part-*"))

    fetches = [
        make_rate_fetch(index, VALID_RATE_SHEET, requested=MARCH_DATES[index])
        for index in (1, 2, 4)
    ]
    remaining_days = Backfill(spark, folder("out")).run(
        make_df(spark, fetches, RATE_DOCUMENTS), MARCH_DATES[1], MARCH_DATES[4], 2
    )
    assert remaining_days == 2
    first_day_files = list_part_files(MARCH_DATES[1])

    fetches.append(make_rate_fetch(9, make_rate_sheet(), requested=MARCH_DATES[2]))
    source = write_parquet_file(folder("fetches.parquet"), fetches, RATE_DOCUMENTS)
    resumed_df = jobs.backfill_csv(
        spark, source, folder("out"), MARCH_DATES[1], MARCH_DATES[4]
    )
    assert_rows_equal(
        resumed_df,
        [
            (MARCH_DATES[1], 1, 1),
            (MARCH_DATES[2], 1, 1),
            (MARCH_DATES[3], 0, 0),
            (MARCH_DATES[4], 1, 1),
        ],
    )

    jobs.backfill_csv(
        spark, source, folder("out"), MARCH_DATES[2], MARCH_DATES[2], redo=True
    )
    summary_df = Backfill(spark, folder("out")).summary(MARCH_DATES[1], MARCH_DATES[4])
    assert_rows_equal(
        summary_df,
        [
            (MARCH_DATES[1], 1, 1),
            (MARCH_DATES[2], 1, 0),
            (MARCH_DATES[3], 0, 0),
            (MARCH_DATES[4], 1, 1),
        ],
    )
    assert list_part_files(MARCH_DATES[1]) == first_day_files


def test_sentinel_request_date_only_adds_empty_days(spark, tmp_path):
    fetches = [
        make_rate_fetch(1, VALID_RATE_SHEET, requested=date(1900, 1, 1)),
        make_rate_fetch(2, VALID_RATE_SHEET, requested=MARCH_DATES[1]),
    ]
    daily_df = queries.rates_daily_backfill(
        spark, Tables.write(tmp_path, rate_documents=fetches).path
    )
    assert daily_df.count() == (MARCH_DATES[1] - date(1900, 1, 1)).days + 1
    assert_rows_equal(
        daily_df.where("feeds + lines > 0"),
        [(date(1900, 1, 1), 1, 1), (MARCH_DATES[1], 1, 1)],
    )


def test_reports_are_empty_for_empty_input(spark, tmp_path):
    path = Tables.write(tmp_path, rate_documents=[]).path
    for report in (
        queries.rates_daily_backfill,
        queries.rate_backfill_requests,
        queries.business_day_rates,
    ):
        assert report(spark, path).count() == 0


def test_upserts_match_brute_force_regardless_of_batching(spark, fetched, folder):
    fetches = fetched[1]
    midpoint = len(fetches) // 2
    for index, batch in enumerate(
        [fetches[midpoint:], fetches[:midpoint], fetches[:midpoint]]
    ):
        source = write_parquet_file(folder(f"{index}.parquet"), batch, RATE_DOCUMENTS)
        rates_df = jobs.upsert_rates(
            spark, source, folder("rates"), folder("quarantine")
        )
    assert_rows_equal(rates_df, brute_force.expected_deduplicated_quotes(fetches))
    quarantine_df = spark.read.parquet(folder("quarantine/rows"))
    invalid_ids = [
        (fetch["fetch_id"],)
        for fetch in fetches
        if not brute_force.parse_valid_rate_sheet(fetch["body"])
    ]
    assert_rows_equal(
        quarantine_df.where("place IS NULL").select("fetch_id"), invalid_ids
    )
    assert quarantine_df.where("reason = 'bad_value'").count() > 0


def test_streaming_latest_rates_match_brute_force(spark, fetched, folder):
    fetches = fetched[1]
    midpoint = len(fetches) // 2
    for index, batch in enumerate([fetches[midpoint:], fetches[:midpoint]]):
        write_parquet_file(folder(f"inbox/{index}.parquet"), batch, RATE_DOCUMENTS)
        streams.maintain_latest_rates(
            spark, *map(folder, ("inbox", "rates", "quarantine", "progress"))
        ).awaitTermination()
        uncommit_last_batch(folder("progress"))
    assert_rows_equal(
        streams.latest_rate_table(spark, folder("rates")).read(),
        brute_force.expected_latest_rates(fetches),
    )
    invalid_count = sum(
        not brute_force.parse_valid_rate_sheet(fetch["body"]) for fetch in fetches
    )
    assert (
        spark.read.parquet(folder("quarantine")).where("place IS NULL").count()
        == invalid_count
    )
