"""Tests for rate limiting and jobs that retry requests. Services are stubbed with functions; no server runs."""

import io
import time
import urllib.error
from datetime import UTC, date, datetime, timedelta
from email.utils import format_datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf

from clerkwork.plans.locations.jobs import crawl_and_rank
from clerkwork.plans.rates import sheets
from clerkwork.plans.rates.jobs import fetch_and_convert
from clerkwork.schemas import BIGINT, TEXT, build_schema
from clerkwork.sources import http
from clerkwork.sources.documents import XML_BATCH_BYTES, parse_xml
from clerkwork.sources.http import HttpResponse, RateLimitedClient, fetch_all
from tests.builders import make_currency, make_location, page, make_rate_sheet
from tests.support import assert_rows_equal, make_df


class FakeClock:
    """Fake ``time`` module whose ``sleep`` advances the clock without blocking."""

    now = 0.0

    def monotonic(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds


@pytest.fixture
def clock(monkeypatch):
    monkeypatch.setattr(http, "time", FakeClock())
    return http.time


def make_logging_fetch(log_path: Path, responses: dict):
    def fetch(url):
        with log_path.open("a") as log_file:
            log_file.write(url + "\n")
        return responses.get(url, (404, None))

    log_path.write_text("")
    return fetch


def test_throttled_client_respects_retry_after_and_fetches_all_urls(clock):
    request_times = []

    def fetch(url):
        request_times.append(clock.now)
        return (
            HttpResponse(200, b"ok")
            if len(request_times) % 5 == 0
            else HttpResponse(429, b"", retry_after=30)
        )

    assert [
        response[1:]
        for response in RateLimitedClient(fetch, interval=2).ask_all(["a", "b"])
    ] == [(200, b"ok")] * 2
    assert request_times == [0, 30, 60, 90, 120, 122, 152, 182, 212, 242]


@pytest.mark.parametrize("retry_after, requests", [(86_400, 1), (25, 3)])
def test_client_stops_requests_when_retry_budget_is_exceeded(
    clock, retry_after, requests
):
    requested_urls = []
    client = RateLimitedClient(
        lambda url: requested_urls.append(url) or HttpResponse(503, b"", retry_after),
        patience=60,
    )
    assert {response[1] for response in client.ask_all(list("abcdef"))} == {503}
    assert len(requested_urls) == requests and clock.now < 61


def test_retry_after_is_parsed_as_seconds_or_http_date(monkeypatch):
    def raise_rate_limit_error(url, timeout):
        raise urllib.error.HTTPError(
            url, 429, "slow down", {"Retry-After": " 7"}, io.BytesIO(b"later")
        )

    monkeypatch.setattr("urllib.request.urlopen", raise_rate_limit_error)
    assert http.http_get("https://service.example/1") == (429, b"later", 7)
    retry_date = format_datetime(datetime.now(UTC) + timedelta(seconds=90), usegmt=True)
    assert http.seconds_to_wait(retry_date) == pytest.approx(90, abs=5)
    assert [
        *map(http.seconds_to_wait, ("Mon, 07 Mar 2022 09:00:00 GMT", "", "-1", "soon"))
    ] == [0, None, None, None]


def test_rate_limit_applies_across_tasks(spark):
    requests_df = make_df(spark, zip(map(str, range(60))), build_schema(address=TEXT))
    responses_df = fetch_all(
        requests_df,
        lambda _: (200, str(time.time()).encode()),
        max_requests=3,
        per_second=20,
    )
    request_times = sorted(float(row.content) for row in responses_df.collect())
    assert len(request_times) == 60
    assert all(
        later - earlier >= 1
        for earlier, later in zip(request_times, request_times[20 + 3 :])
    )


def test_crawl_completes_despite_throttling(spark, folder):
    retry_times_dir = Path(folder("opens"))
    retry_times_dir.mkdir()
    bodies = {
        str(number): page(make_location(number, number), pages=3).encode()
        for number in (1, 2, 3)
    }

    def fetch(url):
        if not (retry_times_dir / url).exists():
            (retry_times_dir / url).write_text(str(time.time() + 1.5))
        retry_after = float((retry_times_dir / url).read_text()) - time.time()
        return (429, b"", retry_after) if retry_after > 0 else (200, bodies[url])

    crawls_df = make_df(spark, [(1,)], build_schema(crawl_id=BIGINT))
    top_df = crawl_and_rank(
        crawls_df, "{page}", folder("store"), folder("top"), per_second=50, fetch=fetch
    )
    assert_rows_equal(top_df.select("position", "id"), [(1, 3), (2, 2), (3, 1)])


def test_crawl_fetches_remaining_pages_and_reports_all_failures_when_last_page_fails(
    spark, folder
):
    def make_ok_response(location_id, pages=5):
        return 200, page(make_location(location_id, location_id), pages=pages).encode()

    def run(responses):
        crawls_df = make_df(spark, zip([1, 2, 3, 4]), build_schema(crawl_id=BIGINT))
        fetch = make_logging_fetch(log_path, responses)
        top_df = crawl_and_rank(
            crawls_df,
            "{crawl_id}/{page}",
            folder("store"),
            folder("top"),
            k=1,
            fetch=fetch,
        )
        failed_df = spark.read.parquet(folder("store/reports/pages")).select(
            "crawl_id", "page", "reason"
        )
        return (
            sorted(top_df.select("crawl_id", "id").collect()),
            sorted(failed_df.collect()),
            sorted(log_path.read_text().split()),
        )

    log_path = Path(folder("requests.log"))
    huge_page_count_failure = (4, 2_000_000_000, "bad_status")
    initial_responses = {
        "1/1": make_ok_response(1),
        "1/2": make_ok_response(2),
        "1/3": (200, b"<html>"),
        "1/4": make_ok_response(4),
        "2/1": make_ok_response(7, pages=0),
    }
    top_rows, failures, requested_urls = run(
        initial_responses
        | {
            "3/1": make_ok_response(8, pages=1),
            "4/1": make_ok_response(9, pages=huge_page_count_failure[1]),
        }
    )
    assert top_rows == [(3, 8)]
    assert failures == [
        (1, 3, "bad_document"),
        (1, 5, "bad_status"),
        (2, 1, "no_page_count"),
        huge_page_count_failure,
    ]
    assert requested_urls == [
        "1/1",
        "1/2",
        "1/3",
        "1/4",
        "1/5",
        "2/1",
        "3/1",
        "4/1",
        "4/2000000000",
    ]

    top_rows, failures, requested_urls = run(
        {
            "1/2": make_ok_response(99),
            "1/3": make_ok_response(3),
            "1/5": make_ok_response(5),
            "2/1": make_ok_response(6, pages=2),
            "2/2": make_ok_response(7),
        }
    )
    assert (top_rows, failures, requested_urls) == (
        [(1, 5), (2, 7), (3, 8)],
        [huge_page_count_failure],
        ["1/3", "1/5", "2/1", "2/2", "4/2000000000"],
    )
    second_run_df = spark.read.parquet(folder("store/reports/requests")).where(
        "run = 2"
    )
    assert_rows_equal(
        second_run_df.select("crawl_id", "pages", "good"),
        [(1, 2, 2), (2, 2, 2), (4, 1, 0)],
    )


def test_failed_and_unusable_sheets_are_reported_and_retried(spark, folder):
    days = (date(2022, 3, 1), date(2022, 3, 2))
    log_path = Path(folder("requests.log"))

    def make_response(*values):
        return 200, make_rate_sheet(*(make_currency(value=value) for value in values))

    def run(responses):
        feeds_df = make_df(spark, zip([1, 2]), build_schema(feed_id=BIGINT))
        fetch = make_logging_fetch(log_path, responses)
        csv_df = fetch_and_convert(
            feeds_df,
            "{feed_id}/{day:d}",
            folder("fetches"),
            folder("out"),
            *days,
            fetch=fetch,
        )
        failed_df = spark.read.parquet(folder("out/failed")).select(
            "address", "http_status"
        )
        return (
            sorted(csv_df.select("day", "value").collect()),
            failed_df.collect(),
            sorted(log_path.read_text().split()),
        )

    csv_rows, failures, _ = run(
        {
            "1/1": make_response("1,5", "1,5"),
            "1/2": make_response(),
            "2/1": (200, b"<html>"),
        }
    )
    assert (csv_rows, failures) == ([(days[0], "1.5")] * 2, [("2/2", 404)])
    csv_rows, failures, requested_urls = run(
        {
            "1/1": make_response("9,9"),
            "2/1": make_response("2,5"),
            "2/2": make_response(""),
            "1/2": (403, b"no"),
        }
    )
    assert csv_rows == [(days[0], "1.5"), (days[0], "1.5"), (days[0], "2.5")]
    assert (failures, requested_urls) == ([("1/2", 403)], ["1/2", "2/1", "2/2"])
    assert_rows_equal(
        spark.read.parquet(folder("out/quarantine")).select(
            "address", "reason", "body"
        ),
        [("1/2", "no_currencies", make_response()[1]), ("2/1", "malformed", b"<html>")]
        + [("2/2", "incomplete_currency", make_response("")[1])],
    )
    csv_bytes = b"".join(
        path.read_bytes()
        for path in Path(folder("out/csv/day=2022-03-01")).glob("part-*")
    )
    assert csv_bytes.count("01.03.2022,C1,036,QQA,1,Талер,1.5\r\n".encode()) == 2


def test_daily_job_limits_arrow_batch_size(spark, folder, monkeypatch):
    day = date(2022, 3, 1)
    log_path = Path(folder("batches.log"))
    body = make_rate_sheet(make_currency(name="x" * 100_000))

    @arrow_udf("binary")
    def log_batch_size(bodies: pa.Array) -> pa.Array:
        with log_path.open("a") as log_file:
            log_file.write(f"{len(bodies)}\n")
        return bodies

    monkeypatch.setattr(
        sheets,
        "parse_xml",
        lambda bodies, *args: parse_xml(log_batch_size(bodies), *args),
    )
    feeds_df = spark.range(100).toDF("feed_id")
    paths = (folder("fetches"), folder("out"))
    for _ in range(2):
        assert (
            fetch_and_convert(
                feeds_df, "{feed_id}", *paths, day, day, 1, fetch=lambda _: (200, body)
            ).count()
            == 100
        )
    assert max(map(int, log_path.read_text().split())) * len(body) < 2 * XML_BATCH_BYTES
