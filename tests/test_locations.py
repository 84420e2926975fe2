import json
from pathlib import Path

import pytest

from clerkwork.plans.locations import jobs, queries, sql, streams
from clerkwork.plans.locations.crawls import read_crawls
from clerkwork.schemas import BIGINT, LOCATION_PAGES, build_schema
from tests.builders import make_location, page, make_response
from tests.support import (
    Tables,
    assert_rows_equal,
    make_df,
    uncommit_last_batch,
    write_parquet_file,
)

REPORTS = [
    (queries.top_locations, sql.TOP_LOCATIONS_SQL),
    (queries.top_location_names, sql.TOP_LOCATION_NAMES_SQL),
    (queries.top_locations_overall, sql.TOP_LOCATIONS_OVERALL_SQL),
    (queries.location_crawl_audit, sql.CRAWL_AUDIT_SQL),
    (queries.residents_by_dimension, sql.DIMENSION_TOTALS_SQL),
]
parametrize_reports = pytest.mark.parametrize(
    "report, statement", REPORTS, ids=[report.__name__ for report, _ in REPORTS]
)

CRAWLS = [
    make_response(
        1,
        1,
        1,
        page(make_location(1, 2), make_location(2, 0), make_location(3, 5), pages=2),
    ),
    make_response(2, 1, 2, None, status=None),
    make_response(
        3,
        1,
        2,
        page(
            make_location(1, 9),
            make_location(4, 3, dimension=None),
            make_location(5, 2),
        ),
    ),
    make_response(4, 1, 3, page(make_location(6, 99))),
    make_response(
        5,
        2,
        1,
        page(
            {"residents": [1]},
            make_location(None, 7),
            make_location(-(2**63), 1),
            make_location(3, 1, name=None),
        ),
    ),
    make_response(6, 3, 1, page(make_location(7, 50), pages=3)),
    make_response(7, 3, 3, page(make_location(8, 50))),
    make_response(8, 4, 1, page(make_location(9, 50))),
    make_response(9, 4, 1, page(make_location(9, 50)), status=503),
    make_response(10, 5, 2, page(make_location(10, 50))),
    make_response(11, 6, 1, page()),
    make_response(12, 6, 0, page(make_location(11, 50))),
]


@parametrize_reports
def test_report_matches_sql(spark, tables, report, statement):
    tables.assert_matches(report(spark, tables.path), statement)


@parametrize_reports
def test_report_matches_sql_on_incomplete_crawls(spark, tmp_path, report, statement):
    tables = Tables.write(tmp_path, location_pages=CRAWLS)
    tables.assert_matches(report(spark, tables.path), statement)


def test_top_locations_match_expected_values(spark, folder):
    source_path = write_parquet_file(folder("pages.parquet"), CRAWLS, LOCATION_PAGES)
    for _ in range(2):
        top_df = jobs.store_top_locations(
            spark, source_path, "atlas.top", folder("reports")
        )
    assert_rows_equal(
        top_df.select("crawl_id", "position", "id", "residents_cnt"),
        [
            (1, 1, 3, 5),
            (1, 2, 4, 3),
            (1, 3, 1, 2),
            (2, 1, -(2**63), 1),
            (2, 2, 3, 1),
            (2, 3, None, 1),
        ],
    )
    assert_rows_equal(
        spark.read.parquet(folder("reports/failed")).select(
            "crawl_id", "first_bad_page"
        ),
        [(3, 2), (4, 1), (5, 1)],
    )
    assert_rows_equal(
        spark.read.parquet(folder("reports/names")),
        top_df.select("name").distinct().collect(),
    )


def test_only_well_formed_pages_pass_validation(spark):
    # The malformed pages are synthetic.
    valid_body = page(make_location(1))
    malformed_bodies = [
        *(None, "", "null", "[]", f"[{valid_body}]"),
        *(
            valid_body[:-1],
            f"{valid_body} x",
            f"{valid_body}}}",
            f"{valid_body},{valid_body}",
            valid_body.replace('"', "'"),
        ),
        *(
            json.dumps({"info": {"pages": 1}, "results": results})
            for results in (None, {}, "", [None], [1], [[]])
        ),
        *(
            page(make_location(1), {**make_location(2), "residents": residents})
            for residents in (None, "many", 3, {})
        ),
        *(
            page(make_location(location_id))
            for location_id in ("1", "", 1.5, True, [1])
        ),
        *(
            page(make_location(1), pages=count)
            for count in (None, 0, -1, "1", 1.5, True)
        ),
        *(f'{valid_body}],"{field}}} <html>' for field in ('closed":true', 'seal":0')),
        json.dumps({"info": '{"pages":1}', "results": []}),
    ]
    valid_bodies = [
        valid_body,
        f"\n {json.dumps(json.loads(valid_body), indent=1)}\n",
        page({"residents": [None, {}, 1], "name": 5}),
    ]
    rows = [
        make_response(crawl_id, crawl_id, 1, body)
        for crawl_id, body in enumerate([*valid_bodies, *malformed_bodies])
    ]
    status_df = read_crawls(make_df(spark, rows, LOCATION_PAGES)).status
    assert_rows_equal(
        status_df.select("crawl_id", "complete"),
        [(crawl_id, crawl_id < len(valid_bodies)) for crawl_id in range(len(rows))],
    )


def test_crawl_audit_handles_huge_declared_page_count(spark):
    max_pages = 2**31 - 1
    rows = [
        make_response(1, 1, 1, page(pages=max_pages)),
        make_response(2, 1, 2, page(make_location(1))),
        make_response(3, 1, max_pages, page()),
    ]
    assert_rows_equal(
        read_crawls(make_df(spark, rows, LOCATION_PAGES)).status,
        [(1, 3, max_pages, 3, 1, 3, False)],
    )


def test_catalogue_upsert_is_order_independent(spark, folder, tmp_path):
    for batch_index, crawl_ids in enumerate([{2, 3}, {1, 4, 5, 6}, {1}]):
        source_path = write_parquet_file(
            folder(f"{batch_index}.parquet"),
            [row for row in CRAWLS if row[1] in crawl_ids],
            LOCATION_PAGES,
        )
        catalogue_df = jobs.upsert_catalogue(spark, source_path, folder("catalogue"))
    Tables.write(tmp_path / "all", location_pages=CRAWLS).assert_matches(
        catalogue_df, sql.CATALOGUE_SQL
    )


def test_crawls_service_and_ranks_locations_from_stored_pages(spark, folder):
    Path(folder("service")).mkdir()
    for page_number in range(1, 7):
        Path(folder(f"service/{page_number}.json")).write_text(
            page(make_location(page_number, page_number), make_location(0), pages=5)
        )
    pages_df = jobs.crawl_service(
        spark, f"file://{folder('service')}/{{page}}.json", folder("store"), crawl_id=8
    )
    assert_rows_equal(
        pages_df, [(8, page_number, 5, 2, page_number) for page_number in range(1, 6)]
    )
    top_df = jobs.store_top_locations(
        spark, folder("store/pages"), folder("top"), folder("reports")
    )
    assert_rows_equal(
        top_df.select("crawl_id", "position", "id"), [(8, 1, 5), (8, 2, 4), (8, 3, 3)]
    )


def test_rerun_refetches_only_failed_pages_before_ranking(spark, folder):
    def run_crawl():
        url_template = f"file://{folder('service')}/{{page}}.json"
        return jobs.crawl_top_locations(
            spark, url_template, folder("store"), folder("top")
        ).select("position", "id")

    Path(folder("service")).mkdir()
    for page_number in (1, 4, 5):
        Path(folder(f"service/{page_number}.json")).write_text(
            page(make_location(page_number, page_number), pages=5)
        )
    Path(folder("service/2.json")).write_text(page({"id": 2}))
    assert_rows_equal(run_crawl(), [])
    assert_rows_equal(
        spark.read.parquet(folder("store/reports/failed")).select("first_bad_page"),
        [(2,)],
    )
    for page_number in (2, 3):
        Path(folder(f"service/{page_number}.json")).write_text(
            page(make_location(page_number, 10 * page_number))
        )
    for _ in range(2):
        assert_rows_equal(run_crawl(), [(1, 3), (2, 2), (3, 5)])
    assert sorted(
        row.page for row in spark.read.parquet(folder("store/pages")).collect()
    ) == [1, 2, 2, 3, 3, 4, 5]


def test_reports_failed_crawls_and_retries_only_transient_errors(spark, folder):
    responses_by_url = {
        "1/1": (200, page("not an object", pages=2)),
        "1/2": (200, page()),
        "1/3": (200, page()),
        "2/1": (200, page(pages=3)),
        "2/2": (429, page()),
        "2/3": (200, page()),
        "3/1": (200, page(pages=2_000_000_000)),
        "4/1": (200, page(pages=0)),
        "5/1": (200, "<html>maintenance</html>"),
    }
    request_log = Path(folder("requests.log"))

    def fake_fetch(url):
        with request_log.open("a") as log_file:
            log_file.write(url + "\n")
        if url not in responses_by_url:
            raise ConnectionError(url)
        status, body = responses_by_url[url]
        return status, body.encode()

    crawls_df = make_df(
        spark, [(1,), (1,), (2,), (3,), (4,), (5,), (6,)], build_schema(crawl_id=BIGINT)
    )
    pages_df = jobs.fetch_crawls(
        crawls_df,
        "{crawl_id}/{page}",
        folder("store"),
        max_requests=2,
        fetch=fake_fetch,
    )
    assert_rows_equal(pages_df, [(1, 1, 2, 1, None), (1, 2, 2, 0, None)])
    assert_rows_equal(
        spark.read.parquet(folder("store/failed")),
        [
            (2, 2, "status 429"),
            (3, 2_000_000_000, "no answer"),
            (4, 1, "no page count"),
            (5, 1, "no results list"),
            (6, 1, "no answer"),
        ],
    )
    retried_urls = ["2/2", "3/2000000000", "6/1"]
    assert sorted(request_log.read_text().split()) == sorted(
        [*responses_by_url.keys() - {"1/3", "2/2"}, *retried_urls * 3]
    )


def test_crawl_completes_when_every_page_fails_once(spark, folder):
    attempts_dir = Path(folder("asked"))
    attempts_dir.mkdir()
    body = page(make_location(1), pages=4).encode()

    def flaky_fetch(url):
        if (attempts_dir / url).exists():
            return 200, body
        (attempts_dir / url).touch()
        if url == "2":
            raise TimeoutError
        return 503, b""

    crawls_df = make_df(spark, [(1,)], build_schema(crawl_id=BIGINT))
    assert (
        jobs.fetch_crawls(
            crawls_df, "{page}", folder("store"), fetch=flaky_fetch
        ).count()
        == 4
    )


def test_micro_batch_does_not_read_unaffected_buckets(spark, folder):
    def ingest_batch(fetch_id, *locations):
        write_parquet_file(
            folder(f"inbox/{fetch_id}.parquet"),
            [make_response(fetch_id, 1, 1, page(*locations))],
            LOCATION_PAGES,
        )
        streams.maintain_top_locations(
            spark, *map(folder, ("inbox", "target", "aside", "progress"))
        ).awaitTermination()

    ingest_batch(1, make_location(1, 5))
    # Corrupt the bucket's files so that any attempt to read them again fails.
    for path in Path(folder("target/locations/rows")).rglob("*.parquet"):
        path.write_bytes(b"not Parquet")
    ingest_batch(2, make_location(10**9, 7))
    assert_rows_equal(
        spark.read.parquet(folder("target/top")).select("position", "id"),
        [(1, 10**9), (2, 1)],
    )


def test_location_leaves_top_n_when_resident_count_decreases(spark, folder):
    batches = [
        (
            [
                make_response(
                    5,
                    1,
                    1,
                    page(
                        *(
                            make_location(location_id, 10 - location_id)
                            for location_id in range(1, 6)
                        ),
                        make_location(None, 99),
                    ),
                )
            ],
            [1, 2, 3],
        ),
        (
            [
                make_response(9, 2, 7, page(make_location(1, 0), make_location(1, 50))),
                make_response(8, 2, 1, page(make_location(5, 60)), 500),
            ],
            [2, 3, 4],
        ),
        (
            [make_response(1, 0, 1, page(make_location(1, 70), make_location(6, 8)))],
            [2, 6, 3],
        ),
    ]
    for batch_index, (rows, expected_top_ids) in enumerate(batches):
        write_parquet_file(folder(f"inbox/{batch_index}.parquet"), rows, LOCATION_PAGES)
        streams.maintain_top_locations(
            spark, *map(folder, ("inbox", "target", "aside", "progress"))
        ).awaitTermination()
        assert_rows_equal(
            spark.read.parquet(folder("target/top")).select("position", "id"),
            enumerate(expected_top_ids, 1),
        )
        uncommit_last_batch(folder("progress"))
    assert_rows_equal(
        spark.read.parquet(folder("aside")).select("fetch_id", "reason"),
        [(8, "bad_status")],
    )
