import random
from itertools import groupby, zip_longest

import pytest

from clerkwork.operators.periods import collapse_unchanged_periods
from clerkwork.plans.locations import history
from clerkwork.plans.locations.history import (
    HISTORY_SCHEMA,
    locations_as_of,
    merge_location_history,
)
from clerkwork.plans.locations.sql import LOCATION_HISTORY_SQL
from clerkwork.schemas import BIGINT, INT, LOCATION_PAGES, TEXT, build_schema
from tests.builders import make_location, page, make_response
from tests.support import Tables, assert_rows_equal, make_df, write_parquet_file


def run_merge(spark, folder, name, responses, **options):
    source_path = write_parquet_file(
        folder(f"{name}.parquet"), responses, LOCATION_PAGES
    )
    return merge_location_history(spark, source_path, folder("store"), **options)


@pytest.mark.parametrize("era_length", [1, 7, 10**6])
def test_periods_match_brute_force_for_any_time_bucket_size(spark, era_length):
    rng = random.Random(era_length)
    rows = []
    expected = []
    for key, change_probability in [(None, 0.3), (1, 0), (2, 0.03), (3, 0.3), (4, 1)]:
        state, key_rows = (None, None), []
        for time in sorted(rng.sample(range(-100, 200), 150)):
            state = (
                (rng.choice([None, "", "a"]), rng.choice([None, 0]))
                if rng.random() < change_probability
                else state
            )
            key_rows.append((key, time, *state))
        periods = [list(period) for _, period in groupby(key_rows, lambda row: row[2:])]
        for period, next_period in zip_longest(periods, periods[1:]):
            expected.append(
                (
                    key,
                    period[0][1],
                    next_period and next_period[0][1],
                    *period[0][2:],
                    len(period),
                )
            )
        rows += key_rows
    observations_df = make_df(
        spark, rows, build_schema(key=BIGINT, time=BIGINT, name=TEXT, size=INT)
    ).repartition(3)
    assert_rows_equal(
        collapse_unchanged_periods(
            observations_df, ["key"], "time", ["name", "size"], era_length
        ),
        expected,
    )


def test_late_arriving_crawl_splits_period_when_failed_merge_is_retried(
    spark, folder, monkeypatch
):
    def select_periods(history_df):
        return history_df.select(
            "from_crawl", "until_crawl", "residents_cnt", "sightings"
        )

    unchanged_crawls = [
        make_response(crawl_id, crawl_id, 1, page(make_location(1, 2)))
        for crawl_id in (1, 2, 5, 7, 8)
    ]
    late_crawls = [
        make_response(4, 4, 1, page(make_location(1, 9), make_location(1, 2))),
        make_response(6, 6, 1, page(make_location(1, 5), pages=2)),
    ]
    assert_rows_equal(
        select_periods(run_merge(spark, folder, "first", unchanged_crawls)),
        [(1, None, 2, 5)],
    )
    with monkeypatch.context() as patch, pytest.raises(NameError):
        patch.delattr(history, "replacing")
        run_merge(spark, folder, "stopped", late_crawls)
    assert_rows_equal(
        select_periods(locations_as_of(spark, folder("store"), 4)), [(1, None, 2, 5)]
    )
    assert_rows_equal(
        select_periods(run_merge(spark, folder, "late", late_crawls)),
        [(1, 4, 2, 2), (4, 5, 9, 1), (5, None, 2, 3)],
    )
    assert_rows_equal(
        select_periods(locations_as_of(spark, folder("store"), 4)), [(4, 5, 9, 1)]
    )


def test_history_merge_is_idempotent_and_independent_of_order_and_batching(
    spark, folder, tmp_path
):
    rng = random.Random(1)

    def random_location():
        location_id = rng.choice([None, -(2**63), 2**63 - 1, *range(12)])
        return make_location(
            location_id,
            int(rng.random() < 0.2),
            dimension=rng.choice([None] * 8 + ["", "D"]),
        )

    crawls = [
        make_response(
            crawl_id, crawl_id, 1, page(*(random_location() for _ in range(14)))
        )
        for crawl_id in range(18)
    ]
    shuffled_crawls = rng.sample(crawls, len(crawls))
    for batch_index, batch in enumerate(
        [[], shuffled_crawls[:7], shuffled_crawls[12:], shuffled_crawls[5:13]]
    ):
        history_df = run_merge(spark, folder, batch_index, batch, rows_per_bucket=30)
    assert history_df.schema.simpleString() == HISTORY_SCHEMA.simpleString()
    Tables.write(tmp_path / "all", location_pages=crawls).assert_matches(
        history_df, LOCATION_HISTORY_SQL
    )
