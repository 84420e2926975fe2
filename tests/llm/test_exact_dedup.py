import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower

from clerkwork.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_frequent_digests,
)
from clerkwork.llm.queries import exact_duplicate_groups
from clerkwork.llm.sql import EXACT_DUPLICATE_GROUPS_SQL
from clerkwork.operators import joins
from tests.llm.corpora import make_documents_df
from tests.support import assert_rows_equal, get_physical_plan

ROWS = [
    *((100 + i, "hot \t text" if i % 2 else "hot text") for i in range(60)),
    *((200 + i, f"single {i}") for i in range(40)),
    *[
        (100, "hot text"),
        (None, "hot text"),
        (1, None),
        (2, ""),
        (3, " "),
        (4, "\r\n\x0b\x0c"),
        (5, "a b"),
    ],
    *[
        (6, "a b"),
        (7, "A b"),
        (8, "a b "),
        (9, "twice"),
        (9, "twice"),
        (None, "unnamed"),
        (None, "unnamed"),
    ],
    *[(10, "long " * 200_000), (11, "long\n" * 200_000)],
]


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[
            hashlib.sha256(
                re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()
            ).hexdigest()
        ].append(doc_id)
    for digest, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        yield from (
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize("counters", [1, 3, 1000])
def test_groups_are_independent_of_heavy_hitter_threshold(spark, counters):
    groups_df = find_exact_duplicates(
        make_documents_df(spark, ROWS), counters
    ).withColumn("digest", lower(F.hex("digest")))
    assert_rows_equal(groups_df, brute_force_dedup(ROWS))


def test_keeps_one_row_per_text_and_preserves_schema(spark):
    docs_df = make_documents_df(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df, counters=3)
    assert deduped_df.schema == docs_df.schema
    assert_rows_equal(
        deduped_df.select("doc_id"),
        [row[:1] for row in brute_force_dedup(ROWS) if row[3]],
    )


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_rows_with_same_id_are_distinguished_by_text(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_keys)
    expected = [(1, "a"), (2, "b"), (3, "c"), (3, "d"), (None, "e")]
    duplicates = [(2, "a"), (2, "b"), (4, "a"), (4, "b"), (None, "a"), (None, "e")]
    assert_rows_equal(
        drop_exact_duplicates(make_documents_df(spark, expected + duplicates)).select(
            "doc_id", "text"
        ),
        expected,
    )


def test_avoids_shuffling_and_rehashing_text_when_duplicates_are_few(spark, folder):
    make_documents_df(spark, [(i, f"text {i % 5}") for i in range(20)]).write.parquet(
        folder("docs")
    )
    deduped_df = drop_exact_duplicates(spark.read.parquet(folder("docs")))
    assert "Exchange hashpartitioning" not in get_physical_plan(
        deduped_df
    ) and "sha2" not in get_physical_plan(deduped_df)
    assert_rows_equal(deduped_df.select("doc_id"), [(i,) for i in range(5)])


def test_frequent_digests_are_exactly_the_heavy_hitters(spark):
    values = (
        ["heavy"] * 900
        + ["middling"] * 400
        + ["light"] * 100
        + [f"rare {i}" for i in range(1600)]
    )
    random.Random(0).shuffle(values)
    digests_df = make_documents_df(spark, enumerate(values), 5).select(
        "doc_id", col("text").cast("binary").alias("digest")
    )
    frequent_df = find_frequent_digests(digests_df, counters=9).select(
        col("digest").cast("string"), "winner", "group_size"
    )
    assert_rows_equal(
        frequent_df,
        [
            ("heavy", values.index("heavy"), 900),
            ("middling", values.index("middling"), 400),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, tables):
    tables.add_view("documents")
    tables.assert_matches(
        exact_duplicate_groups(spark, tables.path), EXACT_DUPLICATE_GROUPS_SQL
    )
