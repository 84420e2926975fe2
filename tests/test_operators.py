import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import permutations

import pytest
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    lit,
    sort_array,
    spark_partition_id,
)

from clerkwork.operators.columns import conform_to_schema
from clerkwork.operators.graph import connected_components
from clerkwork.operators.intervals import flag_overlaps
from clerkwork.operators.joins import join_summary
from clerkwork.operators.partners import _pairs_beyond_signatures, find_top_partners
from clerkwork.operators.ranges import explode_range
from clerkwork.operators.ranking import deduplicate_by_max, row_number_per_group, top_k
from clerkwork.operators.rules import filter_invalid_rows, filter_valid_rows
from clerkwork.schemas import BIGINT, INT, TEXT, TIMESTAMP_NTZ, build_schema
from clerkwork.session import temporary_settings
from tests.builders import MONDAY
from tests.support import assert_rows_equal, make_df

PAIRS = build_schema(a=BIGINT, b=BIGINT)
MEMBERSHIPS = build_schema(group=TEXT, member=BIGINT)


def test_conform_to_schema_reorders_casts_and_rejects_missing_columns(spark):
    df = make_df(spark, [("x", 1, 2)], build_schema(extra=TEXT, b=INT, a=BIGINT))
    assert conform_to_schema(df, PAIRS).dtypes == [("a", "bigint"), ("b", "bigint")]
    with pytest.raises(ValueError, match="missing columns: b"):
        conform_to_schema(df.drop("b"), PAIRS)


def test_validation_splits_rows_and_reports_first_failed_rule(spark):
    df = make_df(spark, [(1, 1), (None, 0), (1, None), (0, 1)], PAIRS)
    rules = {"bad_a": col("a") > 0, "bad_b": col("b") > 0}
    assert_rows_equal(filter_valid_rows(df, rules), [(1, 1)])
    assert_rows_equal(
        filter_invalid_rows(df, rules),
        [(None, 0, "bad_a"), (1, None, "bad_b"), (0, 1, "bad_a")],
    )


def test_deduplicate_by_max_ranks_null_lowest(spark):
    df = make_df(spark, [(1, None), (1, -5), (None, 2), (None, 3), (2, None)], PAIRS)
    assert_rows_equal(
        deduplicate_by_max(df, ["a"], ["b"]), [(1, -5), (None, 3), (2, None)]
    )


def test_top_k_adds_row_numbers(spark):
    df = make_df(spark, [(1, 5), (2, 9), (3, 5), (4, 1)], PAIRS)
    assert_rows_equal(top_k(df, [desc("b"), "a"], 3), [(2, 9, 1), (1, 5, 2), (3, 5, 3)])


def test_row_numbers_are_consecutive_across_partitions(spark):
    rows = [
        (key, value)
        for key, size in [(None, 7), (1, 500), (2, 1)]
        for value in range(size)
    ]
    sizes = Counter(key for key, _ in rows)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = row_number_per_group(
            make_df(spark, rows, PAIRS), ["a"], [desc("b")]
        )
    assert_rows_equal(
        ranked_df, [(key, value, sizes[key] - value) for key, value in rows]
    )


def test_join_summary_matches_null_keys(spark):
    df = make_df(spark, [(None, 1), (0, 2), (5, 3)], PAIRS)
    summary_df = make_df(spark, [(None, 10), (0, 20)], PAIRS)
    assert_rows_equal(
        join_summary(df, summary_df.toDF("a", "c"), ["a"], "left"),
        [(None, 1, 10), (0, 2, 20), (5, 3, None)],
    )


@pytest.mark.parametrize("partitions", [None, 3])
def test_explode_range_emits_every_value(spark, partitions):
    ranges = [(1, 1), (5, 4), (None, 3), (-2, 3000)]
    exploded_df = explode_range(
        make_df(spark, ranges, PAIRS), "n", col("a"), col("b"), partitions
    )
    assert_rows_equal(
        exploded_df.select("a", "n"),
        [(1, 1)] + [(-2, number) for number in range(-2, 3001)],
    )


@pytest.mark.parametrize("seed", range(3))
def test_flag_overlaps_matches_pairwise_comparison(spark, seed):
    rng = random.Random(seed)
    starts = [
        (rng.randrange(12), MONDAY + timedelta(hours=3 * rng.randrange(160)))
        for _ in range(300)
    ]
    rows = [
        (key, start, start + timedelta(hours=rng.choice([1, 3, 3, 3, 4, 30, 80])))
        for key, start in starts
    ]
    overlapping = {
        (key, start)
        for (key, start, end), (other_key, other_start, other_end) in permutations(
            rows, 2
        )
        if key == other_key and start < other_end and other_start < end
    }
    flagged_df = flag_overlaps(
        make_df(
            spark,
            rows,
            build_schema(key=BIGINT, start=TIMESTAMP_NTZ, end=TIMESTAMP_NTZ),
        ),
        "key",
        "start",
        "end",
    )
    assert_rows_equal(
        flagged_df,
        [
            (*slot, count, slot in overlapping)
            for slot, count in Counter(starts).items()
        ],
    )


def brute_force_components(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components, unvisited = [], set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
        unvisited -= component
        components.append(sorted(component))
    return components


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = random.Random(1)
    chain = [(node, node + 1) for node in range(600)]
    star = [(-1, 2**40 + leaf) for leaf in range(200)]
    random_edges = [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(220)
    ]
    edges = [*chain, *star, *random_edges, (7, 7), (-9, -9), (1, 0)]
    labels_df = connected_components(make_df(spark, edges, PAIRS))
    components_df = (
        labels_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .drop("component")
    )
    assert_rows_equal(
        components_df, [(nodes,) for nodes in brute_force_components(edges)]
    )


def test_empty_graph_has_no_components(spark):
    assert connected_components(make_df(spark, [], PAIRS)).count() == 0


def brute_force_top_partners(memberships, k):
    groups = defaultdict(list)
    shared_counts = defaultdict(Counter)
    for group, member in memberships:
        groups[group].append(member)
    for members in groups.values():
        for member, partner in permutations(members, 2):
            shared_counts[member][partner] += 1
    return [
        (member, partner, count, position)
        for member, counts in shared_counts.items()
        for position, (partner, count) in enumerate(
            sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:k], 1
        )
    ]


@pytest.mark.parametrize(
    "bounds",
    [
        {},
        {"small_group": 1},
        {"small_group": 4, "signature_length": 2, "tile_size": 3},
        {"small_group": 10, "signature_length": 1},
        {"small_group": 2, "signature_length": 5, "tile_size": 8},
    ],
    ids=str,
)
def test_top_partners_match_brute_force_for_any_bounds(spark, bounds):
    rng = random.Random(len(str(bounds)))
    sizes = [150, 150, 90, 70, 30, 30, 12, 12] + [
        rng.randrange(1, 7) for _ in range(50)
    ]
    memberships = {
        (f"g{group}", member)
        for group, size in enumerate(sizes)
        for member in rng.sample(range(-20, 180), size)
    }
    memberships |= {(f"g{group}", 77) for group in range(len(sizes))} | {
        (None, 500),
        (None, 501),
        ("alone", 502),
    }
    partners_df = find_top_partners(
        make_df(spark, memberships, MEMBERSHIPS), 3, **bounds
    )
    assert_rows_equal(partners_df, brute_force_top_partners(memberships, 3))


def test_top_partners_of_large_overlapping_groups_are_exact_and_balanced_across_tasks(
    spark,
):
    rng = random.Random(3)
    memberships = {
        (f"g{group}", member)
        for group in range(12)
        for member in rng.sample(range(150), 100)
    }
    partners_df = find_top_partners(
        make_df(spark, memberships, MEMBERSHIPS), 3, signature_length=2, tile_size=16
    )
    assert_rows_equal(partners_df, brute_force_top_partners(memberships, 3))

    no_larger_groups = array().cast("array<bigint>").alias("larger")
    single_group_df = (
        spark.range(160)
        .selectExpr("id div 160 AS group", "id AS member")
        .select("*", no_larger_groups)
    )
    partition_counts = (
        _pairs_beyond_signatures(single_group_df, 16)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert sum(count for _, count in partition_counts) == 160 * 159 // 2
    assert (
        len(partition_counts) >= 3
        and max(count for _, count in partition_counts) < 160 * 159 // 4
    )


def test_top_partners_avoid_pairwise_expansion_of_large_group(spark):
    num_members = 200_000
    large_group_df = spark.range(num_members).select(
        lit("all hands").alias("group"), col("id").alias("member")
    )
    partners_df = find_top_partners(
        large_group_df.unionByName(
            make_df(spark, [("pair", 50), ("pair", 60)], MEMBERSHIPS)
        ),
        3,
    )
    assert partners_df.count() == 3 * num_members
    assert_rows_equal(
        partners_df.where(col("member").isin(1, 50)),
        [
            (1, 0, 1, 1),
            (1, 2, 1, 2),
            (1, 3, 1, 3),
            (50, 60, 2, 1),
            (50, 0, 1, 2),
            (50, 1, 1, 3),
        ],
    )
