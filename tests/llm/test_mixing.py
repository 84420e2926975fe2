import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array, length, lit, xxhash64

from clerkwork.llm.mixing import LEVELS, Mixture, compute_leaf_budgets, sample_mixture
from clerkwork.llm.queries import TARGET_MIXTURE, source_mix
from clerkwork.schemas import BIGINT, TEXT, build_schema
from tests.llm.corpora import make_documents_df, tokenize
from tests.support import assert_rows_equal, make_df

SIZES = build_schema(domain=TEXT, lang=TEXT, source=TEXT, tokens=BIGINT)
LEAVES = [
    ("web", "en", "big", 10_000),
    ("web", "en", "tiny", 50),
    ("web", "de", "mid", 5_000),
    ("books", "en", "few", 700),
]


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        # The budget that 'tiny' cannot fill is redistributed only to its sibling.
        ({"tokens": 1000}, {"big": 200, "tiny": 50, "mid": 250, "few": 500}),
        # The root reallocates budget to 'web' only after 'books' reaches its capacity.
        ({"tokens": 4000}, {"big": 1600, "tiny": 50, "mid": 1650, "few": 700}),
        (
            {"tokens": 10**6, "max_epochs": 2},
            {"big": 20_000, "tiny": 100, "mid": 10_000, "few": 1400},
        ),
        (
            {"tokens": 1001, "weights": {"domain": {"books": 0}, "lang": {"en": 3}}},
            {"big": 700, "tiny": 50, "mid": 251, "few": 0},
        ),
    ],
)
def test_redistributes_unused_budget_to_siblings_before_ancestors(
    spark, settings, expected
):
    budgets = compute_leaf_budgets(
        make_df(spark, LEAVES, SIZES), Mixture(**{"max_epochs": 1, **settings})
    )
    assert_rows_equal(budgets.select("source", "budget"), expected.items())


def expected_budgets(capacities, budget, weights, depth=0):
    """Return unrounded leaf budgets: allocate by weight, cap at capacity and redistribute the remainder."""
    if depth == len(LEVELS):
        return dict.fromkeys(capacities, budget)
    subtrees = defaultdict(dict)
    for leaf, capacity in capacities.items():
        subtrees[leaf[depth]][leaf] = capacity
    pending_weights = {
        child: weights.get(LEVELS[depth], {}).get(child, 1) for child in subtrees
    }
    allocations = {}
    while pending_weights:
        budget_per_weight = (budget - sum(allocations.values())) / sum(
            pending_weights.values()
        )
        capped = [
            child
            for child in pending_weights
            if sum(subtrees[child].values())
            < budget_per_weight * pending_weights[child]
        ]
        for child in capped or list(pending_weights):
            allocations[child] = min(
                sum(subtrees[child].values()),
                budget_per_weight * pending_weights.pop(child),
            )
    subtree_budgets = (
        expected_budgets(subtrees[child], allocation, weights, depth + 1)
        for child, allocation in allocations.items()
    )
    return {
        leaf: allocation
        for leaf_budgets in subtree_budgets
        for leaf, allocation in leaf_budgets.items()
    }


def test_random_tree_budgets_match_iterative_redistribution(spark):
    rng = random.Random(9)
    sizes = {
        (rng.choice("abcd"), rng.choice("wxyz"), f"s{n}"): int(10 ** rng.uniform(1, 6))
        for n in range(80)
    }
    weights = {
        level: {leaf[depth]: rng.randint(1, 9) for leaf in sizes}
        for depth, level in enumerate(LEVELS)
    }
    mixture = Mixture(
        weights=weights, tokens=sum(sizes.values()) * 2 // 3, max_epochs=1
    )
    budgets = compute_leaf_budgets(
        make_df(spark, [(*leaf, size) for leaf, size in sizes.items()], SIZES), mixture
    )
    actual = {
        tuple(row[level] for level in LEVELS): row.budget for row in budgets.collect()
    }
    assert actual == pytest.approx(
        expected_budgets(sizes, mixture.tokens, weights), abs=len(LEVELS)
    )
    assert sum(actual.values()) == mixture.tokens


def test_query_meets_each_leaf_budget_within_one_document(spark, tables):
    tables.add_view("documents")
    sizes = defaultdict(list)
    sampled_tokens = Counter()
    for text, lang, source in tables.rows("SELECT text, lang, source FROM documents"):
        sizes[TARGET_MIXTURE.domains.get(source, "other"), lang, source].append(
            len(tokenize(text))
        )
    for row in source_mix(spark, tables.path).collect():
        sampled_tokens[row.domain, row.lang, row.source] += row.n_tokens
    capacities = {
        leaf: sum(doc_sizes) * TARGET_MIXTURE.max_epochs
        for leaf, doc_sizes in sizes.items()
    }
    for leaf, budget in expected_budgets(
        capacities, sum(map(sum, sizes.values())), TARGET_MIXTURE.weights
    ).items():
        assert (
            -len(LEVELS)
            <= sampled_tokens[leaf] - budget
            <= max(sizes[leaf]) + len(LEVELS)
        )


def test_document_exceeding_budget_is_not_truncated(spark):
    sampled_df = sample_mixture(
        make_documents_df(spark, [(1, "w " * 500_000, "en", "s")]), Mixture(tokens=10)
    )
    assert_rows_equal(sampled_df.select(length("row.text"), "epoch"), [(1_000_000, 0)])


def test_each_leaf_samples_full_epochs_then_prefix_of_seeded_order(spark):
    rng = random.Random(8)
    sources = ["hot"] * 3000 + ["small"] * 200 + [None] * 30
    rows = [
        (doc_id, "w " * rng.randint(1, 30), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    docs = make_documents_df(
        spark, [*rows, (-1, None, "en", "hot"), (-2, " ", None, "void")]
    )
    sampled_df = sample_mixture(docs, Mixture(tokens=24_000, max_epochs=4, seed=5))
    assert sampled_df.select("row.*").schema == docs.schema

    sort_key_cols = [
        xxhash64(lit(5), lit(epoch).cast("long"), xxhash64("doc_id", "text"))
        for epoch in range(4)
    ]
    docs_by_source = defaultdict(list)
    keyed_df = docs.where("doc_id >= 0").select(
        "doc_id", "text", "source", array(sort_key_cols)
    )
    for doc_id, text, source, sort_keys in keyed_df.collect():
        docs_by_source[source].append((doc_id, len(text) // 2, sort_keys))
    null_source_capacity = 4 * sum(size for _, size, _ in docs_by_source[None])
    expected = []
    for source, source_docs in docs_by_source.items():
        remaining_budget = (
            null_source_capacity
            if source is None
            else (24_000 - null_source_capacity) // 2
        )
        for epoch in range(4):
            for doc_id, size, _ in sorted(source_docs, key=lambda doc: doc[2][epoch]):
                if remaining_budget > 0:
                    expected.append((doc_id, epoch))
                remaining_budget -= size
    assert_rows_equal(sampled_df.select("row.doc_id", "epoch"), expected)


def test_duplicate_rows_are_sampled_together_regardless_of_partitioning(spark):
    rows = [
        (doc_id // 2 if doc_id % 10 else None, f"text {doc_id // 2}", None, "s")
        for doc_id in range(200)
    ]
    mixture = Mixture(corpus_share=0.5, max_epochs=1)
    sampled_dfs = (
        sample_mixture(make_documents_df(spark, rows, partitions), mixture)
        for partitions in (1, 7)
    )
    single_partition_rows, multi_partition_rows = (
        df.select("row.doc_id", "row.text").collect() for df in sampled_dfs
    )
    assert Counter(single_partition_rows) == Counter(multi_partition_rows) and len(
        single_partition_rows
    ) in (100, 101)
    assert all(
        count == Counter(row[:2] for row in rows)[tuple(row)]
        for row, count in Counter(single_partition_rows).items()
    )


def test_physical_plan_has_no_python_udfs(spark):
    plan = (
        sample_mixture(make_documents_df(spark, []), Mixture())
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert sample_mixture(make_documents_df(spark, []), Mixture()).collect() == []
    with pytest.raises(ValueError, match="negative"):
        Mixture(weights={"lang": {"en": -1}})
