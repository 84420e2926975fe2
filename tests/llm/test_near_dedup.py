import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from clerkwork.llm.near_dedup import (
    distribute_probes,
    drop_near_duplicates,
    find_near_duplicates,
)
from clerkwork.llm.queries import near_duplicate_groups
from clerkwork.llm.shingles import JaccardVerifier, build_shingle_sets
from tests.llm.corpora import (
    make_documents_df,
    random_text,
    label_connected_components,
    tokenize,
    random_words,
)
from tests.support import assert_rows_equal


def apply_random_edits(rng, words, n_edits):
    edited = list(words)
    for index in rng.sample(range(len(edited)), n_edits):
        edited[index] = f"new{rng.randrange(10**6)}"
    return edited


def make_corpus():
    rng = random.Random(3)
    base_words = random_words(rng, 200)
    chain_words = random_words(rng, 150)
    boilerplate = random_text(rng, 70)
    long_words = random_words(rng, 30_000)
    texts = [
        " ".join(apply_random_edits(rng, base_words, rng.randrange(7)))
        for _ in range(70)
    ]
    for _ in range(25):
        chain_words = apply_random_edits(rng, chain_words, rng.choice([1, 2, 2, 4]))
        texts.append(" ".join(chain_words))
    texts += [
        f"{boilerplate} {random_text(rng, rng.randrange(3, 40))}" for _ in range(50)
    ]
    texts += [random_text(rng, rng.randrange(1, 60)) for _ in range(30)]
    texts += [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO",
        "one two three",
        "É",
        "é",
        "a a a a a a",
        "a a a a a",
    ]
    texts += [
        " ".join(long_words),
        " ".join(apply_random_edits(rng, long_words, 100)),
        texts[0].upper(),
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, start=-5))


def get_shingles(text):
    tokens = tokenize(text)
    return {
        " ".join(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, min(len(tokens), 1)))
    }


def meets_jaccard_threshold(left, right, percent):
    return not left.isdisjoint(right) and 100 * len(left & right) >= percent * len(
        left | right
    )


def brute_force_dedup(rows, percent):
    shingle_sets = [get_shingles(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], percent)
    ]
    labels = label_connected_components(len(rows), edges)
    return [
        (rows[index][0], len(shingle_sets[index]), rows[label][0], index == label)
        for index, label in enumerate(labels)
    ]


@pytest.mark.parametrize(("percent", "block_size"), [(85, 768), (85, 6), (80, 1)])
def test_groups_match_brute_force_for_any_block_size(spark, percent, block_size):
    rows = make_corpus()
    assert_rows_equal(
        find_near_duplicates(
            make_documents_df(spark, rows), percent, block_size=block_size
        ),
        brute_force_dedup(rows, percent),
    )


def test_query_matches_brute_force_on_sample_corpus(spark, sample):
    sample.add_view("documents")
    rows = sample.rows("SELECT doc_id, text FROM documents ORDER BY doc_id")
    assert_rows_equal(
        near_duplicate_groups(spark, sample.path), brute_force_dedup(rows, 85)
    )


def test_jaccard_verifier_returns_exactly_the_similar_pairs():
    texts = [text for _, text in make_corpus() if tokenize(text)]
    shingle_sets = build_shingle_sets(pa.array(texts), 5)
    reference_sets = [get_shingles(text) for text in texts]
    left, right = JaccardVerifier(85, 64).links(
        shingle_sets, shingle_sets, np.triu(np.ones((len(texts), len(texts)), bool), 1)
    )
    expected = {
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if meets_jaccard_threshold(reference_sets[a], reference_sets[b], 85)
    }
    assert set(zip(left.tolist(), right.tolist(), strict=True)) == expected


def test_hot_block_splits_probe_rows_and_replicates_build_rows(spark):
    build_df = spark.range(20).selectExpr(
        "id % 2 AS block", "id AS name", "array(id) AS shingles"
    )
    probe_df = spark.range(100, 5100).selectExpr(
        "0L AS block", "id AS name", "id AS node"
    )
    result_pdf = distribute_probes(
        build_df, probe_df, probe_df.selectExpr("node", "array(node) AS shingles"), 100
    ).toPandas()
    build_counts, probe_counts = (
        result_pdf[result_pdf.visitor == is_probe].block.value_counts()
        for is_probe in (False, True)
    )
    assert build_counts.tolist() == [10] * 51 and set(probe_counts.index) < set(
        build_counts.index
    )
    assert probe_counts.sum() == 5000 and probe_counts.max() < 150


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rng = random.Random(4)
    text_a = random_text(rng, 80)
    text_b = random_text(rng, 80)
    rows = [
        (None, text_a),
        (5, f"{text_a} end"),
        (5, f"{text_a} end"),
        (6, text_a),
        (5, text_b),
        (None, "alone"),
    ]
    docs = make_documents_df(spark, [*rows, (8, None)])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.schema == docs.schema
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(5, f"{text_a} end"), (5, text_b), (None, "alone"), (8, None)],
    )


def test_rejects_threshold_too_low_for_sketch(spark):
    with pytest.raises(ValueError, match="cannot find pairs"):
        find_near_duplicates(make_documents_df(spark, []), percent=5)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []
