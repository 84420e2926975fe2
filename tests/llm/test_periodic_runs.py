import random
import re

import numpy as np
import pytest

from clerkwork.llm.batches import splitmix64
from clerkwork.llm.periodic_runs import find_periodic_runs, summarize_runs
from clerkwork.llm.synchronising_sets import find_runs, find_synchronising_positions
from tests.llm.corpora import make_documents_df, random_text
from tests.llm.plain_versions import WORD_PATTERN, expected_run_report, runs_of
from tests.support import assert_rows_equal, get_physical_plan


def make_nested_repeats(rng: random.Random, depth: int) -> list[int]:
    """Generate nested repeats over a small alphabet, randomly truncated and sometimes with one symbol substituted."""
    if not depth:
        return rng.choices(range(3), k=rng.randint(1, 5))
    unit = [
        symbol
        for _ in range(rng.randint(1, 2))
        for symbol in make_nested_repeats(rng, rng.randrange(depth))
    ]
    symbols = (unit * 40)[: int(len(unit) * rng.choice([1, 2.9, 3, 3, 3.4, 4, 7, 30]))][
        :600
    ]
    if rng.random() < 0.3:
        symbols[rng.randrange(len(symbols))] = 3
    return (
        rng.choices(range(4), k=rng.randrange(3))
        + symbols
        + rng.choices(range(4), k=rng.randrange(3))
    )


def assert_equals_brute_force(sequences: list[list[int]], min_length: int):
    symbols = np.array(
        [symbol for sequence in sequences for symbol in sequence], np.int32
    )
    actual = find_runs(
        symbols, np.array([len(sequence) for sequence in sequences]), min_length
    )
    expected = [
        [index, *run]
        for index, sequence in enumerate(sequences)
        for run in runs_of(sequence, min_length)
    ]
    assert actual.T.tolist() == expected


@pytest.mark.parametrize("min_length", [1, 7, 24, 50])
def test_nested_and_overlapping_runs_match_brute_force(min_length):
    rng = random.Random(min_length)
    for n_sequences in [1] * 60 + [40] * 8:
        assert_equals_brute_force(
            [make_nested_repeats(rng, rng.randint(0, 4)) for _ in range(n_sequences)],
            min_length,
        )


def test_detects_every_period_at_three_repetitions_but_not_fewer():
    rng = random.Random(1)
    for period in [*range(1, 100), 191, 192, 193, 385]:
        for unit in (
            rng.choices(range(50), k=period),
            [0] * (period - 1) + [1],
            [1] + [0] * (period - 1),
        ):
            assert_equals_brute_force(
                [unit * 3, (unit * 3)[:-1], [], [99, *unit * 3, 98]], 24
            )


def test_finds_runs_at_every_scale_in_fibonacci_word():
    prev_word, word = [0], [0, 1]
    while len(word) < 2500:
        prev_word, word = word, word + prev_word
    assert_equals_brute_force([word, word[5:900]], 24)


def test_synchronising_positions_satisfy_consistency_density_and_sparsity():
    scale, size = 32, 5000
    window_hashes = np.tile(splitmix64(np.arange(1, size + 1, dtype=np.uint64)), 2)
    positions = find_synchronising_positions(
        window_hashes, scale, np.empty((3, 0), np.int64)
    )
    assert (
        positions[positions < size - scale].tolist()
        == (positions[positions >= size] - size).tolist()
    )
    assert np.diff(positions).max() <= scale
    assert len(positions) < 3 * len(window_hashes) / scale
    positions_with_periodic_region = find_synchronising_positions(
        window_hashes, scale, np.array([[1000], [2000], [5]])
    )
    assert not (
        (positions_with_periodic_region >= 1000)
        & (positions_with_periodic_region <= 2000 - 2 * scale)
    ).any()


def test_edge_case_documents_match_brute_force(spark):
    rng = random.Random(2)
    texts = [
        None,
        "",
        " \n",
        "a " * 23,
        "a\t" * 24,
        "a A " * 12,
        "é é " * 30,
        "x " * 24 + "y " * 24,
    ]
    texts += [
        f"{random_text(rng, 9)}\n"
        + f"{random_text(rng, size)}\r\n" * 4
        + random_text(rng, 5)
        for size in (1, 6, 13, 70)
    ]
    texts += ["\v".join(map(str, make_nested_repeats(rng, 3))) for _ in range(40)]
    rows = [*enumerate(texts), (None, "b " * 40), (4, texts[4])]
    expected = [
        (doc_id, *expected_run_report(re.findall(WORD_PATTERN, text or "")))
        for doc_id, text in rows
    ]
    assert_rows_equal(
        summarize_runs(find_periodic_runs(make_documents_df(spark, rows))), expected
    )


def test_very_long_texts_are_searched_without_truncation(spark):
    unit = " ".join(map(str, range(100_000)))
    rows = [(1, f"start {unit} {unit} {unit} 0 1 end"), (2, "la " * 1_000_000)]
    assert_rows_equal(
        find_periodic_runs(make_documents_df(spark, rows)),
        [
            (1, 300_004, [(1, 300_002, 100_000)], f"start {unit} end"),
            (2, 1_000_000, [(0, 1_000_000, 1)], "la"),
        ],
    )


def test_handles_empty_input_and_plan_has_no_shuffle(spark, sample):
    assert (
        summarize_runs(find_periodic_runs(make_documents_df(spark, []))).collect() == []
    )
    assert_rows_equal(
        find_periodic_runs(make_documents_df(spark, [(1, None)])), [(1, 0, [], "")]
    )
    assert "Exchange" not in get_physical_plan(
        summarize_runs(
            find_periodic_runs(spark.read.parquet(f"{sample.path}/documents.parquet"))
        )
    )
