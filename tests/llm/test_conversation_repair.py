"""Tests for conversation repair. All conversation turns and their corruptions are synthetic."""

import random
import re
from itertools import product

import pytest

from clerkwork.llm.conversation_repair import repair_conversations, summarize_repairs
from clerkwork.llm.edit_search import NOTHING, EditCosts, EditSearch
from tests.llm.corpora import make_conversations_df
from tests.llm.plain_versions import (
    find_optimal_repair,
    group_by_conversation,
    expected_repair_report,
    sha256,
)
from tests.support import assert_rows_equal


def enumerate_repairs(initials: str, faults: str, costs: EditCosts):
    """Yield the cost and edit script of every valid repair with at most one insertion per gap."""
    gap_options = [(0, "", ""), (costs.insert, "I", "u"), (costs.insert, "I", "a")]
    choices = [gap_options]
    for initial, fault in zip(initials, faults, strict=True):
        penalty = costs.truncated if fault == "t" else 0
        keep_options = [
            (penalty, "K", initial),
            (penalty + costs.rerole, "R", "u"),
            (penalty + costs.rerole, "R", "a"),
        ]
        choices += [
            [(costs.delete, "D", ""), *(keep_options if fault in ".t" else [])],
            gap_options,
        ]
    for script in product(*choices, gap_options):
        step_costs, edits, roles = zip(*script, strict=True)
        if re.fullmatch("(s?(ua)+)?", "".join(roles)):
            yield sum(step_costs), "".join(edits)


def make_corrupted_turns(count: int, conv_ids: list) -> list[tuple]:
    rng = random.Random(count)
    roles = ["user", "assistant"] * 5 + [
        "system",
        "system",
        "tool",
        "agent",
        "User",
        "",
        None,
    ]
    texts = [
        None,
        "",
        " \t\v\n",
        "Same.",
        "cut off",
        " ",
        "Really?\r\n",
        "a:b.",
        "Why?\u0085",
    ]
    turn_numbers = [None, *range(-2, 25)]
    return [
        tuple(
            map(rng.choice, (conv_ids, turn_numbers, roles, [*texts, *[f"{n}!"] * 25]))
        )
        for n in range(count)
    ]


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=4, delete=3, insert=2, truncated=1)]
)
def test_search_matches_brute_force(costs):
    rng = random.Random(1)
    for size in [0, *[1, 2] * 20, *[3] * 25]:
        initials = "".join(rng.choices("suuaa?", k=size))
        faults = "".join(rng.choices("....tbd", k=size))
        search = EditSearch(initials, faults, costs)
        expected = min(enumerate_repairs(initials, faults, costs))
        assert search.cheapest() == expected
        assert search.lower_bound(0, NOTHING) <= expected[0]


def test_search_matches_dynamic_programming_on_longer_conversations():
    rng = random.Random(2)
    for _ in range(1500):
        size = rng.randrange(30)
        initials = "".join(rng.choices(rng.choice(["ua", "sua?", "uuua", "s"]), k=size))
        faults = "".join(rng.choices(rng.choice([".", ".....tb"]), k=size))
        turns = [
            (n, initials[n], {".": f"{n}.", "t": f"{n}", "b": ""}[faults[n]])
            for n in range(size)
        ]
        assert (
            EditSearch(initials, faults, EditCosts()).cheapest()
            == find_optimal_repair(turns)[:2]
        )


@pytest.mark.parametrize("letters", ["u", "a", "s", "ua", "uuasa?"])
def test_expanded_node_count_is_linear_in_turn_count(letters):
    rng, size = random.Random(3), 20_001
    search = EditSearch(
        "".join(rng.choices(letters, k=size)),
        "".join(rng.choices("......td", k=size)),
        EditCosts(),
    )
    search.cheapest()
    assert size <= search.expanded < 12 * size


def test_repair_matches_hand_computed_example(spark):
    rows = [
        ("system", "Be brief."),
        ("user", "Hi."),
        ("user", "Hi."),
        ("user", "Hello!"),
    ]
    rows += [("user", " "), ("user", "And")]
    turns_df = make_conversations_df(
        spark, [(1, 2 * i, *row) for i, row in enumerate(rows)]
    )
    summary_df = summarize_repairs(
        repair_conversations(turns_df), spark.range(1, 3).toDF("conv_id")
    )
    expected_digest = sha256("system:Be brief.\nuser:Hi.\nassistant:Hello!")
    assert_rows_equal(
        summary_df,
        [
            (1, 5, 1, 1, 1, 4, 7, "KKDRDD", expected_digest),
            (2, 0, 0, 0, 0, 0, 0, "", sha256("")),
        ],
    )


def test_low_insert_cost_adds_leading_and_trailing_empty_turns(spark):
    turns_df = make_conversations_df(
        spark, [(1, 5, "assistant", "Yes."), (1, 6, "user", "Why?")]
    )
    repair = repair_conversations(
        turns_df, EditCosts(rerole=9, delete=9, insert=1), block_turns=1
    )
    actual = (
        repair.turns.orderBy("block", "place")
        .select("role", "text", "edit", "turn")
        .collect()
    )
    expected = [
        ("user", "", "I", None),
        ("assistant", "Yes.", "K", 5),
        ("user", "Why?", "K", 6),
    ]
    assert actual == [*expected, ("assistant", "", "I", None)]
    digest = sha256("user:\nassistant:Yes.\nuser:Why?\nassistant:")
    assert summarize_repairs(repair, turns_df).first()[-3:] == (2, "IKKI", digest)


@pytest.mark.parametrize("block_turns", [4096, 5])
def test_repair_of_corrupted_turns_matches_reference_for_any_block_size(
    spark, block_turns
):
    rows = make_corrupted_turns(1500, [None, *[1] * 60, *range(120)])
    rows += [
        (500, 0, "user", "long " * 400_000 + "."),
        (500, 1, "assistant", "Yes." + " " * 500_000),
    ]
    rows += [(501, None, "u", ".")]
    turns_df = make_conversations_df(spark, rows)
    conversations = group_by_conversation(rows)
    repair = repair_conversations(turns_df, block_turns=block_turns)
    assert_rows_equal(
        summarize_repairs(repair, turns_df),
        [
            (conv_id, *expected_repair_report(turns))
            for conv_id, turns in conversations.items()
        ],
    )
    hot_key_df = (
        repair.turns.where("conv_id = 1")
        .orderBy("block", "place")
        .select("role", "text")
    )
    assert hot_key_df.collect() == find_optimal_repair(conversations[1])[2]
    chunk_sizes_df = (
        repair.turns.where("edit != 'I'").groupBy("conv_id", "block", "piece").count()
    )
    assert max(row["count"] for row in chunk_sizes_df.collect()) <= block_turns


def test_empty_input_returns_no_rows(spark):
    turns_df = make_conversations_df(spark, [])
    assert summarize_repairs(repair_conversations(turns_df), turns_df).collect() == []
