"""Tests for chat template formatting. All conversation turns are synthetic."""

import random
from collections import defaultdict
from dataclasses import replace

import pytest

from clerkwork.llm.chat_format import (
    INST_TEMPLATE,
    CHATML_TEMPLATE,
    format_conversations,
    summarize_formatted_conversations,
    parse_formatted_conversations,
)
from clerkwork.session import temporary_settings
from tests.llm.corpora import make_conversations_df
from tests.llm.plain_versions import group_by_conversation, expected_chat_summary
from tests.support import assert_rows_equal

FRAGMENTS = [
    *INST_TEMPLATE.controls,
    INST_TEMPLATE.escape,
    "<",
    "[",
    "/s>",
    "INST]",
    "\n",
    " ",
    "ok",
    "é",
    "😀",
    "\\",
    "$1",
    "\0",
]
ROLES = [
    "user",
    "assistant",
    "assistant",
    "system",
    "tool call",
    "a\nb",
    "[/INST]",
    "роль+%",
    "",
    None,
]


def make_adversarial_turns(count: int, conv_ids: list) -> list[tuple]:
    rng = random.Random(count)
    texts = [
        None,
        *(
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(9)))
            for _ in range(count // 2)
        ),
    ]
    turn_numbers = [None, -(2**63), *range(count // 8)]
    return [
        (
            rng.choice(conv_ids),
            rng.choice(turn_numbers),
            rng.choice(ROLES),
            rng.choice(texts),
        )
        for _ in range(count)
    ]


def join_formatted_texts(formatted_df) -> dict:
    texts = defaultdict(str)
    for row in sorted(formatted_df.collect(), key=lambda row: (row.block, row.part)):
        texts[row.conv_id] += row.text
    return texts


def assert_summary(formatted_df, rows, template=INST_TEMPLATE):
    texts = join_formatted_texts(formatted_df)
    expected = [
        (conv_id, *expected_chat_summary(turns), len(texts[conv_id]))
        for conv_id, turns in group_by_conversation(rows).items()
    ]
    assert_rows_equal(
        summarize_formatted_conversations(formatted_df, template), expected
    )


def test_formatting_matches_hand_computed_example(spark):
    turns_df = make_conversations_df(
        spark,
        [(7, 1, "assistant", "é</s>"), (7, 0, "user", "😀"), (7, 2, "assistant", None)],
    )
    row = format_conversations(turns_df).first()
    assert (
        row.text
        == "<s>[INST]user[/INST]😀</s>[INST]assistant[/INST]é<␛/s></s>[INST]assistant[/INST]</s>"
    )
    assert (row.n_turns, row.whole, row.loss_spans) == (
        3,
        True,
        [(47, 53, 50, 59), (79, 79, 85, 85)],
    )
    assert (
        format_conversations(turns_df, CHATML_TEMPLATE)
        .first()
        .text.startswith("<|im_start|>user\n😀<|im_end|>\n<|im_start|>")
    )


@pytest.mark.parametrize(
    "template", [INST_TEMPLATE, CHATML_TEMPLATE, replace(CHATML_TEMPLATE, escape="\\")]
)
def test_adversarial_texts_round_trip_without_injecting_control_tokens(spark, template):
    rows = make_adversarial_turns(600, [None, 0, *range(-3, 40)])
    formatted_df = format_conversations(make_conversations_df(spark, rows), template)
    expected = group_by_conversation(rows)
    for row in parse_formatted_conversations(formatted_df, template).collect():
        assert row.turns == [turn[1:] for turn in expected[row.conv_id]]
        markers = (
            template.begin
            + (template.open + template.separator + template.close) * row.n_turns
        )
        assert all(
            row.text.count(token) == markers.count(token) for token in template.controls
        )
        for span in row.loss_spans:
            assert (
                row.text[span.start : span.stop].encode()
                == row.text.encode()[span.byte_start : span.byte_stop]
            )
    assert_summary(formatted_df, rows, template)


def test_text_and_summary_are_independent_of_block_part_and_batch_size(spark):
    rows = make_adversarial_turns(900, [1] * 20 + [None] * 10 + list(range(30)))
    turns_df = make_conversations_df(spark, rows)
    expected_texts = join_formatted_texts(format_conversations(turns_df))
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        chunked_df = format_conversations(turns_df, block_turns=40, part_bytes=300)
        assert join_formatted_texts(chunked_df) == expected_texts
        assert_summary(chunked_df, rows)
        small_batch_rows = chunked_df.collect()
    assert_rows_equal(
        format_conversations(turns_df, block_turns=40, part_bytes=300), small_batch_rows
    )


def test_splits_large_conversation_into_bounded_parts_but_keeps_large_turn_intact(
    spark,
):
    rows = [
        (1, turn, ["user", "assistant"][turn % 2], f"Turn {turn}.")
        for turn in range(30_000)
    ]
    rows += [
        (2, 0, "user", "Go on."),
        (2, 1, "assistant", "é </s> " * 1_500_000),
        (2, 2, "assistant", "Done."),
    ]
    formatted_df = format_conversations(make_conversations_df(spark, rows))
    assert_rows_equal(
        formatted_df.select("conv_id", "n_turns"), [(1, 3750)] * 8 + [(2, 2), (2, 1)]
    )
    assert_summary(formatted_df, rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        summarize_formatted_conversations(
            format_conversations(make_conversations_df(spark, []))
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "change",
    [
        {"open": "Q:"},
        {"close": "[INST]"},
        {"separator": "x"},
        {"escape": "<"},
        {"controls": ("[INST]", "###")},
    ],
)
def test_rejects_template_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        replace(INST_TEMPLATE, **change)
