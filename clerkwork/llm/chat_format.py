"""Render conversations as training texts with a loss mask, and parse them back into turns.

Rendering is vectorized over a batch of turns: each task computes the byte length of every turn's segments,
prefix-sums the lengths into offsets, and scatters markers, roles and texts into one preallocated Arrow buffer.

Null roles and texts are treated as empty strings, and rows with a null ``conv_id`` form one conversation. Turns
are ordered by turn number, nulls first, with ties broken by role and text. Duplicate rows are kept as separate
turns, and texts are never truncated. Empty input produces no rows, and extra columns are ignored regardless of name.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    length,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from clerkwork.llm.batches import (
    MB,
    chunk_ranges_by_weight,
    flat_bytes,
    list_array,
    sizes_to_offsets,
    concat_ranges,
)
from clerkwork.llm.conversations import (
    BLOCK_KEY,
    BLOCK_TURNS,
    TURN_ORDER,
    conversation_digests,
    assign_blocks,
)
from clerkwork.operators.columns import evaluate_once

PART_BYTES = 8 * MB
PART_ORDER = ["block", "part"]

SPAN_FIELDS = ["start", "stop", "byte_start", "byte_stop"]
FORMATTED_SCHEMA = (
    "conv_id long, block long, part long, whole boolean, n_turns long, text string, "
    "loss_spans array<struct<start: long, stop: long, byte_start: long, byte_stop: long>>"
)

# Special tokens of popular open chat models. They must be escaped in turn text to prevent token injection.
CONTROL_STRINGS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
    "<|im_start|>",
    "<|im_end|>",
    "<|endoftext|>",
)


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format: ``begin``, followed by ``open``, role, ``separator``, text and ``close`` for each turn.

    In turn text, ``escape`` is doubled and then inserted after the first character of each of the ``controls``, so
    a tokenizer cannot match them as special tokens. Roles are URL-encoded, which leaves typical role names unchanged.
    """

    begin: str
    open: str
    separator: str
    close: str
    controls: tuple[str, ...] = CONTROL_STRINGS
    escape: str = "\N{SYMBOL FOR ESCAPE}"
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if (
            self.open not in self.controls
            or self.open in self.begin + self.separator + self.close
        ):
            raise ValueError(
                "a turn must open with a control string that no other marker holds"
            )
        if not re.match(r"[^\w.*%+-]", self.separator):
            raise ValueError(
                "the separator must begin with a character that no encoded role has"
            )
        if len(self.escape) != 1 or any(
            len(control) < 2 or self.escape in control for control in self.controls
        ):
            raise ValueError(
                "the escape must be one character, and control strings two or more other ones"
            )
        for first, second in product(self.controls, repeat=2):
            if any(second.startswith(first[start:]) for start in range(1, len(first))):
                raise ValueError(
                    f"{first!r} and {second!r} can overlap, so escaping one could leave the other"
                )

    def escaped(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts, self.escape, self.escape * 2)
        for control in self.controls:
            texts = pc.replace_substring(
                texts, control, control[0] + self.escape + control[1:]
            )
        return texts

    def unescaped(self, text: Column) -> Column:
        unescaped_text = regexp_replace(text, f"(?s){re.escape(self.escape)}(.)", "$1")
        return when(text.contains(self.escape), unescaped_text).otherwise(text)


CHATML_TEMPLATE = ChatTemplate(
    begin="", open="<|im_start|>", separator="\n", close="<|im_end|>\n"
)
INST_TEMPLATE = ChatTemplate(
    begin="<s>", open="[INST]", separator="[/INST]", close="</s>"
)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = INST_TEMPLATE,
    block_turns: int = BLOCK_TURNS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Render each conversation as ``text``, with half-open ``loss_spans`` covering the text of loss-role turns.

    Spans are given in both code points and bytes. A conversation exceeding ``block_turns`` rows or about
    ``part_bytes`` bytes is split at turn boundaries into multiple rows with ``whole`` set to false, which may be
    rendered by different tasks. Concatenate their texts in ``PART_ORDER`` to reconstruct the conversation.
    """
    df = (
        assign_blocks(turns_df, block_turns)
        .repartition(*BLOCK_KEY)
        .sortWithinPartitions(*BLOCK_KEY, *TURN_ORDER)
    )
    is_loss_role = col("role").isin(*template.loss_roles).alias("trained")
    df = df.select(
        *BLOCK_KEY, "whole", is_loss_role, url_encode("role").alias("role"), "text"
    )
    return df.mapInArrow(
        partial(_format_batches, template, part_bytes), FORMATTED_SCHEMA
    )


def parse_formatted_conversations(
    formatted_df: DataFrame, template: ChatTemplate = INST_TEMPLATE
) -> DataFrame:
    """Add ``turns`` and unescaped ``loss_text`` columns, parsed from each row's ``text`` and ``loss_spans``."""

    def parse_turn(raw_turn: Column) -> Column:
        role = substring_index(raw_turn, template.separator, 1)
        header_length = length(role) + len(template.separator)
        text = substring(
            raw_turn,
            header_length + 1,
            length(raw_turn) - header_length - len(template.close),
        )
        return struct(
            url_decode(role).alias("role"), template.unescaped(text).alias("text")
        )

    def extract_span(span: Column) -> Column:
        return substring(
            "utf8", span["byte_start"] + 1, span["byte_stop"] - span["byte_start"]
        ).cast("string")

    raw_turns = F.filter(
        split("text", re.escape(template.open)), lambda _, index: index > 0
    )
    loss_texts = transform(
        transform("loss_spans", extract_span), lambda text: template.unescaped(text)
    )
    return (
        evaluate_once(formatted_df, "utf8", col("text").cast("binary"))
        .withColumns(
            {
                "turns": transform(raw_turns, parse_turn),
                "loss_text": array_join(loss_texts, ""),
            }
        )
        .drop("utf8")
    )


def summarize_formatted_conversations(
    formatted_df: DataFrame, template: ChatTemplate = INST_TEMPLATE
) -> DataFrame:
    """Compute per-conversation sizes and digests of the parsed output, for round-trip validation against the source.

    ``turns_sha256`` is computed over every role and text, each followed by a newline.
    """
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    metrics = {
        "n_turns": size("turns").cast("long"),
        "turns_sha256": array_join(lines, ""),
        "loss_chars": length("loss_text").cast("long"),
        "loss_sha256": col("loss_text"),
        "formatted_chars": length("text").cast("long"),
    }
    parts_df = parse_formatted_conversations(formatted_df, template).withColumns(
        metrics
    )
    digest_cols = ["turns_sha256", "loss_sha256"]
    sum_cols = ["n_turns", "loss_chars", "formatted_chars"]
    return conversation_digests(parts_df, PART_ORDER, digest_cols, sum_cols).select(
        "conv_id", *metrics
    )


def _format_batches(
    template: ChatTemplate, part_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Render the parts in each batch, buffering the last part because it may continue in the next batch."""
    pending, base_offset = [], 0
    for batch in filter(len, batches):
        turns = pa.concat_batches([*pending, batch])
        offsets = _byte_offsets_in_block(turns, base_offset)
        part_starts = np.flatnonzero(
            (offsets == 0) | (np.diff(offsets // part_bytes, prepend=-1) != 0)
        )
        last_part_start = part_starts[-1]
        if last_part_start:
            yield _render_parts(
                template,
                turns[:last_part_start],
                part_starts,
                offsets[part_starts] // part_bytes,
            )
        pending = [turns[last_part_start:]]
        base_offset = offsets[last_part_start]
    for turns in pending:
        yield _render_parts(
            template,
            turns,
            np.array([0, len(turns)]),
            np.array([base_offset // part_bytes, 0]),
        )


def _byte_offsets_in_block(turns: pa.RecordBatch, base_offset: int) -> np.ndarray:
    """Return each turn's input byte offset in its block. Sizes are padded by 1, so only the first turn has offset 0."""
    ids = turns["conv_id"]
    keys = np.stack(
        [
            key.to_numpy(zero_copy_only=False)
            for key in (ids.is_null(), ids.fill_null(0), turns["block"])
        ]
    )
    is_block_start = np.concatenate(
        [[False], (keys[:, 1:] != keys[:, :-1]).any(axis=0)]
    )
    sizes = (
        pc.binary_length(turns["role"]).to_numpy()
        + pc.binary_length(turns["text"]).to_numpy()
        + 1
    )
    offsets = sizes_to_offsets(sizes)[:-1] + base_offset
    return offsets - np.maximum.accumulate(offsets * is_block_start)


def _render_parts(
    template: ChatTemplate,
    turns: pa.RecordBatch,
    part_starts: np.ndarray,
    part_ids: np.ndarray,
) -> pa.RecordBatch:
    """Render one output row per part.

    ``part_starts`` and ``part_ids`` hold each part's first turn index and part number, plus a trailing entry for
    the part that follows.
    """
    first_turns = turns.select([*BLOCK_KEY, "whole"]).take(part_starts[:-1])
    all_turns_mask = np.ones(len(turns), bool)
    begin_mask = np.zeros(len(turns), bool)
    begin_mask[part_starts[:-1]] = (first_turns["block"].to_numpy() == 0) & (
        part_ids[:-1] == 0
    )
    segments = {
        "begin": _marker_segment(template.begin, begin_mask),
        "open": _marker_segment(template.open, all_turns_mask),
        "role": _content_segment(turns["role"]),
        "separator": _marker_segment(template.separator, all_turns_mask),
        "text": _content_segment(template.escaped(turns["text"])),
        "close": _marker_segment(template.close, all_turns_mask),
    }
    sources, byte_sizes, char_sizes = zip(*segments.values(), strict=True)
    byte_offsets, char_offsets = (
        sizes_to_offsets(np.column_stack(sizes).ravel())
        for sizes in (byte_sizes, char_sizes)
    )
    buffer = pa.allocate_buffer(int(byte_offsets[-1]))
    stride = len(segments)
    for i, source in enumerate(sources):
        _scatter_bytes(
            source,
            byte_sizes[i],
            np.frombuffer(buffer, np.uint8),
            byte_offsets[i:-1:stride],
        )
    part_offsets = pa.array(byte_offsets[part_starts * stride], pa.int32())
    texts = pa.Array.from_buffers(
        pa.string(), len(first_turns), [None, part_offsets.buffers()[1], buffer]
    )

    loss_turns = np.flatnonzero(turns["trained"].to_numpy(zero_copy_only=False))
    base_idx = (
        part_starts[np.searchsorted(part_starts, loss_turns, "right") - 1] * stride
    )
    text_idx = loss_turns * stride + list(segments).index("text")
    span_bounds = [
        offsets[text_idx + side] - offsets[base_idx]
        for offsets in (char_offsets, byte_offsets)
        for side in (0, 1)
    ]
    return pa.record_batch(
        {
            "conv_id": first_turns["conv_id"],
            "block": first_turns["block"],
            "part": part_ids[:-1],
            "whole": pc.and_(
                first_turns["whole"], (part_ids[:-1] == 0) & (part_ids[1:] == 0)
            ),
            "n_turns": np.diff(part_starts),
            "text": texts,
            "loss_spans": list_array(
                pa.StructArray.from_arrays(span_bounds, SPAN_FIELDS),
                np.searchsorted(loss_turns, part_starts),
            ),
        }
    )


def _marker_segment(
    marker: str, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``_content_segment``, but for a constant string emitted in the turns selected by ``mask``."""
    data = np.frombuffer(marker.encode(), np.uint8)
    return np.tile(data, np.count_nonzero(mask)), mask * len(data), mask * len(marker)


def _content_segment(values: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a segment's bytes concatenated across all turns, and its per-turn lengths in bytes and code points."""
    data, offsets = flat_bytes(values)
    return data, np.diff(offsets), pc.utf8_length(values).to_numpy()


def _scatter_bytes(
    source: np.ndarray, sizes: np.ndarray, target: np.ndarray, starts: np.ndarray
) -> None:
    """Copy consecutive slices of ``source`` with the given ``sizes`` into ``target`` at ``starts``.

    Index arrays use more memory than the bytes they copy, so they are built in chunks. The last slice of each chunk
    may be very large, so it is copied directly without an index array.
    """
    offsets = sizes_to_offsets(sizes)
    for first, stop in chunk_ranges_by_weight(sizes, MB):
        last = stop - 1
        target[concat_ranges(starts[first:last], sizes[first:last])] = source[
            offsets[first] : offsets[last]
        ]
        target[starts[last] : starts[last] + sizes[last]] = source[
            offsets[last] : offsets[stop]
        ]
