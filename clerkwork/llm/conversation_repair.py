"""Detect faults in conversations and repair their structure with minimum-cost edits.

Each row gets the first fault that applies: *blank* if it contains only ASCII whitespace, *duplicate* if an
earlier row has the same role and text, and *truncated* unless it ends in one of ``.!?``. Blank and duplicate
rows are always deleted. Other rows are kept, deleted or assigned a new role, and empty turns are inserted,
until the conversation is an optional system turn followed by user/assistant pairs, or is empty. Roles are
identified by their first letter.

Spark detects the faults and applies the edits in blocks of turns. The search in ``edit_search`` runs on a whole
conversation but receives only two characters per row, comparable in size to the audit string it returns.

Null roles and texts are treated as empty, and rows with a null ``conv_id`` form one conversation. Rows are
ordered by turn, nulls first, with ties broken by role and text; a repeated row is a duplicate. Among equal-cost
repairs, the lexicographically smallest audit is chosen. Text is never truncated, regardless of length. Empty
input produces empty results, and extra columns are ignored regardless of their names.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    inline,
    lag,
    lead,
    left,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    right,
    row_number,
    rtrim,
    sha2,
    sort_array,
    struct,
    try_subtract,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from clerkwork.functions.numbers import integer_divide
from clerkwork.llm.conversations import (
    BLOCK_KEY,
    BLOCK_TURNS,
    TURN_ORDER,
    conversation_digests,
    assign_blocks,
)
from clerkwork.llm.edit_search import (
    BLANK,
    DUPLICATE,
    INSERT,
    KEEP,
    SOUND,
    TRUNCATED,
    EditCosts,
    EditSearch,
    iter_written_roles,
)
from clerkwork.llm.tables import stored
from clerkwork.operators.joins import join_summary
from clerkwork.schemas import BIGINT, TEXT, build_schema

WHITESPACE = " \t\n\v\f\r"
SENTENCE_TERMINATORS = (".", "!", "?")
VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}

COUNT_COLUMNS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

# An edit script has one entry per row, starting at ``first``: an edit code and role initial for each turn emitted there.
PLAN_SCHEMA = build_schema(
    conv_id=BIGINT,
    **dict.fromkeys(COUNT_COLUMNS, BIGINT),
    audit=TEXT,
    scripts=ArrayType(build_schema(block=BIGINT, first=BIGINT, script=ArrayType(TEXT))),
)

# Short conversations have few distinct role/fault patterns, so each task caches their repairs.
REMEMBERED_ROWS, REMEMBERED_SHAPES = 16, 100_000


@dataclass(frozen=True)
class RepairResult:
    """The fault report and the repaired turns of each conversation.

    ``report`` has one row per conversation: the ``gaps`` in its turn numbers, row counts by fault, the number of
    ``illegal`` role transitions, and the ``cost`` and ``audit`` of its repair. ``turns`` has the repaired
    ``role`` and ``text``, ordered by ``block`` and ``place``, with the ``edit``, the original ``turn``, and an
    ``opens`` flag marking the first turn of a conversation.
    """

    report: DataFrame
    turns: DataFrame


def repair_conversations(
    turns_df: DataFrame, costs: EditCosts = EditCosts(), block_turns: int = BLOCK_TURNS
) -> RepairResult:
    block_window = Window.partitionBy(*BLOCK_KEY).orderBy(*TURN_ORDER)
    position = row_number().over(block_window).cast("long") - 1
    is_new_turn = ~lag("turn").over(block_window).eqNullSafe(col("turn"))
    # Rows with the same turn number share a block, so block size is unbounded. Collect rows per bounded piece instead.
    order_cols = {
        "place": position,
        "piece": integer_divide(position, block_turns),
        "new_number": is_new_turn,
    }
    rows_df = stored(
        assign_blocks(turns_df, block_turns).withColumns(order_cols | _row_features()),
        "turns",
    )
    plans_df = stored(
        _build_outlines(_flag_duplicates(rows_df)).mapInArrow(
            partial(_plan_repairs, costs), PLAN_SCHEMA
        ),
        "repairs",
    )
    return RepairResult(plans_df.drop("scripts"), _apply_edits(rows_df, plans_df))


def summarize_repairs(repair: RepairResult, conversations_df: DataFrame) -> DataFrame:
    """Return the report for every ``conv_id`` in ``conversations_df``, with the SHA-256 of its repaired ``role:text`` lines.

    A conversation with no rows in the repair input gets zero counts, an empty audit and the hash of the empty string.
    """
    line = concat(
        when(col("opens"), "").otherwise("\n"), "role", lit(":"), "text"
    ).alias("line")
    lines = array_join(sort_array(collect_list(struct("place", line)))["line"], "")
    pieces_df = repair.turns.groupBy(*BLOCK_KEY, "piece", "whole").agg(
        lines.alias("repaired_sha256")
    )
    digests_df = conversation_digests(
        pieces_df, ["block", "piece"], ["repaired_sha256"], []
    )
    combined_df = conversations_df.select(col("conv_id").cast("long"))
    for df in (repair.report, digests_df):
        combined_df = combined_df.unionByName(df, allowMissingColumns=True)
    return combined_df.groupBy("conv_id").agg(
        *(zeroifnull(F.max(name)).alias(name) for name in COUNT_COLUMNS),
        coalesce(F.max("audit"), lit("")).alias("audit"),
        coalesce(F.max("repaired_sha256"), sha2(lit(""), 256)).alias("repaired_sha256"),
    )


def _row_features() -> dict[str, Column]:
    """Return the row-level feature columns, so that only the final step needs to read the text again."""
    last_char = right(rtrim("text", lit(WHITESPACE)), lit(1))
    initial = left("role", lit(1))
    return {
        "initial": when(initial.isin(*"sua"), initial).otherwise("?"),
        "fault": when(last_char == "", BLANK)
        .when(last_char.isin(*SENTENCE_TERMINATORS), SOUND)
        .otherwise(TRUNCATED),
        "digest": unhex(sha2(concat_ws(":", length("role"), "role", "text"), 256)),
    }


def _flag_duplicates(rows_df: DataFrame) -> DataFrame:
    position = struct("block", "place")
    dedup_keys = ["conv_id", "digest"]
    non_blank_df = rows_df.where(col("fault") != BLANK)
    occurrences_df = non_blank_df.groupBy(*dedup_keys).agg(
        F.min(position).alias("original"), count("*").alias("n")
    )
    joined_df = join_summary(
        rows_df, occurrences_df.where(col("n") > 1), dedup_keys, "left"
    )
    return joined_df.withColumn(
        "fault", when(position > col("original"), DUPLICATE).otherwise(col("fault"))
    )


def _build_outlines(rows_df: DataFrame) -> DataFrame:
    """Aggregate each conversation into its ``gaps`` and ``pieces``; a piece encodes its rows' role initials and faults."""
    sorted_codes = sort_array(
        collect_list(struct("place", concat("initial", "fault").alias("letters")))
    )
    pieces_df = rows_df.groupBy(*BLOCK_KEY, "piece").agg(
        F.min("place").alias("first"),
        array_join(sorted_codes["letters"], "").alias("letters"),
        F.min("turn").alias("low"),
        F.max("turn").alias("high"),
        count_if("new_number").alias("numbers"),
    )
    return pieces_df.groupBy("conv_id").agg(
        when(F.sum("numbers") == 0, 0)
        .otherwise(try_subtract(F.max("high"), F.min("low")) - (F.sum("numbers") - 1))
        .alias("gaps"),
        sort_array(collect_list(struct("block", "first", "letters"))).alias("pieces"),
    )


def _plan_repairs(
    costs: EditCosts, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def search(initials: str, faults: str) -> tuple[int, str]:
        return EditSearch(initials, faults, costs).cheapest()

    cached_search = lru_cache(REMEMBERED_SHAPES)(search)
    schema = to_arrow_schema(PLAN_SCHEMA)

    def find_repair(initials: str, faults: str) -> tuple[int, str]:
        return (cached_search if len(faults) <= REMEMBERED_ROWS else search)(
            initials, faults
        )

    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [
                _plan_conversation_repair(find_repair, **outline)
                for outline in batch.to_pylist()
            ],
            schema,
        )


def _plan_conversation_repair(
    find_repair: Callable[[str, str], tuple[int, str]],
    conv_id: int,
    gaps: int,
    pieces: list[dict],
) -> dict:
    codes = "".join(piece["letters"] for piece in pieces)
    initials, faults = codes[::2], codes[1::2]
    cost, audit = find_repair(initials, faults)
    entries = [""] * len(faults)
    scripts = []
    start = 0
    for turn_idx, (row, edit, initial) in enumerate(
        iter_written_roles(initials, audit)
    ):
        # An uppercase initial marks the first turn of the conversation.
        entries[min(row, len(faults) - 1)] += edit + (
            initial if turn_idx else initial.upper()
        )
    for piece in pieces:
        stop = start + len(piece["letters"]) // 2
        scripts.append(
            {
                "block": piece["block"],
                "first": piece["first"],
                "script": entries[start:stop],
            }
        )
        start = stop
    return {
        "conv_id": conv_id,
        "gaps": gaps,
        "blank": faults.count(BLANK),
        "duplicate": faults.count(DUPLICATE),
        "truncated": faults.count(TRUNCATED),
        "illegal": sum(
            pair not in VALID_ROLE_TRANSITIONS for pair in pairwise(initials)
        ),
        "cost": cost,
        "audit": audit,
        "scripts": scripts,
    }


def _apply_edits(rows_df: DataFrame, plans_df: DataFrame) -> DataFrame:
    """Expand each row into at most three turns: an insertion, the row itself and, for the last row, a trailing insertion.

    Rows are matched to their script entries with a window over the block, so the output stays partitioned by block.
    """
    scripts_df = plans_df.select("conv_id", inline("scripts"))
    entries_df = scripts_df.select(
        *BLOCK_KEY, "first", posexplode("script").alias("offset", "entry")
    )
    entries_df = entries_df.select(
        *BLOCK_KEY, (col("first") + col("offset")).alias("place"), "entry"
    )
    steps = posexplode(regexp_extract_all("entry", lit("(..)"))).alias("index", "step")
    edit = left("step", lit(1))
    initial = right("step", lit(1))
    role = (
        when(edit == KEEP, col("role"))
        .when(lower(initial) == "u", "user")
        .otherwise("assistant")
    )
    return (
        rows_df.unionByName(
            entries_df.where(col("entry") != ""), allowMissingColumns=True
        )
        .withColumn(
            "entry",
            lead("entry").over(
                Window.partitionBy(*BLOCK_KEY).orderBy("place", "entry")
            ),
        )
        .select("*", steps)
        .select(
            *BLOCK_KEY,
            (col("place") * 3 + col("index")).alias("place"),
            role.alias("role"),
            when(edit == INSERT, "").otherwise(col("text")).alias("text"),
            edit.alias("edit"),
            when(edit != INSERT, col("turn")).alias("turn"),
            (initial != lower(initial)).alias("opens"),
            "piece",
            "whole",
        )
    )
