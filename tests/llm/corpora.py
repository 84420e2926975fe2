"""Helpers for building small test corpora from synthetic words."""

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clerkwork.schemas import BIGINT, TEXT, build_schema
from tests.support import make_df

DOCUMENTS = build_schema(doc_id=BIGINT, text=TEXT, lang=TEXT, source=TEXT)
TURNS = build_schema(conv_id=BIGINT, turn=BIGINT, role=TEXT, text=TEXT)

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "na", "tu", "ri", "sa", "ko"],
    "bb": ["sch", "ung", "ver", "keit", "ü", "ach", "ein", "tz"],
    "cc": ["при", "ост", "ова", "ний", "ка", "ду", "же", "ль"],
}

# Names that the operators use internally for intermediate columns.
CONFLICTING_COLUMNS = [
    "row",
    "digest",
    "winner",
    "place",
    "score",
    "text_key",
    "first",
    "domain",
    "epoch",
    "tokens",
    "a.b",
]


def random_words(rng: random.Random, count: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def random_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(random_words(rng, num_words, lang))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with extra conflicting columns. Omitted trailing fields default to null."""
    docs_df = make_df(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENTS
    ).repartition(partitions)
    return docs_df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def make_conversations_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build an unordered DataFrame of conversation turns with extra conflicting columns."""
    extra_columns = [
        *CONFLICTING_COLUMNS,
        "block",
        "blocks",
        "whole",
        "part",
        "low",
        "fault",
        "edit",
        "audit",
        "utf8",
    ]
    return (
        make_df(spark, rows, TURNS)
        .repartition(3)
        .withColumns({name: lit(name) for name in extra_columns})
    )


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )


def label_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node index in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        if labels[src] != labels[dst]:
            min_label, max_label = sorted((labels[src], labels[dst]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels
