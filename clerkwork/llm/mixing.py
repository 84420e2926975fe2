"""Sample a corpus to target weights over a domain/language/source hierarchy, using only DataFrame operations.

The token budget is allocated top-down. Siblings split their parent's budget by weight; any shortfall in one
is redistributed to its siblings, and only their combined shortfall is redistributed at an ancestor level.
Each leaf then selects full epochs of its documents, plus a prefix of one more epoch in seeded shuffle order.

To avoid sorting a whole leaf in one partition, its shuffle order is split into hash buckets. The end of the
prefix is located from the bucket totals, and only the boundary bucket is sorted.

Null is treated as a regular value at each level. Documents with no tokens are never selected. Rows with
the same ``doc_id`` and ``text`` share a shuffle key, so they are selected or skipped together.
Texts are never truncated. Empty input returns no rows, and extra columns never cause name collisions.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    floor,
    lag,
    least,
    lit,
    log2,
    regexp_count,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from clerkwork.llm.tables import doc_id, stored, row_struct, text_or_empty
from clerkwork.operators.joins import join_summary, join_summary_by_size

LEVELS = ["domain", "lang", "source"]

_DOCS_PER_BUCKET = 256
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Mixture:
    """Configuration of the target data mixture.

    - ``domains`` maps sources to domains; unlisted sources get the domain ``other``.
    - ``weights`` maps each level name to the relative weights of its values among siblings. Unlisted values
      default to 1, and a weight of 0 excludes the subtree.
    - The token budget is ``tokens`` if set, otherwise ``corpus_share`` times the corpus token count.
    - No document is selected more than ``max_epochs`` times, even if the output then falls short of the budget.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 4
    seed: int = 0

    def __post_init__(self):
        weights = [
            weight for level in self.weights.values() for weight in level.values()
        ]
        if (
            self.weights.keys() - set(LEVELS)
            or min(*weights, self.tokens or 0, self.corpus_share, self.max_epochs) < 0
        ):
            raise ValueError(
                f"weights belong to the levels {LEVELS}, and no setting may be negative"
            )


def word_count() -> Column:
    return regexp_count(text_or_empty(), lit(_WORD_PATTERN))


def sample_mixture(
    docs: DataFrame, mixture: Mixture, tokens: Column | None = None
) -> DataFrame:
    """Return one row per sample: the input ``row`` as a struct, its ``domain``, and the zero-based ``epoch``.

    ``tokens`` is each document's token count and defaults to the number of words split on ASCII whitespace.
    The last document selected for a leaf may exceed the leaf's budget.
    """
    token_count = (word_count() if tokens is None else tokens).cast("long")
    has_tokens = (
        text_or_empty().rlike(_WORD_PATTERN) if tokens is None else token_count > 0
    )
    doc_sizes = stored(
        docs.where(has_tokens).select(*_place(mixture), token_count.alias("tokens")),
        "sizes",
    )
    cutoffs = stored(
        _compute_cutoffs(
            doc_sizes, compute_leaf_budgets(doc_sizes, mixture), mixture.seed
        ),
        "cutoffs",
    )
    rows = join_summary_by_size(
        docs.where(has_tokens).select(row_struct(), *_place(mixture)), cutoffs, LEVELS
    )
    in_partial_epoch = coalesce(_shuffle_key(mixture.seed) <= col("cutoff"), lit(False))
    return (
        rows.withColumn(
            "times", (col("epochs") + in_partial_epoch.cast("long")).cast("int")
        )
        .where(col("times") > 0)
        .select(
            "row", "domain", explode(sequence(lit(0), col("times") - 1)).alias("epoch")
        )
    )


def compute_leaf_budgets(doc_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each leaf's ``n_docs, tokens`` and integer ``budget``, given rows of ``LEVELS`` and ``tokens``."""
    leaves = stored(
        doc_sizes.groupBy(LEVELS).agg(
            count("*").alias("n_docs"), F.sum("tokens").alias("tokens")
        ),
        "leaves",
    )
    total_budget = mixture.tokens
    if total_budget is None:
        total_budget = int(
            (leaves.agg(F.sum("tokens")).first()[0] or 0) * mixture.corpus_share
        )
    weights = [
        _map_lookup(mixture.weights.get(level, {}), level, 1.0).cast("double")
        for level in LEVELS
    ]
    capacity = when(least(*weights) > 0, col("tokens") * mixture.max_epochs).otherwise(
        0
    )

    budgets = None
    for depth, weight in enumerate(weights):
        parent_levels = LEVELS[:depth]
        nodes = (
            leaves.groupBy(LEVELS[: depth + 1])
            .agg(F.sum(capacity).alias("capacity"))
            .where(col("capacity") > 0)
        )
        nodes = (
            join_summary(nodes, budgets, parent_levels)
            if parent_levels
            else nodes.withColumn("budget", lit(total_budget))
        )
        budgets = _allocate_budget(
            nodes.withColumn("weight", weight), parent_levels, LEVELS[depth]
        )
    return join_summary(leaves, budgets, LEVELS, "left").fillna(0, ["budget"])


def _allocate_budget(
    nodes: DataFrame, parent_levels: list[str], child_level: str
) -> DataFrame:
    """Replace the parent's ``budget`` on each child row with the child's allocation, using water-filling.

    Children are ordered by capacity per unit weight. A child is exhausted if its weighted share of the remaining
    budget is at least its capacity. The others split the rest by weight, with rounding that preserves the total.
    """
    sibling_window = Window.partitionBy(*parent_levels or [lit(0)])
    ordered_window = sibling_window.orderBy(
        col("capacity") / col("weight"), child_level
    )
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    remaining_budget = (
        col("budget") - F.sum("capacity").over(cumulative_window) + col("capacity")
    )
    remaining_weight = (
        F.sum("weight").over(sibling_window)
        - F.sum("weight").over(cumulative_window)
        + col("weight")
    )
    nodes = nodes.withColumn(
        "exhausted",
        col("capacity") * remaining_weight <= remaining_budget * col("weight"),
    )

    unallocated_budget = col("budget") - F.sum(
        when(col("exhausted"), col("capacity")).otherwise(0)
    ).over(sibling_window)
    nodes = nodes.withColumn(
        "open_weight",
        F.sum(when(~col("exhausted"), col("weight"))).over(cumulative_window),
    )
    nodes = nodes.withColumn(
        "reach",
        floor(
            unallocated_budget
            * (col("open_weight") / F.max("open_weight").over(sibling_window))
        ),
    )
    allocation = least(
        "capacity", col("reach") - coalesce(lag("reach").over(ordered_window), lit(0))
    )
    return nodes.select(
        *parent_levels,
        child_level,
        when(col("exhausted"), col("capacity")).otherwise(allocation).alias("budget"),
    )


def _compute_cutoffs(doc_sizes: DataFrame, budgets: DataFrame, seed: int) -> DataFrame:
    """Return each leaf's number of full ``epochs`` and ``cutoff``, the last shuffle key selected in the partial epoch."""
    # Cap the bucket count at the number of documents per bucket to keep both sorts small.
    n_buckets = least(col("n_docs") / _DOCS_PER_BUCKET, sqrt("n_docs"))
    plans = budgets.select(
        *LEVELS,
        expr("budget div tokens").alias("epochs"),
        (col("budget") % col("tokens")).alias("remainder"),
        (63 - floor(log2(n_buckets + 1))).cast("int").alias("shift"),
    )
    plans = stored(plans, "mix-plans")
    bucketed_docs = join_summary_by_size(doc_sizes, plans, LEVELS).withColumn(
        "place", _shuffle_key(seed)
    )
    bucketed_docs = bucketed_docs.withColumn("bucket", expr("shiftright(place, shift)"))

    bucket_totals = bucketed_docs.groupBy(*LEVELS, "bucket", "remainder").agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy(LEVELS).orderBy("bucket")
    ) - col("tokens")
    boundary_buckets = bucket_totals.withColumn(
        "wanted", col("remainder") - preceding_tokens
    )
    boundary_buckets = boundary_buckets.where(
        col("wanted").between(1, col("tokens"))
    ).select(*LEVELS, "bucket", "wanted")

    join_keys = [*LEVELS, "bucket"]
    candidates = join_summary_by_size(
        bucketed_docs, stored(boundary_buckets, "last-buckets"), join_keys
    )
    candidates = candidates.groupBy(*join_keys, "wanted", "place").agg(
        F.sum("tokens").alias("tokens")
    )
    meets_budget = F.sum("tokens").over(
        Window.partitionBy(LEVELS).orderBy("place")
    ) >= col("wanted")
    cutoffs = (
        candidates.withColumn("reached", meets_budget)
        .where("reached")
        .groupBy(LEVELS)
        .agg(F.min("place").alias("cutoff"))
    )
    return join_summary(plans.select(*LEVELS, "epochs"), cutoffs, LEVELS, "left")


def _place(mixture: Mixture) -> list[Column]:
    """Return a document's leaf columns and the ``identity`` hash that determines its shuffle key in each epoch."""
    return [
        _map_lookup(mixture.domains, "source", "other").alias("domain"),
        col("lang").cast("string").alias("lang"),
        col("source").cast("string").alias("source"),
        xxhash64(doc_id(), "text").alias("identity"),
    ]


def _shuffle_key(seed: int) -> Column:
    return xxhash64(lit(seed), "epochs", "identity")


def _map_lookup(mapping: Mapping, column: str, default) -> Column:
    if not mapping:
        return lit(default)
    lookup_map = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    return coalesce(lookup_map[col(column).cast("string")], lit(default))
