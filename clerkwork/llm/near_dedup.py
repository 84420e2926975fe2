"""Near-duplicate detection with bottom-k MinHash, verifying every edge against the full shingle sets.

1. Sketch each text as its k smallest shingle hashes, using one hash function. Identical sets become one node.
2. Apply prefix filtering. Similar sets share many values, so a node is only added to the posting lists of
   its *rarest* values. This keeps boilerplate out of the inverted index and prunes most documents entirely.
3. Partition the indexed nodes into bounded-size blocks, co-locating likely matches. Each task compares a
   block (the hosts) with itself and with probes from other blocks: posting lists give the sketch overlaps,
   the union sketch estimate filters candidates, and exact Jaccard similarity verifies them. Only spanning
   edges are emitted. Skewed blocks are salted: probes are split across tasks, each with a copy of the block.
4. First, the most central node of each posting list probes the list's other blocks, which connects even a huge
   duplicate cluster in linear work. Then the nodes it did not reach probe them too, so no edge is skipped.

Words are split on ASCII whitespace, with A-Z lowercased. Null texts and texts without words match nothing.
Each of the two filters misses an edge with probability below ``shingles.FALSE_NEGATIVE_RATE``.
Rows are identified by id and text; null ids sort last when choosing a group's representative.
Texts are never truncated. Empty input returns no rows, and extra columns never cause name collisions.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    first,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from clerkwork.llm.batches import (
    MB,
    split_by_text_size,
    chunk_ranges_by_weight,
    iter_groups,
    local_connected_components,
)
from clerkwork.llm.shingles import (
    JaccardVerifier,
    Sets,
    min_required_overlap,
    build_shingle_sets,
)
from clerkwork.llm.tables import doc_id, stored, row_struct, text_or_empty
from clerkwork.operators.graph import connected_components
from clerkwork.operators.joins import join_summary, join_summary_by_size

MIN_JACCARD_PERCENT = 80
SHINGLE_WORDS = 5
SKETCH_SIZE = 64
BLOCK_SIZE = 768

# A set occupies one block slot per this many shingles, so blocks of long texts hold fewer sets.
_SHINGLES_PER_SLOT = 1024
_BATCH_BYTES = 2 * MB
_ROW_KEY = ["doc_id", "text_key"]


def find_near_duplicates(
    docs: DataFrame, percent: int = MIN_JACCARD_PERCENT, **options: int
) -> DataFrame:
    """Group documents into connected components over pairs with at least ``percent`` Jaccard similarity.

    Returns one row per input row: ``doc_id, n_shingles, component_id`` (the group's smallest id) and
    ``kept``. ``options`` can override ``shingle_words``, ``sketch_size`` or ``block_size``.
    """
    component_id = col("first.doc_id")
    is_kept = col("doc_id").eqNullSafe(component_id)
    groups_df = _assign_duplicate_groups(docs, percent, **options)
    return groups_df.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = MIN_JACCARD_PERCENT, **options: int
) -> DataFrame:
    """Return each group's representative row with all columns. Rows with the same id and text are deduplicated."""
    keep_keys = (
        _assign_duplicate_groups(docs, percent, **options)
        .where(col("first") == _keep_priority())
        .select(_ROW_KEY)
    )
    rows = join_summary(
        docs.select(row_struct(), doc_id(), _text_key()),
        stored(keep_keys.distinct(), "firsts"),
        _ROW_KEY,
    )
    row_number = F.row_number().over(Window.partitionBy(*_ROW_KEY).orderBy("text_key"))
    return rows.withColumn("place", row_number).where(col("place") == 1).select("row.*")


def _text_key() -> Column:
    return xxhash64(text_or_empty()).alias("text_key")


def _keep_priority() -> Column:
    return struct(col("doc_id").isNull().alias("unnamed"), *_ROW_KEY)


def _assign_duplicate_groups(
    docs: DataFrame,
    percent: int,
    shingle_words: int = SHINGLE_WORDS,
    sketch_size: int = SKETCH_SIZE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each row's key and ``n_shingles``, with its group representative's ``_keep_priority`` as ``first``."""
    if not 0 < percent <= 100 or min_required_overlap(sketch_size, percent / 100) < 1:
        raise ValueError(
            f"a sketch of {sketch_size} values cannot find pairs of {percent} percent similarity"
        )
    texts = docs.select(doc_id(), _text_key(), text_or_empty().alias("text"))
    rows = texts.mapInArrow(
        partial(_compute_sketches, shingle_words, sketch_size),
        "doc_id long, text_key long, n_shingles long, fingerprint binary, sketch array<long>",
    )
    rows = stored(rows, "sketches")
    shingle_sets = (
        rows.where(col("n_shingles") > 0)
        .groupBy("fingerprint")
        .agg(
            F.min(_keep_priority()).alias("first"),
            *(first(name).alias(name) for name in ("n_shingles", "sketch")),
        )
    )
    shingle_sets = stored(
        shingle_sets.withColumn("set_id", monotonically_increasing_id()), "shingle-sets"
    )

    nodes = _build_candidate_nodes(shingle_sets, percent, sketch_size, block_size)
    node_keys = nodes.select("first.doc_id", "first.text_key", "node", "block")
    members = (
        join_summary(texts, node_keys, _ROW_KEY)
        .dropDuplicates(["node"])
        .select("node", "block", "text")
    )
    members = members.mapInArrow(
        partial(_compute_shingles, shingle_words),
        "node long, block long, shingles array<long>",
    )
    edges = _find_verified_edges(
        nodes,
        stored(members, "shingles"),
        JaccardVerifier(percent, sketch_size),
        block_size,
    )

    components = join_summary(
        nodes.select("node", "fingerprint", "first"),
        connected_components(edges),
        ["node"],
    )
    group_reps = components.groupBy("component").agg(
        F.min("first").alias("group_first")
    )
    components = join_summary(
        components.select("component", "fingerprint"), group_reps, ["component"]
    ).drop("component")
    representatives = join_summary(
        shingle_sets.select("fingerprint", "first"), components, ["fingerprint"], "left"
    )
    representatives = representatives.select(
        "fingerprint", coalesce("group_first", "first").alias("first")
    )
    # Materialize to isolate the join below; only then can the skewed rows of a heavily duplicated text be split.
    rows = join_summary(
        rows.drop("sketch"),
        stored(representatives, "group-firsts"),
        ["fingerprint"],
        "left",
    )
    return rows.withColumn("first", coalesce("first", _keep_priority()))


def _build_candidate_nodes(
    shingle_sets: DataFrame, percent: int, sketch_size: int, block_size: int
) -> DataFrame:
    """Return the sets that may have a match, with their indexed values (``posted``), ``block`` and ``node`` id.

    Prefix filter: if two sketches share ``min_overlap`` values, their rarest shared value is not among the
    ``min_overlap - 1`` most frequent of either. Node ids are assigned in descending order of centrality.
    """
    postings = shingle_sets.select("set_id", explode("sketch").alias("value"))
    value_counts = (
        postings.groupBy("value")
        .agg(count("*").alias("length"))
        .where(col("length") > 1)
    )
    shared_values = (
        join_summary(postings, value_counts, ["value"])
        .groupBy("set_id")
        .agg(
            sort_array(collect_list(struct("length", "value"))).alias("lists"),
            F.sum("length").alias("weight"),
        )
    )
    full_set_overlap = expr(f"(n_shingles * {percent} + 99) div 100")
    min_overlap = least(
        full_set_overlap, lit(min_required_overlap(sketch_size, percent / 100))
    ).cast("int")
    nodes = (
        join_summary(shingle_sets.drop("sketch"), shared_values, ["set_id"])
        .where(size("lists") >= min_overlap)
        .select(
            "fingerprint",
            "first",
            "weight",
            F.slice("lists.value", 1, size("lists") - min_overlap + 1).alias("posted"),
            array_min(F.slice("lists.value", -min_overlap, min_overlap)).alias("home"),
            ceil(col("n_shingles") / _SHINGLES_PER_SLOT).alias("places"),
        )
    )
    nodes = stored(nodes, "posted")
    block_counts = nodes.groupBy("home").agg(
        ceil(F.sum("places") / block_size).alias("blocks")
    )
    block_id = xxhash64("home", pmod(xxhash64("fingerprint"), "blocks"))
    ranked = join_summary(nodes, block_counts, ["home"]).orderBy(
        desc("weight"), "fingerprint"
    )
    node_id = monotonically_increasing_id().alias("node")
    return stored(
        ranked.select(
            node_id, block_id.alias("block"), "posted", "fingerprint", "first"
        ),
        "nodes",
    )


def _find_verified_edges(
    nodes: DataFrame, members: DataFrame, test: JaccardVerifier, block_size: int
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the graph of all verified pairs."""

    def compare_blocks(
        hosts: DataFrame, probes: DataFrame, among_hosts: bool
    ) -> DataFrame:
        rows = distribute_probes(hosts, probes, shingles, block_size)
        rows = rows.repartition("block").sortWithinPartitions("block", "visitor")
        return stored(
            rows.mapInArrow(
                partial(_find_block_edges, test, block_size, among_hosts),
                "a long, b long",
            ),
            "links",
        )

    def explode_postings(df: DataFrame) -> DataFrame:
        return df.withColumn("value", explode("posted")).drop("posted")

    nodes = nodes.select("node", "block", "posted")
    shingles = members.drop("block")
    leaders = (
        explode_postings(nodes)
        .groupBy("value")
        .agg(F.min("node").alias("leader"), min_by("block", "node").alias("own"))
    )
    probes = join_summary(explode_postings(nodes), leaders, ["value"]).where(
        col("block") != col("own")
    )
    probes = probes.select(
        col("leader").alias("node"), col("leader").alias("name"), "block"
    )
    initial_edges = compare_blocks(
        members.withColumnRenamed("node", "name"),
        stored(probes.distinct(), "visits"),
        among_hosts=True,
    )

    # Nodes sharing a label ("name") are already connected. In any other pair, at least one label differs from the leader's.
    labels = join_summary(
        nodes,
        initial_edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("name")),
        ["node"],
        "left",
    )
    labels = stored(labels.withColumn("name", coalesce("name", "node")), "names")
    leader_labels = (
        explode_postings(labels)
        .groupBy("value")
        .agg(min_by("name", "node").alias("leading"))
    )
    postings = join_summary(
        explode_postings(labels), leader_labels, ["value"]
    ).withColumn("follows", col("name") == col("leading"))
    blocks = postings.groupBy("value", col("block").alias("host")).agg(
        F.max("follows").alias("has_followers")
    )
    probes = (
        join_summary(postings.where(~col("follows")), blocks, ["value"])
        .where(
            (col("host") > col("block"))
            | (col("host") < col("block")) & col("has_followers")
        )
        .select("node", "name", col("host").alias("block"))
    )
    probes = stored(probes.distinct(), "visits")
    hosts = join_summary(
        labels.drop("posted"), probes.select("block").distinct(), ["block"]
    )
    return initial_edges.union(
        compare_blocks(
            join_summary(hosts, shingles, ["node"]), probes, among_hosts=False
        )
    )


def distribute_probes(
    hosts: DataFrame, probes: DataFrame, shingles: DataFrame, block_size: int
) -> DataFrame:
    """Salt skewed blocks, replicating a block once per ``block_size`` probes. Returns ``block, name, shingles, visitor``.

    ``hosts`` has ``block, name, shingles``. ``probes`` is materialized and has ``block, name`` and ``node``, the join key to ``shingles``.
    """
    salt_counts = probes.groupBy("block").agg(
        ceil(count("*") / block_size).alias("shares")
    )
    skewed_blocks = stored(salt_counts.where(col("shares") > 1), "crowded-blocks")

    def add_salt(df: DataFrame, salt: Column, is_probe: bool) -> DataFrame:
        df = (
            join_summary_by_size(df, skewed_blocks, ["block"], "left")
            .fillna(1, ["shares"])
            .withColumn("share", salt)
        )
        salted_block = xxhash64("block", "share").alias("block")
        return df.select(
            salted_block, "name", "shingles", lit(is_probe).alias("visitor")
        )

    replicas = add_salt(
        hosts, explode(sequence(lit(0).cast("long"), col("shares") - 1)), is_probe=False
    )
    return replicas.union(
        add_salt(
            join_summary(probes, shingles, ["node"]),
            pmod(xxhash64("node"), "shares"),
            is_probe=True,
        )
    )


def _compute_sketches(
    shingle_words: int, sketch_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_by_text_size(batches, _BATCH_BYTES):
        shingle_sets = build_shingle_sets(batch["text"], shingle_words)
        sketch_columns = [
            shingle_sets.sizes,
            shingle_sets.fingerprints(),
            shingle_sets.bottom(sketch_size).to_arrow(),
        ]
        yield pa.record_batch(
            [*batch.columns[:2], *sketch_columns],
            [*_ROW_KEY, "n_shingles", "fingerprint", "sketch"],
        )


def _compute_shingles(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_by_text_size(batches, _BATCH_BYTES):
        shingles = build_shingle_sets(batch["text"], shingle_words).to_arrow()
        yield batch.drop_columns("text").append_column("shingles", shingles)


def _find_block_edges(
    test: JaccardVerifier,
    block_size: int,
    among_hosts: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each block, yield edges from each label to the smallest label it is found to be connected to.

    A block's hosts (the build side) arrive first and are held in memory; its probes are streamed.
    """
    for block in iter_groups(batches, "block"):
        sides = groupby(
            _portions(block, block_size), lambda chunk: chunk["visitor"][0].as_py()
        )
        hosts = pa.concat_batches(list(next(sides)[1]))
        probe_batches = next(sides, (True, ()))[1]
        host_sets = Sets.from_arrow(hosts["shingles"])
        labels = hosts["name"].to_numpy().copy()
        edges = []
        for probes in chain(
            [hosts] if among_hosts and len(hosts) > 1 else [], probe_batches
        ):
            probe_labels = probes["name"].to_numpy()
            pair_mask = (
                probe_labels[:, None] < labels
                if probes is hosts
                else probe_labels[:, None] != labels
            )
            probe_idx, host_idx = test.links(
                Sets.from_arrow(probes["shingles"]), host_sets, pair_mask
            )
            linked_labels, min_labels = local_connected_components(
                probe_labels[probe_idx], labels[host_idx]
            )
            relabel_mask = np.isin(labels, linked_labels)
            labels[relabel_mask] = min_labels[
                np.searchsorted(linked_labels, labels[relabel_mask])
            ]
            edges.append((linked_labels, min_labels))
        src, dst = map(
            np.concatenate, zip(*edges, (hosts["name"].to_numpy(), labels), strict=True)
        )
        if (src != dst).any():
            yield pa.record_batch(
                list(np.unique(np.stack([src, dst])[:, src != dst], axis=1).copy()),
                ["a", "b"],
            )


def _portions(
    block: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[pa.RecordBatch]:
    """Split a block into bounded-size slices containing only hosts or only probes."""
    for batch in block:
        n_hosts = batch["visitor"].false_count
        for side in filter(len, (batch.slice(0, n_hosts), batch.slice(n_hosts))):
            slots = -(
                -pc.list_value_length(side["shingles"]).to_numpy() // _SHINGLES_PER_SLOT
            )
            yield from (
                side.slice(start, stop - start)
                for start, stop in chunk_ranges_by_weight(slots, block_size)
            )
