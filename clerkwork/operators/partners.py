"""Exact top-k co-occurrence: for each member, find the members who share the most groups with them.

Generating every pair in a group is quadratic, so a single huge group, such as an all-hands meeting, would be
prohibitively expensive. The shared group count is therefore computed as the exact sum of three parts:

* Small groups, up to a size limit, are counted pairwise.
* A member's largest groups form their *signature*, an array of bounded length. The overlap of two members is
  the intersection of their signatures. Pairs are not enumerated for these groups: members with identical
  signatures are interchangeable, so only a few candidates per member can reach the top k.
* The rare member with more large groups than fit in a signature, such as a shared desk that is invited to
  every meeting, is paired directly with the members of those overflow groups, using a tiled join.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from clerkwork.operators.joins import join_summary
from clerkwork.operators.ranking import top_k_per_group
from clerkwork.storage import materialize

MAX_SMALL_GROUP_SIZE = 64
SIGNATURE_LENGTH = 128
TILE_SIZE = 1024
COLUMNS_PER_PRODUCT = 4096
TILES_PER_TASK = 32


def find_top_partners(
    memberships_df: DataFrame,
    k: int,
    small_group: int = MAX_SMALL_GROUP_SIZE,
    signature_length: int = SIGNATURE_LENGTH,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each member's top ``k`` partners as ``member``, ``partner``, ``shared`` and ``position``.

    ``memberships_df`` holds distinct pairs of a ``group`` of any type and a bigint ``member``. Ties are broken
    by the lowest partner ID. The three size limits affect only performance, never the result.
    """
    sized_df = _with_group_sizes(memberships_df)
    large_groups_df = sized_df.where(col("size") > small_group)
    signatures_df = materialize(_build_signatures(large_groups_df, signature_length))
    prefixes_df = materialize(
        join_summary(large_groups_df, signatures_df, ["member"]).select(
            "group", "member", _signature_prefix().alias("larger")
        )
    )

    pair_counts_df = (
        _pairs_in_small_groups(sized_df.where(col("size") <= small_group))
        .unionByName(_pairs_beyond_signatures(prefixes_df, tile_size))
        .unionByName(
            _generate_signature_candidates(
                prefixes_df.where(size("larger") > 0), k, tile_size
            )
        )
        .groupBy("low", "high")
        .agg(F.sum("counted").alias("counted"))
    )
    for side in ("low", "high"):
        pair_counts_df = join_summary(
            pair_counts_df,
            signatures_df.toDF(side, f"{side}_signature"),
            [side],
            "left",
        )
    signature_overlap = array_size(array_intersect("low_signature", "high_signature"))
    directed_pairs = array(
        struct(col("low").alias("member"), col("high").alias("partner")),
        struct(col("high").alias("member"), col("low").alias("partner")),
    )
    scored_df = pair_counts_df.select(
        inline(directed_pairs),
        (col("counted") + coalesce(signature_overlap, lit(0))).alias("shared"),
    )
    return top_k_per_group(scored_df, ["member"], [desc("shared"), "partner"], k)


def _with_group_sizes(memberships_df: DataFrame) -> DataFrame:
    """Replace each group with a numeric surrogate key and add its ``size``, dropping single-member groups."""
    memberships_df = materialize(memberships_df.select("group", "member"))
    groups_df = materialize(
        memberships_df.groupBy("group")
        .agg(count("*").alias("size"))
        .where(col("size") > 1)
        .withColumn("number", monotonically_increasing_id())
    )
    return materialize(
        join_summary(memberships_df, groups_df, ["group"]).select(
            col("number").alias("group"), "member", "size"
        )
    )


def _build_signatures(large_groups_df: DataFrame, signature_length: int) -> DataFrame:
    """Collect each member's largest groups by descending size, in an order that is consistent across members."""
    top_groups_df = top_k_per_group(
        large_groups_df, ["member"], [desc("size"), "group"], signature_length
    )
    sorted_groups = sort_array(collect_list(struct("position", "group")))
    return top_groups_df.groupBy("member").agg(
        sorted_groups["group"].alias("signature")
    )


def _signature_prefix() -> Column:
    """Return the signature up to and including this row's group, or an empty array if the group is not in it."""
    return F.slice(
        "signature", 1, array_position("signature", col("group")).cast("int")
    )


def _canonical_pair_columns(weight: Column) -> list[Column]:
    return [
        least("member", "partner").alias("low"),
        greatest("member", "partner").alias("high"),
        weight.cast("bigint").alias("counted"),
    ]


def _pairs_in_small_groups(small_groups_df: DataFrame) -> DataFrame:
    """Generate weighted pairs, expanding groups with identical members, such as recurring meetings, only once."""
    member_sets_df = (
        small_groups_df.groupBy("group")
        .agg(sort_array(collect_list("member")).alias("members"))
        .groupBy("members")
        .agg(count("*").alias("groups"))
    )
    return (
        member_sets_df.select("*", posexplode("members").alias("index", "member"))
        .select(
            "member",
            "groups",
            explode(F.slice("members", 1, col("index"))).alias("partner"),
        )
        .select(_canonical_pair_columns(col("groups")))
    )


def _pairs_beyond_signatures(prefixes_df: DataFrame, tile_size: int) -> DataFrame:
    """Generate pairs for overflow groups. Both join sides are salted into blocks, so a task joins two blocks at a time."""
    is_overflow = size("larger") == 0
    grid_sizes_df = prefixes_df.groupBy("group").agg(
        ceil(count_if(is_overflow) / tile_size).alias("rows"),
        ceil(count("*") / tile_size).alias("columns"),
    )
    grid_sizes_df = materialize(grid_sizes_df.where(col("rows") > 0))
    num_partitions = _estimate_task_count(grid_sizes_df, col("rows") * col("columns"))
    tile_keys = ["group", "row", "column"]

    def assign_salt(num_blocks_col: str) -> Column:
        return pmod(xxhash64("member"), col(num_blocks_col))

    def explode_salts(num_blocks_col: str) -> Column:
        return explode(sequence(lit(0), col(num_blocks_col) - 1))

    prefixes_df = join_summary(prefixes_df, grid_sizes_df, ["group"])
    members_df = prefixes_df.where(is_overflow).select(
        "group",
        assign_salt("rows").alias("row"),
        explode_salts("columns").alias("column"),
        "member",
    )
    partners_df = prefixes_df.select(
        "group",
        explode_salts("rows").alias("row"),
        assign_salt("columns").alias("column"),
        "member",
        is_overflow,
    )
    partners_df = partners_df.toDF(*tile_keys, "partner", "also_beyond")
    pairs_df = members_df.repartition(num_partitions, *tile_keys).join(
        partners_df.repartition(num_partitions, *tile_keys).hint("merge"), tile_keys
    )
    return pairs_df.where(
        ~col("also_beyond") | (col("member") < col("partner"))
    ).select(_canonical_pair_columns(lit(1)))


def _estimate_task_count(groups_df: DataFrame, num_tiles: Column) -> int:
    """Size the shuffle by tile count rather than bytes, since a tile's compute cost far exceeds its input size."""
    total_tiles = groups_df.select(zeroifnull(F.sum(num_tiles))).first()[0]
    return max(
        groups_df.sparkSession.sparkContext.defaultParallelism,
        total_tiles // TILES_PER_TASK,
    )


def _generate_signature_candidates(
    prefixes_df: DataFrame, k: int, tile_size: int
) -> DataFrame:
    """Generate candidate pairs that include each member's top ``k`` partners by signature overlap alone.

    Two signatures overlap only in their smallest common group and in larger ones. Within a group, members with
    the same signature prefix (``larger``) therefore form an equivalence class that can be represented by its
    ``k + 1`` lowest member IDs. The extra one is needed because a member cannot be their own partner. The
    largest group has a single class. Classes are compared in tiles of bounded size.
    """
    representatives_df = top_k_per_group(
        prefixes_df, ["group", "larger"], ["member"], k + 1
    )
    classes_df = materialize(
        representatives_df.groupBy("group", "larger").agg(
            collect_list("member").alias("leaders")
        )
    )
    block_counts_df = classes_df.groupBy("group").agg(
        ceil(count("*") / tile_size).alias("blocks")
    )
    own_block = pmod(xxhash64("larger"), col("blocks"))
    other_block = col("other_block")
    tiles = array(
        struct(
            own_block.alias("row"), other_block.alias("column"), lit(True).alias("asks")
        ),
        struct(
            other_block.alias("row"),
            own_block.alias("column"),
            lit(False).alias("asks"),
        ),
    )

    def find_tile_candidates(tile: pa.Table) -> pa.Table:
        return _top_overlaps_in_tile(tile, k + 1)

    candidates_df = (
        join_summary(classes_df, block_counts_df, ["group"])
        .withColumn("other_block", explode(sequence(lit(0), col("blocks") - 1)))
        .select("group", "larger", "leaders", inline(tiles))
        .repartition(
            _estimate_task_count(block_counts_df, col("blocks") * col("blocks")),
            "group",
            "row",
            "column",
        )
        .groupBy("group", "row", "column")
        .applyInArrow(
            find_tile_candidates, "larger array<bigint>, partner bigint, overlap int"
        )
    )
    top_candidates_df = (
        top_k_per_group(candidates_df, ["larger"], [desc("overlap"), "partner"], k + 1)
        .groupBy("larger")
        .agg(collect_list("partner").alias("partners"))
    )
    return (
        join_summary(prefixes_df, top_candidates_df, ["larger"])
        .select("member", explode("partners").alias("partner"))
        .where(col("member") != col("partner"))
        .select(_canonical_pair_columns(lit(0)))
    )


def _top_overlaps_in_tile(tile: pa.Table, limit: int) -> pa.Table:
    """For each query class, return the ``limit`` representatives of candidate classes with the highest overlap."""
    is_query = tile["asks"].to_numpy()
    queries = tile.filter(is_query)
    candidates = tile.filter(~is_query)
    overlaps = _overlap_matrix(
        queries["larger"].combine_chunks(), candidates["larger"].combine_chunks()
    )

    representatives = candidates["leaders"].combine_chunks()
    partners = representatives.flatten().to_numpy()
    class_indices = representatives.value_parent_indices().to_numpy()
    sort_order = np.argsort(partners)
    partners = partners[sort_order]
    overlaps = overlaps[:, class_indices[sort_order]]
    top_indices = np.argsort(-overlaps, axis=1, kind="stable")[:, :limit]
    query_indices = np.repeat(np.arange(len(queries)), top_indices.shape[1])
    return pa.table(
        {
            "larger": queries["larger"].take(query_indices).cast(pa.list_(pa.int64())),
            "partner": partners[top_indices].ravel(),
            "overlap": np.take_along_axis(overlaps, top_indices, axis=1).ravel(),
        }
    )


def _overlap_matrix(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the matrix of intersection sizes between every list in ``left`` and every list in ``right``."""
    common_groups = np.intersect1d(
        left.flatten().to_numpy(), right.flatten().to_numpy()
    )
    overlaps = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(common_groups), COLUMNS_PER_PRODUCT):
        groups = common_groups[start : start + COLUMNS_PER_PRODUCT]
        overlaps += _incidence_matrix(left, groups) @ _incidence_matrix(right, groups).T
    return overlaps.astype(np.int32)


def _incidence_matrix(lists: pa.ListArray, groups: np.ndarray) -> np.ndarray:
    values = lists.flatten().to_numpy()
    row_indices = lists.value_parent_indices().to_numpy()
    mask = np.isin(values, groups)
    matrix = np.zeros((len(lists), len(groups)), np.float32)
    matrix[row_indices[mask], np.searchsorted(groups, values[mask])] = 1
    return matrix
