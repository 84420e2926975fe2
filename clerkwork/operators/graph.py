"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from clerkwork.operators.joins import join_summary
from clerkwork.storage import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label every ``node`` of the undirected bigint edges ``(a, b)`` with its ``component``.

    The label is an arbitrary node of the component. Each iteration merges every node into the node with the
    lowest random rank within two hops, until no edges remain. This shrinks the graph by a constant fraction
    regardless of topology, so even a long chain takes a logarithmic number of iterations, and a star takes one.
    High-degree nodes are safe too: their edges only go through partial aggregations and skew-splittable joins.
    """
    edges_df = materialize(edges_df.select("a", "b"))
    contractions = []
    while edges_df.count():
        contraction_df = materialize(
            _choose_representatives(edges_df, seed=len(contractions))
        )
        edges_df = materialize(_contract_edges(edges_df, contraction_df))
        contractions.append(contraction_df)

    labels_df = (contractions.pop() if contractions else edges_df).toDF(
        "node", "component"
    )
    for contraction_df in reversed(contractions):
        joined_df = join_summary(
            contraction_df,
            labels_df.withColumnRenamed("node", "merged_into"),
            ["merged_into"],
            "left",
        )
        labels_df = materialize(
            joined_df.select(
                "node", coalesce("component", "merged_into").alias("component")
            )
        )
    return labels_df


def _choose_representatives(edges_df: DataFrame, seed: int) -> DataFrame:
    def select_min_hash(candidates_df: DataFrame) -> DataFrame:
        return candidates_df.groupBy("node").agg(
            min_by("offer", xxhash64(lit(seed), "offer")).alias("offer")
        )

    endpoints = explode(array("a", "b"))
    one_hop_min_df = select_min_hash(
        edges_df.select("a", "b", endpoints.alias("node")).select(
            "node", endpoints.alias("offer")
        )
    )
    propagated_df = join_summary(
        edges_df.select("a", "b", endpoints.alias("node")), one_hop_min_df, ["node"]
    )
    return select_min_hash(propagated_df.select(endpoints.alias("node"), "offer")).toDF(
        "node", "merged_into"
    )


def _contract_edges(edges_df: DataFrame, contraction_df: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges_df = join_summary(
            edges_df, contraction_df.toDF(endpoint, f"new_{endpoint}"), [endpoint]
        )
    return (
        edges_df.where(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )
