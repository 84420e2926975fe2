"""Derive the predictions of shallower regression forests by truncating a deep one.

Forests are grown level by level, so given the same rows, bins and seed, a shallower forest equals the top levels
of any deeper one. A truncated tree predicts the mean label of the node that a row reaches at that depth.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import aggregate, array, col, from_json, get, lit, zip_with

from clerkwork.storage import make_run_path


def predict_by_depth(
    model: RandomForestRegressionModel, df: DataFrame, depths: Sequence[int]
) -> DataFrame:
    """Add a ``predictions`` array with the prediction of the forest truncated at each of the ``depths``."""
    paths = [
        list(_iter_leaf_paths(nodes, 0))
        for nodes in _load_tree_nodes(df.sparkSession, model)
    ]
    leaves_df = model.transform(df, {model.leafCol: "_leaves"})
    leaves_df = leaves_df.select(
        *df.columns, vector_to_array(col("_leaves")).cast("array<int>").alias("_leaves")
    )

    def predict_at_depth(depth: int):
        means = [[path[: depth + 1][-1] for path in tree] for tree in paths]
        lookup = from_json(lit(json.dumps(means)), "array<array<double>>")
        tree_predictions = zip_with(
            lookup, "_leaves", lambda tree, leaf: get(tree, leaf)
        )
        return aggregate(
            tree_predictions, lit(0.0), lambda total, mean: total + mean
        ) / len(paths)

    return leaves_df.select(
        *df.columns, array(*map(predict_at_depth, depths)).alias("predictions")
    )


def _load_tree_nodes(
    spark: SparkSession, model: RandomForestRegressionModel
) -> list[dict[int, Row]]:
    """Load each tree's nodes by id. Only a saved model exposes internal node means; depth bounds the rows collected."""
    path = make_run_path(spark, "forest")
    trees = defaultdict(dict)
    model.save(path)
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    for node in nodes.select(
        "treeID", "id", "prediction", "leftChild", "rightChild"
    ).collect():
        trees[node.treeID][node.id] = node
    return [trees[tree_id] for tree_id in sorted(trees)]


def _iter_leaf_paths(nodes: dict[int, Row], node_id: int) -> Iterator[list[float]]:
    """Yield the node means along the path to each leaf, from left to right."""
    node = nodes[node_id]
    if node.leftChild < 0:
        yield [node.prediction]
    else:
        for child in (node.leftChild, node.rightChild):
            yield from (
                [node.prediction, *path] for path in _iter_leaf_paths(nodes, child)
            )
