"""Explaining and pruning trees kept as node tables (trees above the compile bound).

The same results as the driver-side functions in ``sylva.operators.trees``,
computed with DataFrame operations: depths and surviving nodes are found by
walking from the root one level per join, importances by one grouped sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _names(nodes: DataFrame, feature_names: list[str]) -> DataFrame:
    return nodes.sparkSession.createDataFrame(list(enumerate(feature_names)), "_fi int, feature string")


def reached_nodes(nodes: DataFrame, follow) -> DataFrame:
    """(id, depth) of the nodes reached from the root, following children where ``follow`` holds."""
    edges = nodes.where(F.col("leftChild") >= 0).where(follow).select(
        F.col("id").alias("_parent"), F.explode(F.array("leftChild", "rightChild")).alias("_child")
    )
    frontier = nodes.where(F.col("id") == 0).select(F.col("id"), F.lit(0).alias("depth"))
    reached = frontier
    while True:
        nxt = frontier.join(edges, frontier["id"] == edges["_parent"]).select(F.col("_child").alias("id"), (F.col("depth") + 1).alias("depth"))
        if nxt.limit(1).count() == 0:
            return reached
        reached = reached.unionByName(nxt)
        frontier = nxt


def table_rules(nodes: DataFrame, feature_names: list[str]) -> DataFrame:
    """Like ``trees.tree_rules`` for a node table."""
    depths = reached_nodes(nodes, F.lit(True))
    leaf = F.col("leftChild") < 0
    categorical = F.col("split.numCategories") >= 0
    joined = nodes.join(depths, "id").join(F.broadcast(_names(nodes, feature_names)), F.col("split.featureIndex") == F.col("_fi"), "left")
    return joined.select(
        F.col("id").alias("node_id"),
        F.col("depth").cast("int"),
        leaf.alias("is_leaf"),
        F.when(~leaf, F.col("feature")).alias("feature"),
        F.when(~leaf, F.when(categorical, "categorical").otherwise("continuous")).alias("kind"),
        F.when(~leaf & ~categorical, F.element_at("split.leftCategoriesOrThreshold", 1)).alias("threshold"),
        F.when(~leaf & categorical, F.array_sort("split.leftCategoriesOrThreshold")).alias("categories"),
        F.when(~leaf, F.col("leftChild")).alias("left_child"),
        F.when(~leaf, F.col("rightChild")).alias("right_child"),
        "prediction",
        F.col("rawCount").alias("n_rows"),
    )


def table_importances(nodes: DataFrame, feature_names: list[str]) -> DataFrame:
    """Like ``trees.feature_importances`` for a node table."""
    raw = nodes.where(F.col("leftChild") >= 0).groupBy(F.col("split.featureIndex").alias("_fi")).agg(
        F.sum(F.col("gain") * F.col("rawCount")).alias("_raw")
    )
    per_feature = F.broadcast(_names(nodes, feature_names)).join(raw, "_fi", "left").select("feature", F.coalesce("_raw", F.lit(0.0)).alias("_raw"))
    total = F.sum("_raw").over(Window.partitionBy())
    shares = per_feature.select("feature", F.when(total > 0, F.col("_raw") / total).otherwise(0.0).alias("importance"))
    rank = F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("feature").desc()))
    return shares.select("feature", "importance", rank.cast("int").alias("rank"))


def table_prune(nodes: DataFrame, min_impurity_decrease: float = 0.0, min_samples_split: int = 2) -> DataFrame:
    """Like ``trees.prune_weighted`` for a node table: surviving nodes and which became leaves."""
    total = nodes.where(F.col("id") == 0).select("rawCount").collect()[0][0]
    keeps = (F.col("rawCount") / F.lit(float(total)) * F.col("gain") >= F.lit(min_impurity_decrease)) & (
        F.col("rawCount") >= min_samples_split
    )
    survivors = reached_nodes(nodes, keeps).select("id")
    return nodes.join(survivors, "id").select(
        F.col("id").alias("node_id"),
        ((F.col("leftChild") < 0) | ~keeps).alias("is_leaf"),
        "prediction",
        F.col("rawCount").alias("n_rows"),
    )
