"""Scoring rows with a tree too large to compile into expressions.

The tree stays a DataFrame of nodes. Rows carry their current node id and
move one level per step by an equi-join with the node table: a broadcast join
while the table is below a checked size, a shuffle join beyond it. The depth is
found by walking the node table itself (a few small joins), so neither the
tree nor the data passes through the driver. Results match
``sylva.functions.routing`` column for column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sylva.operators.features import feature_value
from sylva.operators.node_tables import reached_nodes

# Node tables up to this many rows are broadcast to the rows at each level.
BROADCAST_NODES = 2_000_000


def _split_table(nodes: DataFrame) -> DataFrame:
    return nodes.select(
        F.col("id").alias("_id"),
        F.col("leftChild").alias("_left"),
        F.col("rightChild").alias("_right"),
        F.col("split.featureIndex").alias("_feat"),
        (F.col("split.numCategories") >= 0).alias("_iscat"),
        F.col("split.leftCategoriesOrThreshold").alias("_vals"),
    )


def tree_depth(nodes: DataFrame) -> int:
    """Depth of a node table, walking from the root one level per join."""
    return int(reached_nodes(nodes, F.lit(True)).agg(F.max("depth")).collect()[0][0] or 0)


def route_table(
    df: DataFrame, nodes: DataFrame, feature_names: list[str], *, keep_path: bool = False, prefix: str = "_t", n_nodes: int | None = None
) -> DataFrame:
    """Like ``routing.route`` for a node table kept as a DataFrame."""
    n_nodes = nodes.count() if n_nodes is None else n_nodes
    table = _split_table(nodes)
    side = F.broadcast(table) if n_nodes <= BROADCAST_NODES else table
    depth = tree_depth(nodes)
    cols = df.columns
    x = f"{prefix}_x"
    out = df.withColumn(x, F.array(*[feature_value(cols, n) for n in feature_names])).withColumn(f"{prefix}_node", F.lit(0))
    if keep_path:
        out = out.withColumn(f"{prefix}_path", F.array(F.lit(0)))
    for _ in range(depth):
        joined = out.join(side, out[f"{prefix}_node"] == side["_id"], "left")
        value = F.element_at(F.col(x), F.col("_feat") + 1)
        goes_left = F.when(F.col("_iscat"), F.array_contains("_vals", value)).otherwise(value <= F.element_at("_vals", 1))
        node = F.col(f"{prefix}_node")
        nxt = F.when(F.col("_left") < 0, node).when(value.isNull(), node).when(goes_left, F.col("_left")).otherwise(F.col("_right"))
        joined = joined.withColumn(f"{prefix}_next", nxt)
        if keep_path:
            joined = joined.withColumn(
                f"{prefix}_path",
                F.when(F.col(f"{prefix}_next") != node, F.concat(F.col(f"{prefix}_path"), F.array(F.col(f"{prefix}_next")))).otherwise(
                    F.col(f"{prefix}_path")
                ),
            )
        out = joined.drop(f"{prefix}_node", *table.columns).withColumnRenamed(f"{prefix}_next", f"{prefix}_node")
    leaves = nodes.where(F.col("leftChild") < 0).select(F.col("id").alias("_leaf_id"))
    out = out.join(F.broadcast(leaves) if n_nodes <= BROADCAST_NODES else leaves, out[f"{prefix}_node"] == F.col("_leaf_id"), "left")
    out = out.withColumn(f"{prefix}_leaf", F.col("_leaf_id")).drop("_leaf_id", x)
    return out


def predict_table(df: DataFrame, nodes: DataFrame, feature_names: list[str], *, prefix: str = "_t") -> DataFrame:
    """Like ``routing.predict`` for a node table kept as a DataFrame.

    Leaf indices come from ranking the leaves by id; the leaf table is far
    smaller than the data, and the ranking runs once per tree.
    """
    n_nodes = nodes.count()
    routed = route_table(df, nodes, feature_names, prefix=prefix, n_nodes=n_nodes)
    leaves = nodes.where(F.col("leftChild") < 0).select(
        F.col("id").alias("_lid"),
        F.col("impurityStats").alias("raw_prediction"),
        F.transform("impurityStats", lambda s: s / F.col("rawCount")).alias("probability"),
        F.col("prediction").alias("prediction"),
        (F.row_number().over(Window.orderBy("id")) - 1).cast("double").alias("leaf_index"),
    )
    joined = routed.join(F.broadcast(leaves) if n_nodes <= BROADCAST_NODES else leaves, routed[f"{prefix}_leaf"] == F.col("_lid"), "left")
    return joined.select(
        *df.columns,
        F.col(f"{prefix}_leaf").alias("leaf_node"),
        "raw_prediction",
        "probability",
        "prediction",
        "leaf_index",
    )
