"""Scoring rows with a decision tree, entirely in Spark expressions.

The tree's arrays (children, split feature, threshold, categories, leaf
statistics) become one constant that Catalyst folds into array literals. A row
walks the tree with one ``aggregate`` over the levels, each step a few array
lookups, so a depth-d tree costs O(d) work per row on the executors with no
join, no shuffle and no Python.

A row whose value for a needed feature is null stops at that node: it gets no
leaf, and its path ends there.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.operators.features import feature_value
from sylva.operators import trees
from sylva.operators.trees import NodeTable, Tree

_TREE_TYPE = (
    "struct<left:array<int>,right:array<int>,feat:array<int>,thr:array<double>,iscat:array<boolean>,"
    "cats:array<array<double>>,pred:array<double>,stats:array<array<double>>,count:array<bigint>,leafidx:array<int>>"
)


def _compile(tree: Tree) -> tuple[Column, list[str]]:
    used = sorted({tree.feature_of(n) for n in tree.nodes.values() if not n.is_leaf})
    pos = {name: i for i, name in enumerate(used)}
    size = max(tree.nodes) + 1
    doc = {k: [None] * size for k in ("left", "right", "feat", "thr", "iscat", "cats", "pred", "stats", "count", "leafidx")}
    leaf_index = tree.leaf_index()
    for i in range(size):
        n = tree.nodes.get(i)
        if n is None:
            doc["left"][i], doc["right"][i], doc["feat"][i], doc["iscat"][i], doc["cats"][i] = -1, -1, 0, False, []
            continue
        doc["left"][i] = n.left
        doc["right"][i] = n.right
        doc["feat"][i] = pos[tree.feature_of(n)] if not n.is_leaf else 0
        doc["thr"][i] = n.threshold
        doc["iscat"][i] = n.is_categorical
        doc["cats"][i] = list(n.values) if n.is_categorical else []
        doc["pred"][i] = n.prediction
        doc["stats"][i] = n.stats
        doc["count"][i] = n.raw_count
        doc["leafidx"][i] = leaf_index.get(i)
    literal = F.from_json(F.lit(json.dumps(doc)), _TREE_TYPE)
    return literal, used


def _for_scoring(df: DataFrame, tree: Tree | NodeTable) -> Tree | NodeTable:
    if isinstance(tree, Tree) and len(tree.nodes) > trees.MAX_NODES:
        return NodeTable(trees.tree_to_dataframe(df.sparkSession, tree), tree.feature_names, tree.model_uri)
    return tree


def _step(t: Column, x: Column, node: Column) -> Column:
    """The node a row moves to from ``node``: a child, or ``node`` itself at a leaf or a missing value."""
    i = node + 1
    left = F.element_at(t["left"], i)
    value = F.element_at(x, F.element_at(t["feat"], i) + 1)
    goes_left = F.when(
        F.element_at(t["iscat"], i), F.array_contains(F.element_at(t["cats"], i), value)
    ).otherwise(value <= F.element_at(t["thr"], i))
    return (
        F.when(left < 0, node)
        .when(value.isNull(), node)
        .when(goes_left, left)
        .otherwise(F.element_at(t["right"], i))
    )


def route(df: DataFrame, tree: Tree | NodeTable, *, keep_path: bool = False, prefix: str = "_t") -> DataFrame:
    """Add ``{prefix}_node`` (last node reached), ``{prefix}_leaf`` (null when a
    needed value is missing) and, optionally, ``{prefix}_path`` (nodes visited).

    The walk is one ``aggregate`` over the tree's levels, so the expression has
    the same size whatever the depth and the optimizer can push filters
    through it without duplicating work. A :class:`NodeTable` (a tree too large
    to compile) is routed by joins instead.
    """
    tree = _for_scoring(df, tree)
    if isinstance(tree, NodeTable):
        from sylva.functions.table_routing import route_table

        return route_table(df, tree.nodes, tree.feature_names, keep_path=keep_path, prefix=prefix)
    t, used = _compile(tree)
    cols = df.columns
    x = f"{prefix}_x"
    out = df.withColumn(x, F.array(*[feature_value(cols, name) for name in used]) if used else F.array().cast("array<double>"))
    depth = tree.max_depth
    levels = F.sequence(F.lit(1), F.lit(max(depth, 1)))
    xs = F.col(x)
    if keep_path:
        walk = F.aggregate(
            levels,
            F.array(F.lit(0)),
            lambda acc, _: F.concat(acc, F.array(_step(t, xs, F.element_at(acc, -1)))),
        )
        out = out.withColumn(f"{prefix}_path", F.array_distinct(walk))
        final = F.element_at(F.col(f"{prefix}_path"), -1)
    else:
        final = F.aggregate(levels, F.lit(0), lambda node, _: _step(t, xs, node))
    out = out.withColumn(f"{prefix}_node", final)
    out = out.withColumn(f"{prefix}_leaf", F.when(F.element_at(t["left"], F.col(f"{prefix}_node") + 1) < 0, F.col(f"{prefix}_node")))
    return out.drop(x)


def predict(df: DataFrame, tree: Tree | NodeTable, *, prefix: str = "_t") -> DataFrame:
    """Add ``raw_prediction`` (leaf class counts), ``probability`` (counts / rows),
    ``prediction`` and ``leaf_index`` (0-based left-to-right leaf position)."""
    tree = _for_scoring(df, tree)
    if isinstance(tree, NodeTable):
        from sylva.functions.table_routing import predict_table

        return predict_table(df, tree.nodes, tree.feature_names, prefix=prefix)
    t, _ = _compile(tree)
    routed = route(df, tree, prefix=prefix)
    leaf = F.col(f"{prefix}_leaf") + 1
    raw = F.element_at(t["stats"], leaf)
    count = F.element_at(t["count"], leaf).cast("double")
    return routed.select(
        *df.columns,
        F.col(f"{prefix}_leaf").alias("leaf_node"),
        raw.alias("raw_prediction"),
        F.transform(raw, lambda s: s / count).alias("probability"),
        F.element_at(t["pred"], leaf).alias("prediction"),
        F.element_at(t["leafidx"], leaf).cast("double").alias("leaf_index"),
    )
