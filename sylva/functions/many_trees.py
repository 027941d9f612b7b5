"""Scoring the same rows with many decision trees in one pass over them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.operators.features import feature_value
from sylva.operators.trees import Tree
from sylva.schema import NUM_CLASS_SLOTS


def _arrays(tree: Tree, place: dict[str, int]) -> tuple:
    """The tree's nodes as arrays by position, its depth, and the categories sent left by position."""
    ids = sorted(tree.nodes)
    at = {i: k for k, i in enumerate(ids)}
    nodes = [tree.nodes[i] for i in ids]
    children = np.array([(at.get(n.left, -1), at.get(n.right, -1)) for n in nodes])
    feature = np.array([0 if n.is_leaf else place[tree.feature_of(n)] for n in nodes])
    threshold = np.array([n.threshold if n.threshold is not None else np.nan for n in nodes])
    categories = {k: np.array(n.values) for k, n in enumerate(nodes) if n.is_categorical}
    return children, feature, threshold, np.array([n.prediction for n in nodes], int), tree.max_depth, categories


def _reached(x: np.ndarray, children: np.ndarray, feature: np.ndarray, threshold: np.ndarray, depth: int, categories: dict[int, np.ndarray]) -> np.ndarray:
    """The last node of each row (column of ``x``): a leaf, or where its value is missing."""
    node, rows = np.zeros(x.shape[1], int), np.arange(x.shape[1])
    for _ in range(depth):
        value = x[feature[node], rows]
        right = ~(value <= threshold[node])
        for k, values in categories.items():
            here = node == k
            right[here] = ~np.isin(value[here], values)
        moves = (children[node, 0] >= 0) & ~np.isnan(value)
        node = np.where(moves, children[node, right.astype(int)], node)
    return node


def prediction_counts(rows: DataFrame, trees: dict[str, Tree]) -> DataFrame:
    """Rows (tree, label, prediction, n) of ``rows`` (with ``label``, a class) that get a prediction, for each of the named trees.

    Every task holds all trees, and returns at most one row per tree and pair of classes.
    """
    used = sorted({tree.feature_of(n) for tree in trees.values() for n in tree.nodes.values() if not n.is_leaf})
    place = {name: k for k, name in enumerate(used)}
    shared = rows.sparkSession.sparkContext.broadcast({name: _arrays(tree, place) for name, tree in trees.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {name: np.zeros(NUM_CLASS_SLOTS**2, np.int64) for name in shared.value}
        for batch in batches:
            label, *x = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            x = np.array(x) if x else np.zeros((1, len(label)))
            for name, (children, feature, threshold, prediction, depth, categories) in shared.value.items():
                node = _reached(x, children, feature, threshold, depth, categories)
                pairs = label.astype(int) * NUM_CLASS_SLOTS + prediction[node]
                found[name] += np.bincount(pairs[children[node, 0] < 0], minlength=NUM_CLASS_SLOTS**2)
        for name, n in found.items():
            pairs = np.flatnonzero(n)
            columns = [pa.array([name] * len(pairs), pa.string()), pa.array(pairs // NUM_CLASS_SLOTS * 1.0), pa.array(pairs % NUM_CLASS_SLOTS * 1.0), pa.array(n[pairs])]
            yield pa.record_batch(columns, ["tree", "label", "prediction", "n"])

    values = rows.select(F.col("label").cast("double"), *(feature_value(rows.columns, name).alias(f"x{k}") for k, name in enumerate(used)))
    counts = values.mapInArrow(run, "tree string, label double, prediction double, n bigint")
    return counts.groupBy("tree", "label", "prediction").agg(F.sum("n").alias("n"))
