"""Decision trees as node tables.

A tree is stored as one row per node with the columns Spark ML writes for a
saved decision tree: ``id`` (pre-order, root 0), ``prediction``, ``impurity``,
``impurityStats`` (class counts, slot c for class c), ``rawCount``, ``gain``,
``leftChild``/``rightChild`` (-1 for leaves) and ``split`` (feature index, the
threshold or the categories sent left, number of categories or -1).

A fitted tree is a :class:`Tree` on the driver, as Spark ML's own model is, of any
size. For scoring, a tree of up to :data:`MAX_NODES` nodes is compiled into column
expressions (``sylva.functions.routing``); a larger one becomes or stays a
:class:`NodeTable` (a DataFrame) and rows are routed to it by joins
(``sylva.functions.table_routing``), with the same results.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylva.schema import NUM_CLASS_SLOTS

# Trees up to this many nodes (a full tree of depth 16) are compiled into
# expressions; larger ones are scored through their node table.
MAX_NODES = 1 << 17

NODE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("impurity", T.DoubleType()),
        T.StructField("impurityStats", T.ArrayType(T.DoubleType())),
        T.StructField("rawCount", T.LongType()),
        T.StructField("gain", T.DoubleType()),
        T.StructField("leftChild", T.IntegerType()),
        T.StructField("rightChild", T.IntegerType()),
        T.StructField(
            "split",
            T.StructType(
                [
                    T.StructField("featureIndex", T.IntegerType()),
                    T.StructField("leftCategoriesOrThreshold", T.ArrayType(T.DoubleType())),
                    T.StructField("numCategories", T.IntegerType()),
                ]
            ),
        ),
    ]
)


@dataclass
class Node:
    id: int
    prediction: float
    impurity: float
    stats: list[float]
    raw_count: int
    gain: float
    left: int
    right: int
    feature_index: int
    values: list[float]
    num_categories: int

    @property
    def is_leaf(self) -> bool:
        return self.left < 0

    @property
    def is_categorical(self) -> bool:
        return self.num_categories >= 0 and not self.is_leaf

    @property
    def threshold(self) -> float | None:
        if self.is_leaf or self.is_categorical:
            return None
        return self.values[0]


@dataclass
class Tree:
    """A decision tree held on the driver, with its feature order."""

    nodes: dict[int, Node]
    feature_names: list[str]
    model_uri: str | None = None
    depth_of: dict[int, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if 0 not in self.nodes:
            raise ValueError("tree has no root node 0")
        if not self.depth_of:
            self.depth_of = {0: 0}
            stack = [0]
            while stack:
                n = self.nodes[stack.pop()]
                if not n.is_leaf:
                    for c in (n.left, n.right):
                        self.depth_of[c] = self.depth_of[n.id] + 1
                        stack.append(c)
            self.nodes = {i: self.nodes[i] for i in self.depth_of}

    @property
    def root(self) -> Node:
        return self.nodes[0]

    @property
    def max_depth(self) -> int:
        return max(self.depth_of.values())

    def leaves(self) -> list[int]:
        return sorted(i for i, n in self.nodes.items() if n.is_leaf)

    def leaf_index(self) -> dict[int, int]:
        """0-based left-to-right position of each leaf; pre-order ids make it the id order."""
        return {leaf: i for i, leaf in enumerate(self.leaves())}

    def parent_of(self) -> dict[int, int]:
        out = {}
        for n in self.nodes.values():
            if not n.is_leaf:
                out[n.left] = n.id
                out[n.right] = n.id
        return out

    def feature_of(self, node: Node) -> str:
        return self.feature_names[node.feature_index]


def _node_from_row(r) -> Node:
    stats = list(r["impurityStats"] or [])
    stats = (stats + [0.0] * NUM_CLASS_SLOTS)[: max(NUM_CLASS_SLOTS, len(stats))]
    split = r["split"]
    return Node(
        id=int(r["id"]),
        prediction=float(r["prediction"]),
        impurity=float(r["impurity"]),
        stats=[float(s) for s in stats],
        raw_count=int(r["rawCount"]),
        gain=float(r["gain"]),
        left=int(r["leftChild"]),
        right=int(r["rightChild"]),
        feature_index=int(split["featureIndex"]) if split is not None else -1,
        values=[float(v) for v in (split["leftCategoriesOrThreshold"] or [])] if split is not None else [],
        num_categories=int(split["numCategories"]) if split is not None else -1,
    )


def tree_from_nodes(nodes: DataFrame, feature_names: list[str], model_uri: str | None = None) -> Tree:
    """Read a node table (one tree) onto the driver."""
    rows = nodes.select(*[f.name for f in NODE_SCHEMA.fields]).collect()
    return Tree({int(r["id"]): _node_from_row(r) for r in rows}, list(feature_names), model_uri)


@dataclass
class NodeTable:
    """A tree as a DataFrame of nodes, the form in which trees above :data:`MAX_NODES` score rows."""

    nodes: DataFrame
    feature_names: list[str]
    model_uri: str | None = None


def latest_model_uri(runs: DataFrame) -> str | None:
    """model_uri of the newest run that stored a tree (ties: greatest run_id)."""
    row = (
        runs.where(F.col("model_uri").isNotNull())
        .orderBy(F.col("started_at").desc(), F.col("run_id").desc())
        .select("model_uri")
        .limit(1)
        .collect()
    )
    return row[0]["model_uri"] if row else None


def _run_of(runs: DataFrame, model_uri: str | None) -> tuple[str, list[str]]:
    """The model_uri (default: the newest run's) and the feature order its run recorded."""
    stored = runs.where(F.col("model_uri").isNotNull())
    if model_uri is None:
        row = stored.orderBy(F.col("started_at").desc(), F.col("run_id").desc()).select("model_uri", "feature_names").limit(1).collect()
        if not row:
            raise ValueError("no run has a stored tree")
    else:
        row = stored.where((F.col("model_uri") == model_uri) & F.col("feature_names").isNotNull()).select("model_uri", "feature_names").limit(1).collect()
        if not row:
            raise ValueError(f"no run records the features of {model_uri}")
    if row[0]["feature_names"] is None:
        raise ValueError(f"no run records the features of {row[0]['model_uri']}")
    return row[0]["model_uri"], list(row[0]["feature_names"])


def load_stored_model(runs: DataFrame, nodes: DataFrame, model_uri: str | None = None) -> Tree | NodeTable:
    """The stored tree ``model_uri`` (default: the newest run's) with its run's feature order.

    Trees within :data:`MAX_NODES` come to the driver as a :class:`Tree` (one
    bounded collect); larger ones stay a :class:`NodeTable`. Rows that agree on
    (model_uri, id) are copies of one node.
    """
    uri, names = _run_of(runs, model_uri)
    one_tree = _one_tree(nodes, uri)
    rows = one_tree.limit(MAX_NODES + 1).collect()
    if len(rows) > MAX_NODES:
        return NodeTable(one_tree, names, uri)
    return Tree({int(r["id"]): _node_from_row(r) for r in rows}, names, uri)


def load_stored_tree(runs: DataFrame, nodes: DataFrame, model_uri: str | None = None) -> Tree:
    """The stored tree on the driver, whatever its size."""
    uri, names = _run_of(runs, model_uri)
    return tree_from_nodes(_one_tree(nodes, uri), names, uri)


def load_stored_trees(nodes: DataFrame, features: dict[str, tuple[str, list[str]]]) -> dict[str, Tree]:
    """Several stored trees on the driver, read together; ``features`` has the model_uri and feature order of each name."""
    wanted = nodes.sparkSession.createDataFrame([(uri,) for uri in {uri for uri, _ in features.values()}], "model_uri string")
    found: dict[str, dict[int, Node]] = {}
    for r in nodes.join(F.broadcast(wanted), "model_uri").dropDuplicates(["model_uri", "id"]).collect():
        found.setdefault(r["model_uri"], {})[int(r["id"])] = _node_from_row(r)
    return {name: Tree(found[uri], list(names), uri) for name, (uri, names) in features.items()}


def _one_tree(nodes: DataFrame, uri: str) -> DataFrame:
    return nodes.where(F.col("model_uri") == uri).dropDuplicates(["model_uri", "id"]).select(*[f.name for f in NODE_SCHEMA.fields])


def node_rows(tree: Tree) -> list[tuple]:
    return [
        (
            n.id,
            n.prediction,
            n.impurity,
            n.stats,
            n.raw_count,
            n.gain,
            n.left,
            n.right,
            (n.feature_index, n.values, n.num_categories),
        )
        for n in sorted(tree.nodes.values(), key=lambda n: n.id)
    ]


def tree_to_dataframe(spark: SparkSession, tree: Tree) -> DataFrame:
    """The tree as a node table with the stored-tree schema."""
    return spark.createDataFrame(node_rows(tree), NODE_SCHEMA)


def tree_with_names(spark: SparkSession, tree: Tree) -> DataFrame:
    """Node table with the split feature named and threshold/categories separated."""
    rows = []
    for n in sorted(tree.nodes.values(), key=lambda n: n.id):
        feature = None if n.is_leaf else tree.feature_of(n)
        threshold = n.threshold
        cats = sorted(n.values) if n.is_categorical else None
        rows.append((n.id, n.prediction, n.impurity, n.stats, n.raw_count, n.gain, n.left, n.right, feature, threshold, cats))
    schema = (
        "id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, gain double, "
        "leftChild int, rightChild int, feature string, threshold double, categories array<double>"
    )
    return spark.createDataFrame(rows, schema)


def tree_rules(spark: SparkSession, tree: Tree) -> DataFrame:
    """One readable rule per node: depth, test on a named feature, children, class and size."""
    rows = []
    for n in sorted(tree.nodes.values(), key=lambda n: n.id):
        if n.is_leaf:
            rows.append((n.id, tree.depth_of[n.id], True, None, None, None, None, None, None, n.prediction, n.raw_count))
        elif n.is_categorical:
            rows.append((n.id, tree.depth_of[n.id], False, tree.feature_of(n), "categorical", None, sorted(n.values), n.left, n.right, n.prediction, n.raw_count))
        else:
            rows.append((n.id, tree.depth_of[n.id], False, tree.feature_of(n), "continuous", n.threshold, None, n.left, n.right, n.prediction, n.raw_count))
    schema = (
        "node_id int, depth int, is_leaf boolean, feature string, kind string, threshold double, "
        "categories array<double>, left_child int, right_child int, prediction double, n_rows bigint"
    )
    return spark.createDataFrame(rows, schema)


def feature_importances(spark: SparkSession, tree: Tree) -> DataFrame:
    """Share of the total impurity reduction (gain x rows) of each feature, ranked.

    Rank 1 is the largest share; ties go by feature name, descending. Unused
    features are listed with 0, and all are 0 for a single-leaf tree.
    """
    raw = {name: 0.0 for name in tree.feature_names}
    for n in tree.nodes.values():
        if not n.is_leaf:
            raw[tree.feature_of(n)] += n.gain * n.raw_count
    total = sum(raw.values())
    shares = {k: (v / total if total > 0 else 0.0) for k, v in raw.items()}
    ordered = sorted(shares.items(), key=lambda kv: (kv[1], kv[0]), reverse=True)
    rows = [(name, imp, rank) for rank, (name, imp) in enumerate(ordered, start=1)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def prune_weighted(tree: Tree, min_impurity_decrease: float = 0.0, min_samples_split: int = 2) -> Tree:
    """Size-aware stopping applied top-down to a grown tree.

    A node keeps its split only if ``rawCount / N * gain >= min_impurity_decrease``
    (N the root's rows) and ``rawCount >= min_samples_split``; otherwise it
    becomes a leaf and its subtree is removed.
    """
    total = tree.root.raw_count
    keep: dict[int, Node] = {}
    stack = [0]
    while stack:
        n = tree.nodes[stack.pop()]
        if n.is_leaf:
            keep[n.id] = n
            continue
        weighted = (n.raw_count / total) * n.gain if total > 0 else 0.0
        if weighted >= min_impurity_decrease and n.raw_count >= min_samples_split:
            keep[n.id] = n
            stack += [n.left, n.right]
        else:
            keep[n.id] = replace(n, left=-1, right=-1, gain=-1.0, feature_index=-1, values=[], num_categories=-1)
    return Tree(keep, tree.feature_names, tree.model_uri)


def truncate(tree: Tree, max_depth: int, min_info_gain: float = 0.0) -> Tree:
    """The tree a depth- and gain-limited fit would grow, derived from a deeper fit.

    Greedy growth chooses each node's split from that node's rows alone, so a
    fit limited to ``max_depth`` (or to splits of gain >= ``min_info_gain``)
    is the deeper tree cut at that depth (or at the first weak split), followed
    by merging sibling leaves that predict the same class, as Spark ML does.
    """
    keep: dict[int, Node] = {}
    stack = [0]
    while stack:
        n = tree.nodes[stack.pop()]
        stop = n.is_leaf or tree.depth_of[n.id] >= max_depth or n.gain < min_info_gain
        if stop:
            keep[n.id] = replace(n, left=-1, right=-1, gain=-1.0, feature_index=-1, values=[], num_categories=-1) if not n.is_leaf else n
        else:
            keep[n.id] = n
            stack += [n.left, n.right]
    return merge_same_class_leaves(Tree(keep, tree.feature_names, tree.model_uri))


def merge_same_class_leaves(tree: Tree) -> Tree:
    """Collapse splits whose two children are leaves predicting the same class, bottom-up."""
    nodes = dict(tree.nodes)

    def visit(i: int) -> Node:
        n = nodes[i]
        if n.is_leaf:
            return n
        left, right = visit(n.left), visit(n.right)
        if left.is_leaf and right.is_leaf and left.prediction == right.prediction:
            for c in (n.left, n.right):
                nodes.pop(c, None)
            nodes[i] = replace(n, left=-1, right=-1, gain=-1.0, feature_index=-1, values=[], num_categories=-1)
        return nodes[i]

    visit(0)
    return Tree(nodes, tree.feature_names, tree.model_uri)


def gini(stats: list[float]) -> float:
    total = sum(stats)
    if total <= 0:
        return 0.0
    return 1.0 - sum((s / total) ** 2 for s in stats)


def entropy(stats: list[float]) -> float:
    total = sum(stats)
    if total <= 0:
        return 0.0
    return -sum((s / total) * math.log2(s / total) for s in stats if s > 0)
