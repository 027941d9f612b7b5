"""Growing a decision tree that keeps the best split of every node.

Every feature has a limited number of candidate splits, so the class counts per bin of a node's
rows are all that is needed to choose its split. Large nodes are split level by level: tasks count
their own rows, kept in a block per node, and the counts are summed. Small nodes are brought
together with one shuffle and grown to the end there, as in PLANET (Panda et al., 2009). The number
of passes over the rows thus follows from the size of the largest nodes, not from the size of the tree.

Rows are kept as bin numbers, in blocks of many rows. The flags of a group are read from the group's
code, so a row has twelve small numbers for 54 features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.operators.features import feature_value
from sylva.operators.trees import Node, Tree
from sylva.schema import FLAG_GROUPS, NUM_CLASS_SLOTS

# Nodes of up to a sixteenth of the rows, within these bounds, are grown to the end in one task; larger ones are
# split by all tasks together.
SUBTREE_ROWS = 2_000_000
FEW_ROWS = 50_000

# Counts (node, bin) that a task holds at a time for one column.
CELLS = 1_000_000

# Rows of a block, which a task counts at a time.
BLOCK = 250_000


def cut_points(values: np.ndarray, bins: int) -> np.ndarray:
    """Middles between neighbouring values: all, or those that part the values into about equal bins."""
    found, n = np.unique(values, return_counts=True)
    middles = (found[1:] + found[:-1]) / 2
    if len(middles) < bins:
        return middles
    up_to, stride, chosen = np.cumsum(n), len(values) / bins, []
    target = stride
    for i in range(len(middles)):
        if abs(up_to[i] - target) < abs(up_to[i + 1] - target):
            chosen.append(i)
            target += stride
    return middles[chosen]


def impurities(counts: np.ndarray, criterion: str) -> np.ndarray:
    """Impurity of class counts, whose first axis is the class."""
    n = np.maximum(counts.sum(axis=0), 1)
    out = np.full(n.shape, 1.0 if criterion == "gini" else 0.0)
    for count in counts:
        share = count / n
        out -= share * share if criterion == "gini" else share * (np.log(np.where(share > 0, share, 1.0)) / np.log(2.0))
    return out


def _best_candidates(left: np.ndarray, of: np.ndarray, total: np.ndarray, criterion: str) -> tuple[np.ndarray, np.ndarray]:
    """Each node's highest gain and its first candidate that has it.

    Candidates send the class counts ``left`` to the left and belong to the nodes ``of``, in ascending
    order; every node has at least one.
    """
    right = total[:, of] - left
    n_left, n_right = left.sum(axis=0), right.sum(axis=0)
    n = n_left + n_right
    gain = impurities(total, criterion)[of] - n_left / n * impurities(left, criterion) - n_right / n * impurities(right, criterion)
    gain[(n_left == 0) | (n_right == 0)] = -np.inf
    nodes = np.arange(total.shape[1])
    highest = np.maximum.reduceat(gain, np.searchsorted(of, nodes))
    hits = np.flatnonzero(gain == highest[of])
    return highest, hits[np.searchsorted(of[hits], nodes)]


@dataclass(frozen=True)
class Numbers:
    """A numeric feature, split at one of its cut points."""

    feature: int
    cuts: np.ndarray

    @property
    def n_bins(self) -> int:
        return len(self.cuts) + 1

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.cuts, values)

    def best(self, counts: np.ndarray, total: np.ndarray, criterion: str) -> tuple:
        of, last = np.nonzero(counts.any(axis=0))
        left = counts.cumsum(axis=2)[:, of, last]
        gain, at = _best_candidates(left, of, total, criterion)
        return gain, np.full(len(at), self.feature), np.arange(self.n_bins) <= last[at, None], left[:, at]

    def split_values(self, goes_left: np.ndarray) -> list[float]:
        return [float(self.cuts[np.count_nonzero(goes_left) - 1])]


@dataclass(frozen=True)
class Flags:
    """Features that are the flags of one group; ``codes`` holds the group's code for each, and other codes share a last bin."""

    features: np.ndarray
    codes: np.ndarray

    @property
    def n_bins(self) -> int:
        return len(self.codes) + 1

    def bins(self, values: np.ndarray) -> np.ndarray:
        order = np.argsort(self.codes)
        at = order[np.minimum(np.searchsorted(self.codes, values, sorter=order), len(order) - 1)]
        return np.where(self.codes[at] == values, at, len(self.codes))

    def best(self, counts: np.ndarray, total: np.ndarray, criterion: str) -> tuple:
        of, flag = np.nonzero(counts.any(axis=0))
        left = total[:, of] - np.where(flag < len(self.codes), counts[:, of, flag], 0)
        gain, at = _best_candidates(left, of, total, criterion)
        return gain, np.append(self.features, -1)[flag[at]], np.arange(self.n_bins) != flag[at, None], left[:, at]

    def split_values(self, goes_left: np.ndarray) -> list[float]:
        return [0.5]


@dataclass(frozen=True)
class Categories:
    """A categorical feature; ``codes`` holds the code of each of the ascending ``values``.

    With few categories all ways to part them are candidates. Else the categories are put in the
    order of the impurity of their rows, and cut once.
    """

    feature: int
    values: np.ndarray
    codes: np.ndarray
    max_bins: int

    @property
    def n_bins(self) -> int:
        return int(self.codes.max()) + 1

    def bins(self, values: np.ndarray) -> np.ndarray:
        return self.codes[np.searchsorted(self.values, values)]

    def best(self, counts: np.ndarray, total: np.ndarray, criterion: str) -> tuple:
        n_nodes, feature = total.shape[1], np.full(total.shape[1], self.feature)
        if 2 * (2 ** (self.n_bins - 1) - 1) <= self.max_bins:
            subsets = np.arange(1, max(2 ** (self.n_bins - 1), 2))[:, None] >> np.arange(self.n_bins) & 1
            left = (counts @ subsets.T).reshape(len(counts), -1)
            gain, at = _best_candidates(left, np.repeat(np.arange(n_nodes), len(subsets)), total, criterion)
            return gain, feature, subsets[at % len(subsets)] == 1, left[:, at]
        order = np.argsort(np.where(counts.any(axis=0), impurities(counts, criterion), np.inf), axis=1, kind="stable")
        ordered = np.take_along_axis(counts, order[None], axis=2)
        of, last = np.nonzero(ordered.any(axis=0))
        left = ordered.cumsum(axis=2)[:, of, last]
        gain, at = _best_candidates(left, of, total, criterion)
        return gain, feature, np.argsort(order, axis=1) <= last[at, None], left[:, at]

    def split_values(self, goes_left: np.ndarray) -> list[float]:
        return [float(code) for code in np.flatnonzero(goes_left)]


def _count(at: np.ndarray, y: np.ndarray, bins: np.ndarray, n_nodes: int, n_bins: int) -> np.ndarray:
    """Rows per (class, node, bin)."""
    cells = (y * n_nodes + at) * n_bins + bins
    return np.bincount(cells, minlength=NUM_CLASS_SLOTS * n_nodes * n_bins).reshape(NUM_CLASS_SLOTS, n_nodes, n_bins)


def _choose(counts: Iterator[np.ndarray], columns: list, criterion: str) -> tuple:
    """The best split of each node from its counts in every column: gain, feature, column, the bins sent left, class counts on the left and in all.

    Of equal gains the first feature's counts.
    """
    widest = max(c.n_bins for c in columns)
    for k, (column, found) in enumerate(zip(columns, counts, strict=True)):
        if k == 0:
            total = found.sum(axis=2)
            n = total.shape[1]
            gain, feature, source = np.full(n, -np.inf), np.zeros(n, int), np.zeros(n, int)
            goes_left, left = np.zeros((n, widest), bool), np.zeros_like(total)
        g, f, bins, in_left = column.best(found, total, criterion)
        better = (g > gain) | ((g == gain) & np.isfinite(g) & (f < feature))
        gain[better], feature[better], source[better], left[:, better] = g[better], f[better], k, in_left[:, better]
        goes_left[better] = False
        goes_left[better, : column.n_bins] = bins[better]
    return gain, feature, source, goes_left, left, total


_SPLITS = pa.schema(
    [("_h", pa.int64()), ("_f", pa.int32()), ("_s", pa.int32()), ("_v", pa.list_(pa.float64())), ("_b", pa.binary()), ("_g", pa.float64())]
    + [(f"{x}{c}", pa.int64()) for x in "ln" for c in range(NUM_CLASS_SLOTS)]
)
_SPLIT_COLUMNS = "_h bigint, _f int, _s int, _v array<double>, _b binary, _g double, " + ", ".join(f"{x}{c} bigint" for x in "ln" for c in range(NUM_CLASS_SLOTS))


def _split_table(nodes: np.ndarray, chosen: tuple, keep: np.ndarray, columns: list, with_bins: bool) -> pa.Table:
    """The splits of the nodes ``keep``; ``_b`` has the bins sent left if other tasks need them to move their rows."""
    gain, feature, source, goes_left, left, total = (x[..., keep] if x.shape[0] == NUM_CLASS_SLOTS and x.ndim == 2 and k > 3 else x[keep] for k, x in enumerate(chosen))
    values = [columns[s].split_values(bins) for s, bins in zip(source, goes_left, strict=True)]
    bins = [row.tobytes() if with_bins else None for row in goes_left]
    arrays = [nodes[keep], feature.astype(np.int32), source.astype(np.int32), values, bins, gain, *left, *total]
    return pa.table([pa.array(x, field.type) for x, field in zip(arrays, _SPLITS, strict=True)], schema=_SPLITS)


def _unpacked(block: pa.Scalar, n_columns: int) -> np.ndarray:
    """The rows of a block: their classes, and below them their bins in every column."""
    return np.frombuffer(block.as_buffer(), np.int16).reshape(1 + n_columns, -1)


def _piece(node: int, rows: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array([node]), pa.array([rows.tobytes()], pa.binary())], ["_h", "block"])


def _pieces(batches: Iterator[pa.RecordBatch], n_columns: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each block with the node of its rows."""
    return ((node, _unpacked(block, n_columns)) for batch in batches for node, block in zip(batch["_h"].to_pylist(), batch["block"], strict=True))


def _coded(columns: list):
    """Blocks of rows of the root, each row as its class and its bin in every column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            if any(c.null_count for c in batch.columns):
                raise ValueError("a training row lacks its class or the value of a feature")
            y, *values = (c.to_numpy() for c in batch.columns)
            held.append(np.array([y, *(column.bins(x) for column, x in zip(columns, values, strict=True))], np.int16))
            if sum(x.shape[1] for x in held) >= BLOCK:
                yield _piece(1, np.concatenate(held, axis=1))
                held = []
        if held:
            yield _piece(1, np.concatenate(held, axis=1))

    return run


def _node_counts(columns: list):
    """One row per node for each task: the counts of its rows in all columns, one after another."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for node, (y, *bins) in _pieces(batches, len(columns)):
            counts = [np.bincount(y.astype(int) * c.n_bins + x, minlength=NUM_CLASS_SLOTS * c.n_bins) for c, x in zip(columns, bins, strict=True)]
            sums[node] = sums.get(node, 0) + np.concatenate(counts)
        for node, counts in sums.items():
            yield pa.record_batch([pa.array([node]), pa.array([counts.tobytes()], pa.binary())], ["_h", "counts"])

    return run


def _node_split(columns: list, criterion: str, least: float):
    """The best split of the node whose counts are given."""

    def run(parts: pa.Table) -> pa.Table:
        counts = sum(np.frombuffer(x.as_buffer(), np.int64) for x in parts["counts"])
        bounds = np.cumsum([NUM_CLASS_SLOTS * c.n_bins for c in columns])[:-1]
        chosen = _choose((x.reshape(NUM_CLASS_SLOTS, 1, -1) for x in np.split(counts, bounds)), columns, criterion)
        return _split_table(parts["_h"].to_numpy()[:1], chosen, np.flatnonzero((chosen[0] > 0) & (chosen[0] >= least)), columns, True)

    return run


def _moved(splits: dict[int, tuple[int, np.ndarray]], leaves: set[int], n_columns: int):
    """The blocks after the ``splits`` (node to its column and the bins sent left): one for each child, none for leaves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, rows in _pieces(batches, n_columns):
            parts = [(node, rows)]
            if node in splits:
                source, goes_left = splits[node]
                left = goes_left[rows[1 + source]]
                parts = [(2 * node, rows[:, left]), (2 * node + 1, rows[:, ~left])]
            for child, part in parts:
                if child not in leaves and part.shape[1]:
                    yield _piece(child, part)

    return run


def _subtree(columns: list, criterion: str, max_depth: int, least: float):
    """Grow the subtree of the node whose rows are given; one row per split."""

    def run(blocks: pa.Table) -> pa.Table:
        rows = np.concatenate([_unpacked(x, len(columns)) for x in blocks["block"]], axis=1)
        y, bins = rows[0].astype(int), rows[1:]
        h = np.full(len(y), blocks["_h"][0].as_py())
        step = max(1, CELLS // max(c.n_bins for c in columns))
        out = [_SPLITS.empty_table()]
        while len(h) and int(h[0]).bit_length() <= max_depth:
            nodes, at = np.unique(h, return_inverse=True)
            order = np.argsort(at, kind="stable")
            h, y, bins, at = h[order], y[order], bins[:, order], at[order]
            moved = []
            for first in range(0, len(nodes), step):
                some = nodes[first : first + step]
                part = slice(*np.searchsorted(at, [first, first + len(some)]))
                here = at[part] - first
                counts = (_count(here, y[part], x, len(some), c.n_bins) for x, c in zip(bins[:, part], columns, strict=True))
                chosen = _choose(counts, columns, criterion)
                gain, _, source, goes_left, *_ = chosen
                split = (gain > 0) & (gain >= least)
                out.append(_split_table(some, chosen, np.flatnonzero(split), columns, False))
                right = ~goes_left[here, bins[source[here], np.arange(len(at))[part]]]
                moved.append(np.where(split[here], 2 * h[part] + right, 0))
            h = np.concatenate(moved)
            stays = h > 0
            h, y, bins = h[stays], y[stays], bins[:, stays]
        return pa.concat_tables(out)

    return run


def _columns(rows: DataFrame, features: list[str], categorical: dict[str, dict[float, int]]) -> dict[str, tuple[Column, list[int]]]:
    """The columns that the features are read from, with the places of these features."""
    found: dict[str, tuple[Column, list[int]]] = {}
    for place, name in enumerate(features):
        group = next((g for g, flags in FLAG_GROUPS.items() if name in flags and name not in rows.columns and g in rows.columns), None)
        column = group if group and group not in categorical and group not in features else name
        found.setdefault(column, (feature_value(rows.columns, column), []))[1].append(place)
    return found


def grow_best_tree(
    rows: DataFrame,
    features: list[str],
    *,
    label: str = "label",
    categorical: dict[str, dict[float, int]] | None = None,
    max_depth: int = 5,
    max_bins: int = 32,
    criterion: str = "gini",
    min_info_gain: float = 0.0,
    seed: int = 42,
) -> Tree:
    """Grow a tree on ``rows``, keeping each node's best split among up to ``max_bins`` bins per feature.

    Cut points come from all values of up to max_bins^2 (at least 10,000) rows, else from a sample of
    that many. Sibling leaves of the same class are merged. Splits of categorical features list codes.
    """
    categorical = categorical or {}
    sources = _columns(rows, features, categorical)
    values = rows.select(F.col(label).cast("double").alias("_y"), *[column.alias(f"c{k}") for k, (column, _) in enumerate(sources.values())])
    root = np.zeros(NUM_CLASS_SLOTS, np.int64)
    for r in rows.groupBy(F.col(label).cast("int").alias("y")).count().collect():
        root[r["y"]] = r["count"]
    n_rows = int(root.sum())
    enough = max(max_bins**2, 10_000)
    sample = (values if n_rows <= enough else values.sample(enough / n_rows, seed)).drop("_y").toArrow()
    columns: list = []
    for k, (name, (_, places)) in enumerate(sources.items()):
        if name in categorical:
            known = sorted(categorical[name].items())
            columns.append(Categories(places[0], np.array([v for v, _ in known]), np.array([c for _, c in known]), min(max_bins, n_rows)))
        elif name in FLAG_GROUPS and name not in features:
            columns.append(Flags(np.array(places), np.array([float(FLAG_GROUPS[name].index(features[p])) for p in places])))
        else:
            columns.append(Numbers(places[0], cut_points(sample[f"c{k}"].drop_null().to_numpy(), min(max_bins, max(n_rows, 1)))))

    blocks = "_h bigint, block binary"
    current = values.mapInArrow(_coded(columns), blocks).persist(StorageLevel.MEMORY_AND_DISK)
    before = None
    try:
        most = min(SUBTREE_ROWS, max(FEW_ROWS, n_rows // 16))
        found: list[pa.Table] = []
        large = np.array([1] if n_rows > most else [], np.int64)
        for _ in range(max_depth):
            if not len(large):
                break
            counts = current.where(F.col("_h").isin(large.tolist())).mapInArrow(_node_counts(columns), "_h bigint, counts binary")
            splits = counts.groupBy("_h").applyInArrow(_node_split(columns, criterion, min_info_gain), _SPLIT_COLUMNS).toArrow().sort_by("_h")
            if before is not None:
                before.unpersist()
            found.append(splits)
            nodes = splits["_h"].to_numpy()
            left, total = (np.array([splits[f"{x}{c}"].to_numpy() for c in range(NUM_CLASS_SLOTS)]) for x in "ln")
            children = np.concatenate([2 * nodes, 2 * nodes + 1])
            stats = np.concatenate([left, total - left], axis=1)
            pure = np.count_nonzero(stats, axis=0) == 1
            leaves = {*np.setdiff1d(large, nodes).tolist(), *children[pure].tolist()}
            large = children[~pure & (stats.sum(axis=0) > most)]
            moves = {node: (source, np.frombuffer(bins, bool)) for node, source, bins in zip(*(splits[name].to_pylist() for name in ("_h", "_s", "_b")), strict=True)}
            before, current = current, current.mapInArrow(_moved(moves, leaves, len(columns)), blocks).persist(StorageLevel.MEMORY_AND_DISK)
        small = current.where(F.col("_h") < 2**max_depth)
        found.append(small.groupBy("_h").applyInArrow(_subtree(columns, criterion, max_depth, min_info_gain), _SPLIT_COLUMNS).toArrow())
    finally:
        for x in (before, current):
            if x is not None:
                x.unpersist()
    n_categories = {features.index(name): max(codes.values()) + 1 for name, codes in categorical.items() if name in features}
    return _to_tree(root, pa.concat_tables(found), features, n_categories, criterion)


def _to_tree(root: np.ndarray, splits: pa.Table, features: list[str], n_categories: dict[int, int], criterion: str) -> Tree:
    """The tree of the ``splits`` with nodes numbered in pre-order, sibling leaves of one class merged."""
    splits = splits.sort_by("_h")
    parents = splits["_h"].to_numpy()
    left, total = (np.array([splits[f"{x}{c}"].to_numpy() for c in range(NUM_CLASS_SLOTS)]) for x in "ln")
    heap = np.concatenate([[1], 2 * parents, 2 * parents + 1])
    order = np.argsort(heap)
    heap, stats = heap[order], np.concatenate([root[:, None], left, total - left], axis=1)[:, order]
    prediction, impurity = stats.argmax(axis=0), impurities(stats, criterion)
    split = np.full(len(heap), -1)
    split[np.searchsorted(heap, parents)] = np.arange(len(parents))
    first = np.searchsorted(heap, 2 * heap)  # the left child; the right one is next to it
    depth = np.frexp(heap.astype(float))[1]
    size = np.ones(len(heap), int)
    levels = [np.flatnonzero(depth == d) for d in range(1, depth.max() + 1)]
    for level in reversed(levels):
        inner = level[split[level] >= 0]
        a, b = first[inner], first[inner] + 1
        same = (split[a] < 0) & (split[b] < 0) & (prediction[a] == prediction[b])
        size[inner] = np.where(same, 1, 1 + size[a] + size[b])
        split[inner[same]] = -1
    number = np.full(len(heap), -1)
    number[0] = 0
    for level in levels:
        inner = level[(split[level] >= 0) & (number[level] >= 0)]
        number[first[inner]] = number[inner] + 1
        number[first[inner] + 1] = number[inner] + 1 + size[first[inner]]
    feature, gain, values = splits["_f"].to_pylist(), splits["_g"].to_pylist(), splits["_v"].to_pylist()
    nodes: dict[int, Node] = {}
    kept = np.flatnonzero(number >= 0)
    for i in kept[np.argsort(number[kept])].tolist():
        k, me, counts = int(split[i]), int(number[i]), stats[:, i]
        inner = (gain[k], int(number[first[i]]), int(number[first[i] + 1]), feature[k], values[k], n_categories.get(feature[k], -1)) if k >= 0 else (-1.0, -1, -1, -1, [], -1)
        nodes[me] = Node(me, float(prediction[i]), float(impurity[i]), counts.astype(float).tolist(), int(counts.sum()), *inner)
    return Tree(nodes, list(features))
