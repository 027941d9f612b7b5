"""Hyperparameter search for decision trees: grid, k-fold, single trials, adaptive search.

Nested settings share one fit. Greedy growth chooses a node's split from the
node's own rows, so the tree grown with a smaller depth limit, a larger
minimum gain or a size-aware stopping rule is the deepest tree cut back by
that rule (``trees.truncate`` / ``trees.prune_weighted``). A search therefore
grows one deep tree per setting of the parameters that change the splits
themselves (bins, impurity, splitter) and derives every other setting from it.

Scoring many derived trees is cheap too: the validation rows are routed once
through the deep tree and counted per (reached node, label) -- an aggregate
no larger than the tree times the classes. A derived tree's prediction for a
node is the prediction of the node's first ancestor that is a leaf in it, so
every derived tree's confusion matrix follows from that small aggregate.
"""

from __future__ import annotations

import itertools
import math
import random
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.functions.routing import route
from sylva.operators.random_splits import grow_random_tree
from sylva.operators.trees import Tree, prune_weighted, truncate
from sylva.operators.training import fit_tree, known_categories, training_frame
from sylva.schema import CLASSES, NUM_CLASS_SLOTS

# The 16-point grid: maxDepth x maxBins x impurity x minInfoGain, last fastest.
GRID_DEPTHS = (1, 20)
GRID_BINS = (40, 300)
GRID_IMPURITIES = ("gini", "entropy")
GRID_GAINS = (0.0, 0.05)

# The adaptive search space: 20 x 2 x 11 x 2 = 880 settings.
SPACE_DEPTHS = tuple(range(1, 21))
SPACE_SPLITTERS = ("best", "random")
SPACE_DECREASES = tuple(round(0.01 * i, 2) for i in range(11))
SPACE_CRITERIA = ("gini", "entropy")

# An adaptive search begins with this many settings, of trees no deeper than this.
ROUND = 20
SHALLOW = 5


def grid_settings() -> list[dict]:
    return [
        {"max_depth": d, "max_bins": b, "impurity": i, "min_info_gain": g}
        for d, b, i, g in itertools.product(GRID_DEPTHS, GRID_BINS, GRID_IMPURITIES, GRID_GAINS)
    ]


def space_settings() -> list[dict]:
    return [
        {"max_depth": d, "splitter": s, "min_impurity_decrease": m, "criterion": c}
        for d, s, m, c in itertools.product(SPACE_DEPTHS, SPACE_SPLITTERS, SPACE_DECREASES, SPACE_CRITERIA)
    ]


# ---------------------------------------------------------------- scoring


def pair_metrics(pairs: dict[tuple[float, float], int], classes: list[float] = CLASSES) -> dict:
    """Accuracy, weighted F1 and macro F1 of a small (label, prediction) -> count table."""
    n_rows = sum(pairs.values())
    n = {c: 0 for c in classes}
    q = {c: 0 for c in classes}
    tp = {c: 0 for c in classes}
    for (lab, pred), k in pairs.items():
        if lab in n:
            n[lab] += k
        if pred in q:
            q[pred] += k
        if lab == pred and lab in tp:
            tp[lab] += k
    f1 = {c: (2 * tp[c] / (n[c] + q[c]) if n[c] + q[c] > 0 else 0.0) for c in classes}
    support = sum(n.values())
    return {
        "n_rows": n_rows,
        "accuracy": (sum(tp.values()) / n_rows) if n_rows else None,
        "f1_weighted": (sum(n[c] * f1[c] for c in classes) / support) if support else None,
        "f1_macro": sum(f1.values()) / len(classes),
    }


def node_label_counts(rows: DataFrame, tree: Tree, label: str = "label") -> list[tuple[int, float, int]]:
    """(reached node, label, rows) of ``rows`` routed through ``tree``; tree-sized."""
    routed = route(rows, tree)
    agg = routed.groupBy(F.col("_t_node").alias("node"), F.col(label).cast("double").alias("label")).count()
    return [(int(r["node"]), float(r["label"]), int(r["count"])) for r in agg.collect()]


def derived_prediction(full: Tree, derived: Tree) -> dict[int, float | None]:
    """For each node of ``full``: the prediction ``derived`` gives rows that reach it."""
    out: dict[int, float | None] = {}
    parent = full.parent_of()
    for i in sorted(full.nodes):
        p = parent.get(i)
        if p is not None and out.get(p) is not None:
            out[i] = out[p]
            continue
        n = derived.nodes.get(i)
        out[i] = n.prediction if (n is not None and n.is_leaf) else None
    return out


def score_derived(counts: list[tuple[int, float, int]], full: Tree, derived: Tree) -> dict:
    mapping = derived_prediction(full, derived)
    pairs: dict[tuple[float, float], int] = {}
    for node, lab, k in counts:
        pred = mapping.get(node)
        if pred is not None:
            pairs[(lab, pred)] = pairs.get((lab, pred), 0) + k
    return pair_metrics(pairs)


def score_settings(counts: list[tuple[int, float, int]], full: Tree, settings: list[dict]) -> list[dict]:
    """The scores of :func:`score_derived` for the tree of each search setting, without building these trees.

    A setting's tree ends at the first node on a path that is a leaf, lies at the depth limit or
    has too small a row-weighted gain; all rows that reach the node, or nodes below it, get its class.
    """
    ids = np.array(sorted(full.nodes))
    nodes = [full.nodes[i] for i in ids.tolist()]
    depth = np.array([full.depth_of[n.id] for n in nodes])
    prediction = np.array([n.prediction for n in nodes], int)
    total = full.root.raw_count
    worth = np.array([-math.inf if n.is_leaf else n.raw_count / total * n.gain for n in nodes])
    above = full.parent_of()
    parent = np.searchsorted(ids, [above.get(n.id, n.id) for n in nodes])
    rows = np.zeros((len(ids), NUM_CLASS_SLOTS), np.int64)
    for node, label, n in counts:
        rows[np.searchsorted(ids, node), int(label)] += n
    levels = [np.flatnonzero(depth == d) for d in range(1, full.max_depth + 1)]
    for level in reversed(levels):
        np.add.at(rows, parent[level], rows[level])
    least = np.full(len(ids), math.inf)  # the smallest worth on the way to a node
    for level in levels:
        least[level] = np.minimum(least[parent[level]], worth[parent[level]])
    out = []
    for s in settings:
        limit, decrease = s["max_depth"], s["min_impurity_decrease"]
        ends = np.flatnonzero((least >= decrease) & (depth <= limit) & ((worth < decrease) | (depth == limit)))
        found = np.zeros((NUM_CLASS_SLOTS, NUM_CLASS_SLOTS), np.int64)
        np.add.at(found, prediction[ends], rows[ends])
        out.append(pair_metrics({(float(label), float(c)): int(found[c, label]) for c, label in zip(*np.nonzero(found), strict=True)}))
    return out


def all_metrics(counts: list[tuple[int, float, int]], full: Tree, derived: Tree, tpr_label: float) -> dict[str, float]:
    """Every metric of ``derived`` from the rows counted per node of ``full``, log loss included."""
    leaf_of: dict[int, int] = {}
    parent = full.parent_of()
    for i in sorted(full.nodes):
        leaf_of[i] = leaf_of[parent[i]] if parent.get(i) in leaf_of else i
        if i in derived.nodes and not derived.nodes[i].is_leaf:
            del leaf_of[i]
    pairs: dict[tuple[float, float], int] = {}
    loss = 0.0
    for node, label, n in counts:
        if node not in leaf_of:  # a needed value was missing
            continue
        leaf = derived.nodes[leaf_of[node]]
        pairs[label, leaf.prediction] = pairs.get((label, leaf.prediction), 0) + n
        loss -= n * math.log(max(leaf.stats[int(label)] / leaf.raw_count, 1e-15))
    m = pair_metrics(pairs)
    n_label = sum(n for (label, _), n in pairs.items() if label == tpr_label)
    return {
        "f1_weighted": m["f1_weighted"],
        "f1_macro": m["f1_macro"],
        "accuracy": m["accuracy"],
        "hamming_loss": 1 - m["accuracy"],
        "log_loss": loss / m["n_rows"],
        "tpr_by_label": pairs.get((tpr_label, tpr_label), 0) / n_label if n_label else 0.0,
    }


# ---------------------------------------------------------------- grid search


@dataclass
class Trial:
    trial_id: int
    params: dict
    score: float


def _fit_grid_family(fit_rows, features, categorical, bins, impurity, seed) -> Tree:
    return fit_tree(fit_rows, features, categorical=categorical, max_depth=max(GRID_DEPTHS), max_bins=bins, impurity=impurity, seed=seed)


def grid_search(
    fit_rows: DataFrame,
    validation_rows: DataFrame,
    features: list[str],
    *,
    categorical: dict | None = None,
    metric: str = "f1_weighted",
    seed: int = 42,
    parallelism: int = 4,
) -> list[Trial]:
    """Score all 16 grid settings: four deep fits (bins x impurity), the rest derived."""
    families = list(itertools.product(GRID_BINS, GRID_IMPURITIES))
    val = validation_rows.where(known_categories(validation_rows, categorical)).persist(StorageLevel.MEMORY_AND_DISK)

    def run(family):
        bins, impurity = family
        full = _fit_grid_family(fit_rows, features, categorical, bins, impurity, seed)
        return family, full, node_label_counts(val, full)

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            fitted = {fam: (full, counts) for fam, full, counts in pool.map(run, families)}
    finally:
        val.unpersist()
    trials = []
    for i, s in enumerate(grid_settings()):
        full, counts = fitted[(s["max_bins"], s["impurity"])]
        derived = truncate(full, s["max_depth"], s["min_info_gain"])
        trials.append(Trial(i, s, score_derived(counts, full, derived)[metric]))
    return trials


def best_trial(trials: list[Trial]) -> Trial:
    """Highest score; ties go to the earliest trial."""
    return max(trials, key=lambda t: (t.score if t.score is not None else -math.inf, -t.trial_id))


# ---------------------------------------------------------------- cross-validation


def cross_validate(rows_with_folds: DataFrame, features: list[str], k: int, *, seed: int = 42, parallelism: int = 4) -> list[dict]:
    """Mean validation weighted F1 of each grid setting over ``k`` folds (column ``fold``)."""
    per_fold = []
    for fold in range(k):
        fit_rows = rows_with_folds.where(F.col("fold") != fold)
        val_rows = rows_with_folds.where(F.col("fold") == fold)
        per_fold.append(grid_search(fit_rows, val_rows, features, seed=seed, parallelism=parallelism))
    out = []
    for i, s in enumerate(grid_settings()):
        scores = [fold_trials[i].score or 0.0 for fold_trials in per_fold]
        out.append({**s, "trial_id": i, "mean_f1": sum(scores) / k})
    return out


# ---------------------------------------------------------------- single trials and adaptive search


def grow_full(train_rows: DataFrame, features: list[str], splitter: str, criterion: str, seed: int = 42, max_depth: int = 20) -> Tree:
    """The deepest tree of one (splitter, criterion) family."""
    if splitter == "best":
        return fit_tree(train_rows, features, max_depth=max_depth, max_bins=32, impurity=criterion, seed=seed)
    frame = training_frame(train_rows, features, "label")
    from pyspark.ml.functions import vector_to_array

    rows = frame.select("label", vector_to_array("features").alias("_x")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return grow_random_tree(rows, features, max_depth=max_depth, criterion=criterion, seed=seed)
    finally:
        rows.unpersist()


def setting_tree(full: Tree, setting: dict) -> Tree:
    """The tree of one search setting, derived from its family's deep tree."""
    return prune_weighted(truncate(full, setting["max_depth"]), setting["min_impurity_decrease"])


class SettingScorer:
    """Scores search settings by dev macro F1, growing a tree only where a setting needs it.

    All settings of a (splitter, criterion) family are cuts of one tree, which is grown again, to the
    full depth of the space, when a setting first asks for more than the shallow one has.
    """

    def __init__(self, train: DataFrame, dev: DataFrame, features: list[str], *, seed: int = 42, parallelism: int = 4, whole_space: bool = False) -> None:
        self.rows, self.features, self.seed, self.parallelism = (train, dev), features, seed, parallelism
        self.shallow = max(SPACE_DEPTHS) if whole_space else SHALLOW
        self.grown: dict[tuple[str, str], tuple[int, Tree, list]] = {}

    def _grow(self, family: tuple[str, str], depth: int) -> None:
        train, dev = self.rows
        tree = grow_full(train, self.features, *family, self.seed, depth)
        self.grown[family] = depth, tree, node_label_counts(dev, tree, "label")

    def __call__(self, settings: list[dict]) -> list[dict]:
        asked: dict[tuple[str, str], int] = {}
        for s in settings:
            family = s["splitter"], s["criterion"]
            asked[family] = max(asked.get(family, 0), s["max_depth"])
        steps = {family: self.shallow if depth <= self.shallow else max(SPACE_DEPTHS) for family, depth in asked.items()}
        missing = [(family, depth) for family, depth in sorted(steps.items()) if self.grown.get(family, (0,))[0] < depth]
        with ThreadPoolExecutor(max_workers=max(1, self.parallelism)) as pool:
            list(pool.map(lambda x: self._grow(*x), missing))
        scored: dict[tuple, dict] = {}
        for family in asked:
            _, full, counts = self.grown[family]
            own = [s for s in settings if (s["splitter"], s["criterion"]) == family]
            scored |= {encode(s): m for s, m in zip(own, score_settings(counts, full, own), strict=True)}
        return [{**s, "n_dev": scored[encode(s)]["n_rows"], "f1_macro": scored[encode(s)]["f1_macro"]} for s in settings]


def encode(s: dict) -> tuple:
    """A setting as a tuple in the order of the space's dimensions."""
    return (s["max_depth"], s["splitter"], s["min_impurity_decrease"], s["criterion"])


def next_settings(tried: dict[tuple, float], seed: int = 42, gamma: float = 0.25) -> list[tuple]:
    """The settings to try after ``tried`` (setting to score, in order of trial); none when all were tried.

    A search opens with random settings among shallow trees, which are cheap to grow. Later rounds
    follow a tree-structured Parzen estimator (Bergstra et al., 2011): the trials so far are split
    into the best ``gamma`` share and the rest, and the untried settings with the highest ratio of
    smoothed frequencies in the two, multiplied over the four dimensions, are next. In numeric
    dimensions a trial counts half as much with every step away from it. A round has as many settings as the
    first one, or a quarter of those tried, so the estimator learns from new scores throughout.
    """
    space = [encode(s) for s in space_settings()]
    if not tried:
        return random.Random(seed).sample([x for x in space if x[0] <= SHALLOW], ROUND)
    dims = [SPACE_DEPTHS, SPACE_SPLITTERS, SPACE_DECREASES, SPACE_CRITERIA]
    ranked = sorted(tried, key=lambda x: -tried[x])
    n_good = math.ceil(gamma * len(ranked))

    def frequencies(points: list[tuple]) -> list[dict]:
        out = []
        for d, values in enumerate(dims):
            hits = [sum(p[d] == v for p in points) for v in values]
            if d in (0, 2):
                hits = [sum(x * 0.5 ** abs(i - j) for j, x in enumerate(hits)) for i in range(len(hits))]
            out.append({v: (1 + x) / (sum(hits) + len(values)) for v, x in zip(values, hits, strict=True)})
        return out

    good, rest = frequencies(ranked[:n_good]), frequencies(ranked[n_good:])
    promise = lambda x: math.prod(g[v] / r[v] for g, r, v in zip(good, rest, x, strict=True))
    return sorted((x for x in space if x not in tried), key=lambda x: -promise(x))[: max(ROUND, len(tried) // 4)]


def adaptive_search(score: Callable[[list[tuple]], dict[tuple, float]], budget: int, seed: int = 42) -> dict[tuple, float]:
    """Up to ``budget`` settings and their scores, in order of trial; only settings that are tried are scored.

    A smaller budget gives the first trials of a larger one.
    """
    tried: dict[tuple, float] = {}
    while len(tried) < budget and (proposed := next_settings(tried, seed)[: budget - len(tried)]):
        found = score(proposed)
        tried |= {x: found[x] for x in proposed}
    return tried
