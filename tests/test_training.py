"""Trees grown on the small tables keep the laws of a greedy tree; derived trees equal direct fits."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sylva.functions.routing import predict, route
from sylva.operators import best_splits, training, trees, tuning
from sylva.operators.training import fit_tree, to_category_codes
from sylva.plans import stored_trees
from sylva.plans.common import stratified_split_table
from sylva.schema import COLLAPSED_FEATURES, ONEHOT_FEATURES


@pytest.fixture(scope="module")
def train(spark, small):
    return stratified_split_table(spark, small).where(F.col("split") == "train").cache()


def shape(tree: trees.Tree, i: int = 0):
    """The tree as nested tuples of splits and leaf counts, independent of node numbering."""
    n = tree.nodes[i]
    if n.is_leaf:
        return (n.prediction, tuple(n.stats))
    return (n.feature_index, tuple(n.values), shape(tree, n.left), shape(tree, n.right))


def check_laws(tree: trees.Tree, n_rows: int, impurity: str = "gini"):
    imp = trees.gini if impurity == "gini" else trees.entropy
    assert tree.root.raw_count == n_rows
    for n in tree.nodes.values():
        assert len(n.stats) == 8 and n.stats[0] == 0
        assert sum(n.stats) == pytest.approx(n.raw_count)
        assert n.impurity == pytest.approx(imp(n.stats), abs=1e-9)
        best = max(range(1, 8), key=lambda c: (n.stats[c], -c))
        assert n.prediction == float(best)
        if n.is_leaf:
            assert n.left == n.right == -1 and n.gain == -1
        else:
            left, right = tree.nodes[n.left], tree.nodes[n.right]
            assert [a + b for a, b in zip(left.stats, right.stats)] == pytest.approx(n.stats)
            weighted = (left.raw_count * left.impurity + right.raw_count * right.impurity) / n.raw_count
            assert n.gain == pytest.approx(n.impurity - weighted, abs=1e-9)
    ids = sorted(tree.nodes)
    assert ids == list(range(len(ids)))


def test_spark_tree_laws_and_routing(spark, train):
    tree = fit_tree(train, ONEHOT_FEATURES, max_depth=4, impurity="gini")
    n = train.count()
    check_laws(tree, n)
    assert tree.max_depth <= 4
    leaf_counts = {r["_t_leaf"]: r["count"] for r in route(train, tree).groupBy("_t_leaf").count().collect()}
    for leaf, c in leaf_counts.items():
        assert tree.nodes[leaf].raw_count == c


@pytest.mark.parametrize("impurity", ["gini", "entropy"])
def test_cut_deep_tree_equals_direct_fit(spark, train, impurity):
    deep = fit_tree(train, ONEHOT_FEATURES, max_depth=12, impurity=impurity)
    for depth, gain in [(1, 0.0), (3, 0.0), (3, 0.05)]:
        direct = fit_tree(train, ONEHOT_FEATURES, max_depth=depth, impurity=impurity, min_info_gain=gain)
        cut = trees.truncate(deep, depth, gain)
        a = {r["sample_id"]: r["prediction"] for r in predict(train, direct).collect()}
        b = {r["sample_id"]: r["prediction"] for r in predict(train, cut).collect()}
        assert a == b
        assert shape(direct) == shape(cut)


@pytest.mark.parametrize("features", [ONEHOT_FEATURES, COLLAPSED_FEATURES])
def test_deep_trees_have_the_splits_that_spark_ml_chooses(spark, train, monkeypatch, features):
    codes = {"wilderness": {float(c): c for c in range(4)}, "soil": {float(c): c for c in range(40)}} if features == COLLAPSED_FEATURES else None
    fit = lambda: fit_tree(train, features, categorical=codes, max_depth=6, max_bins=40)
    whole = fit()
    check_laws(whole, train.count())
    monkeypatch.setattr(best_splits, "SUBTREE_ROWS", 400)  # large nodes are split by all tasks
    monkeypatch.setattr(best_splits, "BLOCK", 500)
    assert trees.node_rows(fit()) == trees.node_rows(whole)
    monkeypatch.setattr(training, "SHALLOW", 6)
    assert shape(fit()) == shape(whole)


def test_rows_of_leaves_leave_the_passes_over_large_nodes():
    rows = np.array([[1, 1, 2, 2, 2], [0, 1, 2, 0, 2]], np.int16)  # classes, and bins of one column
    blocks = [best_splits._piece(node, rows) for node in (4, 5, 6)]
    moved = best_splits._moved({4: (0, np.array([True, False, False]))}, {5, 9}, 1)(iter(blocks))
    left = [(node, part.tolist()) for node, part in best_splits._pieces(moved, 1)]
    assert left == [(8, [[1, 2], [0, 0]]), (6, rows.tolist())]


def test_scores_from_node_counts_equal_direct_scoring(spark, train):
    deep = fit_tree(train, ONEHOT_FEATURES, max_depth=8)
    counts = tuning.node_label_counts(train, deep)
    for setting in ({"max_depth": 2, "min_impurity_decrease": 0.0}, {"max_depth": 8, "min_impurity_decrease": 0.01}):
        derived = tuning.setting_tree(deep, setting)
        fast = tuning.score_derived(counts, deep, derived)
        from sylva.operators import metrics

        slow = metrics.evaluate(predict(train, derived))
        assert fast["f1_macro"] == pytest.approx(slow["f1_macro"])
        assert fast["f1_weighted"] == pytest.approx(slow["f1_weighted"])


def test_scores_of_settings_equal_those_of_their_trees(spark, train):
    deep = fit_tree(train, ONEHOT_FEATURES, max_depth=8)
    counts = tuning.node_label_counts(train, deep) + [(0, 1.0, 3)]  # three rows that lack the first value
    settings = [s for s in tuning.space_settings() if s["splitter"] == "best"]
    assert tuning.score_settings(counts, deep, settings) == [tuning.score_derived(counts, deep, tuning.setting_tree(deep, s)) for s in settings]


def test_model_roundtrip_keeps_nodes(spark, small):
    tree = stored_trees.stored_tree(spark, small)
    folder = stored_trees.model_folder(spark, small, tree.model_uri)
    # a save that stopped before it was finished
    spark.range(1).write.parquet(os.path.join(folder, "0", "nodes"))
    for _ in range(2):
        back = stored_trees.model_roundtrip(spark, small)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, trees.tree_to_dataframe(spark, tree).collect()))
    assert len(os.listdir(folder.removeprefix("file:"))) == 2 and tree.model_uri.split("/")[1] in folder.split("/")


def test_categories_are_given_as_codes(spark):
    # soil types 1 and 2 are missing, so that codes and types differ
    rows = spark.createDataFrame([(float(3 + i % 4), float(i % 4 in (1, 3))) for i in range(80)], "soil double, label double")
    codes = {"soil": {float(3 + code): code for code in range(4)}}
    tree = to_category_codes(fit_tree(rows, ["soil"], categorical=codes, max_depth=1), codes)
    assert tree.nodes[0].values in ([0, 2], [1, 3])


def test_many_training_rows_are_spread_over_tasks(spark, train, monkeypatch):
    monkeypatch.setattr(training, "TASK_ROWS", 100)
    few = training.spread(train.coalesce(1))
    sizes = [r["count"] for r in few.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == train.count() and max(sizes) < 200
