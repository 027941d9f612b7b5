"""Jobs that use a stored tree: scoring, explanation, pruning, metrics, persistence.

A stored tree is the node table of one ``model_uri`` plus the feature order of
its run. Unless a ``model_uri`` is given, the newest run with a stored tree is
used (latest ``started_at``, ties to the greatest ``run_id``).
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylva.functions.many_trees import prediction_counts
from sylva.functions.routing import predict, route
from sylva.operators import baseline, metrics, node_tables, registry, trees
from sylva.plans.common import clean_samples_table, fingerprint, finished_table, labelled, stored_model, stored_tree, stratified_split_table
from sylva.schema import KEY
from sylva.session import work_dir
from sylva.sources.tables import NODES, RUNS, STAGE_CHANGES, read_table, table_path


def scored_clean_samples(spark: SparkSession, tables_dir: str, model_uri: str | None = None) -> DataFrame:
    """Clean samples scored by the stored tree, rows without a prediction removed."""
    tree = stored_model(spark, tables_dir, model_uri)
    scored = predict(labelled(clean_samples_table(spark, tables_dir)), tree)
    return scored.where(F.col("prediction").isNotNull())


def tree_predict_batch(spark: SparkSession, tables_dir: str, model_uri: str | None = None) -> DataFrame:
    """Leaf class counts, class probabilities and predicted class of every clean sample."""
    tree = stored_model(spark, tables_dir, model_uri)
    return predict(clean_samples_table(spark, tables_dir), tree).select(KEY, "raw_prediction", "probability", "prediction")


def leaf_assignment(spark: SparkSession, tables_dir: str, model_uri: str | None = None) -> DataFrame:
    """Reached leaf of every clean sample and its left-to-right leaf index."""
    tree = stored_model(spark, tables_dir, model_uri)
    return predict(clean_samples_table(spark, tables_dir), tree).select(
        KEY, F.col("leaf_node").alias("node_id"), "leaf_index"
    )


def decision_path(spark: SparkSession, tables_dir: str, model_uri: str | None = None) -> DataFrame:
    """Every node each clean sample visits, root (depth 0) to leaf."""
    tree = stored_model(spark, tables_dir, model_uri)
    routed = route(clean_samples_table(spark, tables_dir).select(KEY, *tree_inputs(tree)), tree, keep_path=True)
    return routed.select(KEY, F.posexplode("_t_path").alias("depth", "node_id")).select(
        KEY, F.col("depth").cast("int"), F.col("node_id").cast("int")
    )


def tree_inputs(tree: trees.Tree | trees.NodeTable) -> list[str]:
    """Clean-table columns a tree's features are read from."""
    from sylva.schema import FLAG_GROUPS

    cols = set()
    for name in tree.feature_names:
        group = next((g for g, flags in FLAG_GROUPS.items() if name in flags), None)
        cols.add(group or name)
    return sorted(cols)


def tree_rules(spark: SparkSession, tables_dir: str, model_uri: str | None = None) -> DataFrame:
    """Each node's test on a named feature, its children, class and size."""
    model = stored_model(spark, tables_dir, model_uri)
    if isinstance(model, trees.NodeTable):
        return node_tables.table_rules(model.nodes, model.feature_names)
    return trees.tree_rules(spark, model)


def feature_importances(spark: SparkSession, tables_dir: str, model_uri: str | None = None) -> DataFrame:
    """Features ranked by their share of the tree's impurity reduction."""
    model = stored_model(spark, tables_dir, model_uri)
    if isinstance(model, trees.NodeTable):
        return node_tables.table_importances(model.nodes, model.feature_names)
    return trees.feature_importances(spark, model)


def prune_by_weighted_gain(
    spark: SparkSession, tables_dir: str, model_uri: str | None = None, min_impurity_decrease: float = 0.01, min_samples_split: int = 2
) -> DataFrame:
    """Nodes surviving size-aware stopping: row-weighted gain and node size must suffice."""
    model = stored_model(spark, tables_dir, model_uri)
    if isinstance(model, trees.NodeTable):
        return node_tables.table_prune(model.nodes, min_impurity_decrease, min_samples_split)
    pruned = trees.prune_weighted(model, min_impurity_decrease, min_samples_split)
    rows = [(n.id, n.is_leaf, n.prediction, n.raw_count) for n in sorted(pruned.nodes.values(), key=lambda n: n.id)]
    return spark.createDataFrame(rows, "node_id int, is_leaf boolean, prediction double, n_rows bigint")


def save_tree(spark: SparkSession, tree: trees.Tree, folder: str) -> str:
    """Write a tree (node table and feature order) to a new ``folder``; return the folder.

    A model folder is written once and never replaced: writing into an
    existing folder fails.
    """
    trees.tree_to_dataframe(spark, tree).coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, "nodes"))
    meta = spark.createDataFrame([(json.dumps({"feature_names": tree.feature_names, "model_uri": tree.model_uri}),)], "meta string")
    meta.coalesce(1).write.mode("errorifexists").text(os.path.join(folder, "meta"))
    return folder


def load_tree(spark: SparkSession, folder: str) -> trees.Tree:
    """Read a tree written by :func:`save_tree`."""
    meta = json.loads(spark.read.text(os.path.join(folder, "meta")).collect()[0][0])
    return trees.tree_from_nodes(spark.read.parquet(os.path.join(folder, "nodes")), meta["feature_names"], meta["model_uri"])


def model_folder(spark: SparkSession, tables_dir: str, model_uri: str) -> str:
    """Where the saves of a run's tree lie: ``<working folder>/runs/<run_id>/model/<version of the node table>``."""
    run_id = model_uri.split("/")[1] if model_uri.startswith("runs:/") else model_uri
    return os.path.join(work_dir(spark), "runs", run_id, "model", fingerprint(spark, table_path(tables_dir, NODES)))


def model_roundtrip(spark: SparkSession, tables_dir: str, model_uri: str | None = None) -> DataFrame:
    """Save the stored tree under its run and load it back in a new session.

    Each save has a folder of its own and writes ``meta`` last, so one that was cut short is
    passed over and the tree is saved again. A finished save of the same node table is used as it is.
    """
    tree = stored_tree(spark, tables_dir, model_uri)
    saves = model_folder(spark, tables_dir, tree.model_uri)
    folder = finished_table(spark, saves, "meta/_SUCCESS") or save_tree(spark, tree, os.path.join(saves, uuid.uuid4().hex))
    fresh = spark.newSession()
    return trees.tree_to_dataframe(fresh, load_tree(fresh, folder))


# ------------------------------------------------------------------ metrics of the stored tree


def confusion_counts(spark: SparkSession, tables_dir: str, model_uri: str | None = None) -> DataFrame:
    """Scored clean samples per (true class, predicted class), all 49 pairs."""
    return metrics.confusion_counts(scored_clean_samples(spark, tables_dir, model_uri))


def confusion_pivot(spark: SparkSession, tables_dir: str, model_uri: str | None = None) -> DataFrame:
    """Confusion matrix: one row per true class, one count column per predicted class."""
    return metrics.confusion_pivot(scored_clean_samples(spark, tables_dir, model_uri))


def class_precision_recall(spark: SparkSession, tables_dir: str, model_uri: str | None = None) -> DataFrame:
    """Precision, recall, F1 and support of each class."""
    return metrics.per_class(scored_clean_samples(spark, tables_dir, model_uri))


def _summary(spark, tables_dir, model_uri):
    return metrics.summary(scored_clean_samples(spark, tables_dir, model_uri))


def macro_precision_recall(spark: SparkSession, tables_dir: str, model_uri: str | None = None) -> DataFrame:
    """Unweighted mean precision and recall over the seven classes."""
    return _summary(spark, tables_dir, model_uri).select("avg_precision", "avg_recall")


def f1_weighted(spark: SparkSession, tables_dir: str, model_uri: str | None = None) -> DataFrame:
    """Support-weighted F1 of the stored tree."""
    return _summary(spark, tables_dir, model_uri).select("n_rows", "f1_weighted")


def f1_macro(spark: SparkSession, tables_dir: str, model_uri: str | None = None) -> DataFrame:
    """Unweighted mean F1 over the seven declared classes."""
    return _summary(spark, tables_dir, model_uri).select("n_rows", "f1_macro")


def accuracy_hamming(spark: SparkSession, tables_dir: str, model_uri: str | None = None) -> DataFrame:
    """Accuracy and its complement, the Hamming loss."""
    return _summary(spark, tables_dir, model_uri).select("n_rows", "n_correct", "accuracy", "hamming_loss")


def tpr_by_label(spark: SparkSession, tables_dir: str, label: float = 1.0, model_uri: str | None = None) -> DataFrame:
    """True positive rate (recall) of one chosen class."""
    return metrics.true_positive_rate(scored_clean_samples(spark, tables_dir, model_uri), label)


def log_loss(spark: SparkSession, tables_dir: str, model_uri: str | None = None) -> DataFrame:
    """Mean negative log probability of the true class."""
    return metrics.log_loss(scored_clean_samples(spark, tables_dir, model_uri))


def model_vs_baseline(spark: SparkSession, tables_dir: str, model_uri: str | None = None, seed: int = 42) -> DataFrame:
    """Weighted F1 of the stored tree and of the prior baseline on the same test rows."""
    split = stratified_split_table(spark, tables_dir, seed)
    test = split.where(F.col("split") == "test")
    tree = stored_model(spark, tables_dir, model_uri)
    tree_scored = predict(test, tree).where(F.col("prediction").isNotNull())
    shares = baseline.class_shares(split.where(F.col("split") == "train"))
    base_scored = baseline.prior_predictions(test, shares, seed)
    rows = []
    for name, scored in (("tree", tree_scored), ("baseline", base_scored)):
        s = metrics.summary(scored)
        rows.append(s.select(F.lit(name).alias("model"), "n_rows", "f1_weighted"))
    return rows[0].unionByName(rows[1])


def registry_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registered model version ranked within its model by macro F1 on the clean samples."""
    runs, nodes = read_table(spark, tables_dir, RUNS), read_table(spark, tables_dir, NODES)
    versions = registry.current_stages(read_table(spark, tables_dir, STAGE_CHANGES)).select("model_name", "version", "run_id", "stage")
    stored = runs.where("feature_names is not null").join(nodes.select("model_uri").distinct(), "model_uri", "left_semi").join(versions, "run_id", "left_semi")
    clean = labelled(clean_samples_table(spark, tables_dir))
    sizes = nodes.select("model_uri", "id").distinct().groupBy("model_uri").agg(F.count("*").alias("n_nodes"))
    scores = spark.createDataFrame([], "run_id string, n_scored bigint, f1_macro double")
    together: list[dict[str, tuple[str, list[str]]]] = [{}]  # trees that score the samples in one pass
    held = 0
    for run in stored.join(sizes, "model_uri").select("run_id", "model_uri", "feature_names", "n_nodes").distinct().collect():
        if run["n_nodes"] > trees.MAX_NODES:
            tree = trees.load_stored_model(runs.where(F.col("run_id") == run["run_id"]), nodes, run["model_uri"])
            m = metrics.summary(predict(clean, tree).where(F.col("prediction").isNotNull()))
            scores = scores.unionByName(m.select(F.lit(run["run_id"]).alias("run_id"), F.col("n_rows").alias("n_scored"), F.when(F.col("n_rows") > 0, F.col("f1_macro")).alias("f1_macro")))
            continue
        held += run["n_nodes"]
        if held > 4 * trees.MAX_NODES:
            together.append({})
            held = run["n_nodes"]
        together[-1][run["run_id"]] = run["model_uri"], run["feature_names"]
    for some in filter(None, together):
        counts = prediction_counts(clean, trees.load_stored_trees(nodes, some))
        scores = scores.unionByName(metrics.f1_macro_of_counts(counts, "tree").toDF("run_id", "n_scored", "f1_macro"))
    place = F.row_number().over(Window.partitionBy("model_name").orderBy(F.round("f1_macro", 9).desc_nulls_last(), F.desc("version")))
    ranked = versions.join(scores, "run_id", "left").withColumn("standing", F.when(F.col("f1_macro").isNotNull(), place))
    return ranked.select("model_name", "version", "run_id", "stage", F.coalesce("n_scored", F.lit(0)).alias("n_scored"), "f1_macro", "standing")
