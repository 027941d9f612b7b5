"""Scoring the parcel feed with a stored tree, as a batch or for a named run."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions.routing import predict, route
from sylva.operators import node_tables, registry, trees
from sylva.plans.common import stored_model
from sylva.plans.registry import read_log
from sylva.session import new_output_dir
from sylva.sources.tables import FEED, NODES, RUNS, read_table


def score_feed(feed: DataFrame, tree: trees.Tree | trees.NodeTable) -> DataFrame:
    """Prediction and class probabilities of every feed row (null when a needed value is missing)."""
    return predict(feed, tree).select("feed_id", "received_at", "prediction", "probability")


def score_feed_batch(spark: SparkSession, tables_dir: str, model_uri: str | None = None, output_dir: str | None = None) -> DataFrame:
    """Score the whole feed as one batch and write the predictions to ``output_dir``."""
    out = output_dir or new_output_dir(spark, "feed_predictions")
    tree = stored_model(spark, tables_dir, model_uri)
    score_feed(read_table(spark, tables_dir, FEED), tree).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def serve_named_run(
    spark: SparkSession,
    tables_dir: str,
    experiment: str = "cover-type-hpo",
    run_name: str = "best_ABCMeta",
    output_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Find the newest run of a name, load its tree, score the feed and explain it.

    Writes predictions, each row's decision path and the tree's feature
    importances under ``output_dir``. Returns the predictions; no matching
    run gives no rows.
    """
    out = output_dir or new_output_dir(spark, "serve")
    runs = read_log(spark, tables_dir, RUNS, registry_dir)
    found = registry.find_run(runs, experiment, run_name, require_model=True).select("run_id", "model_uri").collect()
    schema = "feed_id bigint, received_at timestamp, run_id string, prediction double"
    if not found:
        return spark.createDataFrame([], schema)
    run_id, uri = found[0]["run_id"], found[0]["model_uri"]
    tree = trees.load_stored_model(runs, read_log(spark, tables_dir, NODES, registry_dir), uri)
    feed = read_table(spark, tables_dir, FEED)
    predictions = predict(feed, tree).select("feed_id", "received_at", F.lit(run_id).alias("run_id"), "prediction")
    predictions.write.mode("errorifexists").parquet(os.path.join(out, "predictions"))
    paths = route(feed.select("feed_id", "received_at", *[c for c in feed.columns if c not in ("feed_id", "received_at")]), tree, keep_path=True)
    paths.select("feed_id", "received_at", F.posexplode("_t_path").alias("depth", "node_id")).write.mode("errorifexists").parquet(
        os.path.join(out, "decision_paths")
    )
    importances = (
        trees.feature_importances(spark, tree)
        if isinstance(tree, trees.Tree)
        else node_tables.table_importances(tree.nodes, tree.feature_names)
    )
    importances.write.mode("errorifexists").parquet(os.path.join(out, "feature_importances"))
    return spark.read.parquet(os.path.join(out, "predictions"))
