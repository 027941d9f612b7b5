"""Trees above the compile bound are routed by joins with the same results."""

from pyspark.sql import functions as F

from sylva.functions import routing
from sylva.operators import trees
from sylva.plans.common import clean_samples_table
from sylva.sources.tables import read_table


def test_node_table_routing_matches_compiled(spark, small, monkeypatch):
    runs, nodes = read_table(spark, small, "tuning_runs"), read_table(spark, small, "model_nodes")
    clean = clean_samples_table(spark, small)
    # one null value to check that a row stops where the value is missing
    rows = clean.withColumn("Elevation", F.when(F.col("sample_id") % 50 == 0, F.lit(None)).otherwise(F.col("Elevation")))
    compiled = trees.load_stored_model(runs, nodes)
    assert isinstance(compiled, trees.Tree)
    monkeypatch.setattr(trees, "MAX_NODES", 10)
    table = trees.load_stored_model(runs, nodes)
    assert isinstance(table, trees.NodeTable)
    cols = ["sample_id", "leaf_node", "prediction", "leaf_index", "probability"]
    a = sorted(map(tuple, routing.predict(rows, compiled).select(*cols).collect()))
    b = sorted(map(tuple, routing.predict(rows, table).select(*cols).collect()))
    assert a == b
    pa = sorted((r["sample_id"], tuple(r["_t_path"])) for r in routing.route(rows, compiled, keep_path=True).collect())
    pb = sorted((r["sample_id"], tuple(r["_t_path"])) for r in routing.route(rows, table, keep_path=True).collect())
    assert pa == pb


def test_node_table_explanations_match_driver(spark, small, monkeypatch):
    from sylva.plans import stored_trees

    def rows(df):
        return sorted(map(tuple, df.collect()), key=repr)

    driver = {
        "rules": rows(stored_trees.tree_rules(spark, small)),
        "importances": rows(stored_trees.feature_importances(spark, small)),
        "pruned": rows(stored_trees.prune_by_weighted_gain(spark, small)),
        "pruned_strict": rows(stored_trees.prune_by_weighted_gain(spark, small, min_impurity_decrease=0.05, min_samples_split=5000)),
    }
    monkeypatch.setattr(trees, "MAX_NODES", 10)
    assert rows(stored_trees.tree_rules(spark, small)) == driver["rules"]
    got = rows(stored_trees.feature_importances(spark, small))
    assert [(f, r) for f, _, r in got] == [(f, r) for f, _, r in driver["importances"]]
    assert [round(v, 9) for _, v, _ in got] == [round(v, 9) for _, v, _ in driver["importances"]]
    assert rows(stored_trees.prune_by_weighted_gain(spark, small)) == driver["pruned"]
    strict = rows(stored_trees.prune_by_weighted_gain(spark, small, min_impurity_decrease=0.05, min_samples_split=5000))
    assert strict == driver["pruned_strict"]


def test_serving_a_node_table_matches_compiled(spark, small, monkeypatch):
    import os
    import tempfile

    from sylva.plans import serving

    run = read_table(spark, small, "tuning_runs").where(F.col("model_uri").isNotNull()).orderBy(F.col("started_at").desc()).limit(1).collect()[0]

    def serve():
        out = tempfile.mkdtemp(prefix="serve-")
        preds = sorted(map(tuple, serving.serve_named_run(spark, small, run["experiment"], run["run_name"], out).collect()))
        imps = sorted((r["feature"], round(r["importance"], 9), r["rank"]) for r in spark.read.parquet(os.path.join(out, "feature_importances")).collect())
        return preds, imps

    compiled = serve()
    monkeypatch.setattr(trees, "MAX_NODES", 10)
    assert serve() == compiled
