"""Raw line ingest on built lines, and streaming against batch scoring."""

import os
import tempfile

from pyspark.sql import functions as F

from sylva.plans import serving, stored_trees
from sylva.schema import SURVEY_COLUMNS
from sylva.sources import survey_csv
from sylva.sources.tables import FEED, read_table, table_path
from sylva.streaming import feed_scoring


def good(v=1):
    return ",".join(str(v) for _ in range(55))


# Lines made up for this test: good, repeated, CR-terminated, header, blank, faulty.
LINES = [
    (1, "a.data", 1, ",".join(SURVEY_COLUMNS).upper()),
    (2, "a.data", 2, good(1)),
    (3, "a.data", 2, good(1)),
    (4, "a.data", 3, good(2) + "\r"),
    (5, "a.data", 4, " \t "),
    (6, "a.data", 5, ""),
    (7, "a.data", 6, good(3) + ",9"),
    (8, "b.data", 1, ",".join(["7"] * 10 + ["NA"] + ["0"] * 44)),
    (9, "b.data", 2, ",".join([" 12\t"] * 54 + ["-4"])),
    (10, "b.data", 3, ",".join(["99999999999"] + ["1"] * 54)),
    (11, "b.data", 4, ",".join(["2596.0"] + ["1"] * 54)),
    (12, "b.data", 5, ",".join(["１２"] + ["1"] * 54)),
]


def lines_df(spark):
    return spark.createDataFrame(LINES, survey_csv.LINE_SCHEMA)


def test_rejects_and_summary(spark):
    rejects = {r["line_id"]: (r["reason"], r["n_fields"], r["first_bad_position"]) for r in survey_csv.rejected_lines(lines_df(spark)).collect()}
    assert rejects == {
        7: ("field_count", 56, None),
        8: ("bad_token", 55, 11),
        10: ("bad_token", 55, 1),
        11: ("bad_token", 55, 1),
        12: ("bad_token", 55, 1),
    }
    summary = {r["source_file"]: r for r in survey_csv.file_summary(lines_df(spark)).collect()}
    a = summary["a.data"]
    assert (a["n_lines"], a["n_skipped"], a["n_good"], a["n_rejected"], a["n_repeated"], a["max_line_no"]) == (7, 3, 3, 1, 1, 6)
    types = {r["position"]: r["inferred_type"] for r in survey_csv.infer_types(lines_df(spark)).collect()}
    assert types[1] == "string" and types[11] == "string" and types[2] == "int"


def test_ingest_rerun_adds_nothing(spark):
    out = tempfile.mkdtemp(prefix="ingest-")
    paths = survey_csv.ingest(spark, lines_df(spark), out)
    first = spark.read.parquet(*paths["typed"])
    rows = sorted(first.select("line_id", "Elevation", "Cover_Type").collect())
    assert [r["line_id"] for r in rows] == [2, 4, 9]
    assert rows[2]["Elevation"] == 12 and rows[2]["Cover_Type"] == -4.0
    again = survey_csv.ingest(spark, lines_df(spark), out)
    assert spark.read.parquet(*again["typed"]).count() == 3
    # the file grows by a line, and an old line is sent once more
    grown = lines_df(spark).union(spark.createDataFrame([(13, "a.data", 7, good(5)), (14, "a.data", 3, good(2))], survey_csv.LINE_SCHEMA))
    for _ in range(2):
        paths = survey_csv.ingest(spark, grown, out)
        assert sorted(r.line_id for r in spark.read.parquet(*paths["typed"]).select("line_id").collect()) == [2, 4, 9, 13]


def test_stream_equals_batch_and_restart_adds_nothing(spark, small):
    tree = feed_scoring.production_tree(spark, small)
    base = tempfile.mkdtemp(prefix="stream-")
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    feed_path = table_path(small, FEED)
    feed_scoring.start_feed_scoring(spark, feed_path, tree, out, ckpt).awaitTermination()
    streamed = spark.read.parquet(out)
    n = streamed.count()
    assert n == read_table(spark, small, FEED).count()
    feed_scoring.start_feed_scoring(spark, feed_path, tree, out, ckpt).awaitTermination()
    assert spark.read.parquet(out).count() == n
    batch = serving.score_feed(read_table(spark, small, FEED), tree)
    a = sorted((r["feed_id"], r["received_at"], r["prediction"]) for r in streamed.collect())
    b = sorted((r["feed_id"], r["received_at"], r["prediction"]) for r in batch.collect())
    assert a == b


def test_serve_named_run_writes_paths_and_importances(spark, small):
    runs = read_table(spark, small, "tuning_runs").where(F.col("model_uri").isNotNull()).select("experiment", "run_name").limit(1).collect()[0]
    out = tempfile.mkdtemp(prefix="serve-")
    preds = serving.serve_named_run(spark, small, runs["experiment"], runs["run_name"], out)
    assert preds.count() == read_table(spark, small, FEED).count()
    assert spark.read.parquet(os.path.join(out, "decision_paths")).where("depth = 0").count() == preds.count()
    assert spark.read.parquet(os.path.join(out, "feature_importances")).count() > 0
    assert serving.serve_named_run(spark, small, runs["experiment"], runs["run_name"].upper() + " ", out).count() == 0
    assert stored_trees.tree_rules(spark, small).count() > 0
