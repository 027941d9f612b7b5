"""Run history, tuning trials and model stages kept as plain tables.

Runs, trials and stage changes are append-only logs. Current state (a model's
stage, a search's best trial, the newest run of a name) is always derived from
the log with grouped aggregations, never by rewriting earlier rows.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylva.schema import STAGES

RUN_SCHEMA = (
    "run_id string, experiment string, run_name string, status string, started_at timestamp, "
    "ended_at timestamp, params map<string,string>, metrics map<string,double>, model_uri string, "
    "feature_names array<string>"
)
TRIAL_SCHEMA = (
    "run_id string, trial_id int, params map<string,string>, metric string, score double, status string, finished_at timestamp"
)
STAGE_CHANGE_SCHEMA = (
    "change_id bigint, model_name string, version bigint, run_id string, stage string, changed_at timestamp, changed_by string"
)


def _ok() -> Column:
    return (F.col("status") == "ok") & F.col("score").isNotNull()


def distinct_trials(trials: DataFrame) -> DataFrame:
    """Trials with logging repeats removed: rows agreeing on (run_id, trial_id) are copies."""
    return trials.dropDuplicates(["run_id", "trial_id"])


def search_report(trials: DataFrame) -> DataFrame:
    """Per search run: metric, trial and failure counts, and the winning trial.

    The winner is the ok trial with the highest score, ties to the lowest
    trial_id; ``max_by`` finds it within the grouped aggregation.
    """
    t = distinct_trials(trials)
    best = F.max_by(
        F.struct("trial_id", "score", "params"),
        F.when(_ok(), F.struct(F.col("score"), -F.col("trial_id"))),
    )
    agg = t.groupBy("run_id").agg(
        F.min("metric").alias("metric"),
        F.count(F.lit(1)).alias("n_trials"),
        F.sum(F.when(_ok(), 0).otherwise(1)).alias("n_failed"),
        F.max(F.when(_ok(), 1).otherwise(0)).alias("_any_ok"),
        best.alias("_best"),
    )
    has = F.col("_any_ok") == 1
    return agg.select(
        "run_id",
        "metric",
        F.col("n_trials").cast("bigint"),
        F.col("n_failed").cast("bigint"),
        F.when(has, F.col("_best.trial_id")).alias("best_trial_id"),
        F.when(has, F.col("_best.score")).alias("best_score"),
        F.when(has, F.col("_best.params")).alias("best_params"),
    )


def search_progress(trials: DataFrame, block: int = 4096) -> DataFrame:
    """Best ok score so far along trial_id within each search run.

    Trials are cut into blocks of ``block`` consecutive trial ids. The best
    score of every earlier block comes from a small per-block table (one row
    per run and block); the running maximum inside a block is a window over
    at most ``block`` rows. No run, however long, is sorted in one task.
    """
    t = distinct_trials(trials).select(
        "run_id", "trial_id", F.when(_ok(), F.col("score")).alias("score"), F.floor(F.col("trial_id") / block).alias("_blk")
    )
    per_block = t.groupBy("run_id", "_blk").agg(F.max("score").alias("_blk_best"))
    earlier = Window.partitionBy("run_id").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    before = per_block.select("run_id", "_blk", F.max("_blk_best").over(earlier).alias("_before"))
    within = Window.partitionBy("run_id", "_blk").orderBy("trial_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return t.join(before, ["run_id", "_blk"]).select(
        "run_id", "trial_id", "score", F.greatest(F.col("_before"), F.max("score").over(within)).alias("best_so_far")
    )


def _number(text: Column) -> Column:
    """Decimal text as a double; null for any other text, suffixes and ``nan`` included."""
    return F.when(text.rlike(r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"), text.try_cast("double"))


def run_param_table(runs: DataFrame) -> DataFrame:
    """Typed parameters and metrics of every run with a stored tree.

    Grid runs name parameters maxDepth/maxBins/impurity/minInfoGain; adaptive
    runs max_depth/criterion/min_impurity_decrease/splitter. Both map onto one
    set of columns here, with ``gain_weighted`` telling the two gain rules apart.
    """
    p = F.col("params")
    depth_text = F.coalesce(p["maxDepth"], p["max_depth"])
    gain_text = F.coalesce(p["minInfoGain"], p["min_impurity_decrease"])
    return runs.where(F.col("model_uri").isNotNull()).select(
        "run_id",
        "run_name",
        _number(depth_text).try_cast("int").alias("max_depth"),
        F.lower(F.coalesce(p["impurity"], p["criterion"])).alias("impurity"),
        _number(gain_text).alias("min_gain"),
        F.when(p["minInfoGain"].isNotNull(), F.lit(False))
        .when(p["min_impurity_decrease"].isNotNull(), F.lit(True))
        .alias("gain_weighted"),
        _number(p["maxBins"]).try_cast("int").alias("max_bins"),
        p["splitter"].alias("splitter"),
        F.col("metrics")["f1_score"].alias("f1_dev"),
        F.col("metrics")["f1_score_in_evaluation"].alias("f1_test"),
        F.when(F.col("feature_names").isNotNull(), F.size("feature_names")).cast("int").alias("n_features"),
    )


def find_run(runs: DataFrame, experiment: str, run_name: str, require_model: bool = False) -> DataFrame:
    """The newest run named exactly ``run_name`` in ``experiment`` (ties: greatest run_id)."""
    match = runs.where((F.col("experiment") == experiment) & (F.col("run_name") == run_name))
    if require_model:
        match = match.where(F.col("model_uri").isNotNull())
    return match.orderBy(F.col("started_at").desc(), F.col("run_id").desc()).limit(1)


def canonical_stage(stage: Column) -> Column:
    """A logged stage written in its canonical form; matching ignores letter case."""
    low = F.lower(F.trim(stage))
    expr = F.lit(None).cast("string")
    for s in reversed(STAGES):
        expr = F.when(low == s.lower(), F.lit(s)).otherwise(expr)
    return expr


def current_stages(changes: DataFrame) -> DataFrame:
    """Current stage of every (model_name, version): its change with the greatest change_id."""
    latest = F.max_by(F.struct("change_id", "run_id", "stage", "changed_at"), F.col("change_id"))
    agg = changes.groupBy("model_name", "version").agg(latest.alias("_l"), F.count(F.lit(1)).alias("n_changes"))
    return agg.select(
        "model_name",
        "version",
        F.col("_l.run_id").alias("run_id"),
        canonical_stage(F.col("_l.stage")).alias("stage"),
        F.col("_l.changed_at").alias("stage_since"),
        F.col("n_changes").cast("bigint"),
        F.col("_l.change_id").alias("_last_change_id"),
    )


def production_lookup(changes: DataFrame, runs: DataFrame) -> DataFrame:
    """Per model name with a version in Production: the most recently moved one, its run and tree."""
    cur = current_stages(changes).where(F.col("stage") == "Production")
    per_name = cur.groupBy("model_name").agg(
        F.max_by(F.struct("version", "run_id", "stage_since"), F.col("_last_change_id")).alias("_p"),
        F.count(F.lit(1)).alias("n_in_production"),
    )
    uris = runs.select("run_id", "model_uri").dropDuplicates(["run_id"])
    return per_name.select(
        "model_name",
        F.col("_p.version").alias("version"),
        F.col("_p.run_id").alias("run_id"),
        F.col("_p.stage_since").alias("promoted_at"),
        F.col("n_in_production").cast("bigint"),
    ).join(uris, "run_id", "left").select("model_name", "version", "run_id", "model_uri", "promoted_at", "n_in_production")


def promotion_plan(changes: DataFrame, requests: DataFrame | None = None) -> DataFrame:
    """Stage of every version of each requested name before and after a promotion.

    ``requests`` holds (model_name, version); by default each name's highest
    version. The requested version goes to Production, every other version in
    Production is Archived, the rest keep their stage.
    """
    cur = current_stages(changes)
    if requests is None:
        requests = changes.groupBy("model_name").agg(F.max("version").alias("version"))
    req = requests.select("model_name", F.col("version").alias("_promote"))
    joined = cur.join(req, "model_name")
    new_stage = (
        F.when(F.col("version") == F.col("_promote"), F.lit("Production"))
        .when(F.col("stage") == "Production", F.lit("Archived"))
        .otherwise(F.col("stage"))
    )
    return joined.select(
        "model_name",
        "version",
        F.col("stage").alias("old_stage"),
        new_stage.alias("new_stage"),
        F.col("run_id"),
    ).withColumn("changed", ~F.col("new_stage").eqNullSafe(F.col("old_stage")))


def promotion_changes(changes: DataFrame, plan: DataFrame, changed_by: str = "svc_trainer", at: datetime | None = None) -> DataFrame:
    """Log rows for a promotion plan: one per changed version, archives first.

    New change ids continue after the greatest existing id, so the log stays
    ordered and earlier rows are never touched.
    """
    at = at or datetime.now(timezone.utc).replace(tzinfo=None)
    top = changes.agg(F.coalesce(F.max("change_id"), F.lit(0)).alias("_top"))
    todo = plan.where("changed").withColumn("_order", F.when(F.col("new_stage") == "Production", 1).otherwise(0))
    w = Window.orderBy("_order", "model_name", "version")
    return todo.join(top, how="inner").select(
        (F.col("_top") + F.row_number().over(w)).cast("bigint").alias("change_id"),
        "model_name",
        "version",
        "run_id",
        F.col("new_stage").alias("stage"),
        F.lit(at).cast("timestamp").alias("changed_at"),
        F.lit(changed_by).alias("changed_by"),
    )


def new_run_id() -> str:
    return uuid.uuid4().hex


def run_record(
    spark: SparkSession,
    *,
    run_id: str,
    experiment: str,
    run_name: str,
    params: dict[str, str],
    metrics: dict[str, float],
    model_uri: str | None,
    feature_names: list[str] | None,
    started_at: datetime,
    status: str = "FINISHED",
) -> DataFrame:
    """One run as a row of the runs table."""
    ended = datetime.now(timezone.utc).replace(tzinfo=None)
    row = (run_id, experiment, run_name, status, started_at, ended, {k: str(v) for k, v in params.items()},
           {k: float(v) for k, v in metrics.items()}, model_uri, feature_names)
    return spark.createDataFrame([row], RUN_SCHEMA)


def append_changes(rows: DataFrame, log_dir: str) -> bool:
    """Append stage changes to a log as one commit; False if another commit took their ids first.

    The rows are written aside and then renamed to a folder named after their least change id. Two
    writers that read the same log aim at the same name, and only one of them gets it (where the file
    system renames atomically, as HDFS and local disks do). The other has to read the log again.
    """
    spark = rows.sparkSession
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path
    aside = os.path.join(log_dir, "_pending", uuid.uuid4().hex)
    rows.coalesce(1).write.mode("errorifexists").parquet(aside)
    first = spark.read.parquet(aside).agg(F.min("change_id")).first()[0]
    if first is None:
        return True
    target = path(os.path.join(log_dir, f"changes-{first:012d}"))
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
    how = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        files.rename(fs.makeQualified(path(aside)), fs.makeQualified(target), how)
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "FileAlreadyExistsException":
            raise
        return False
    # on local disks, the later of two renames at the same moment lands inside the earlier one's folder
    return not fs.exists(path(target, os.path.basename(aside)))


def append(df: DataFrame, path: str) -> None:
    """Append rows to a log table; existing files are never rewritten."""
    df.write.mode("append").parquet(path)
