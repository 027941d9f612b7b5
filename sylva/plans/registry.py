"""Jobs over the run history, the tuning trials and the model stage log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sylva.operators import registry
from sylva.plans.common import fingerprint, finished_tables
from sylva.session import work_dir
from sylva.sources.tables import RUNS, STAGE_CHANGES, TRIALS, read_table, table_path


def read_log(spark: SparkSession, tables_dir: str, name: str, registry_dir: str | None = None) -> DataFrame:
    """A log table of ``tables_dir``, with the rows that training jobs have appended under ``registry_dir``."""
    given = read_table(spark, tables_dir, name)
    path = os.path.join(registry_dir, name) if registry_dir else None
    if path and name == STAGE_CHANGES:
        return _with_appended_changes(given, path)
    return given.unionByName(spark.read.parquet(path)) if path and _exists(spark, os.path.join(path, "_SUCCESS")) else given


def search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search run: trials, failures and the winning trial with its parameters."""
    return registry.search_report(read_table(spark, tables_dir, TRIALS))


def search_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best score so far along the trials of each search run."""
    return registry.search_progress(read_table(spark, tables_dir, TRIALS))


def run_param_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed parameters and metrics of every run with a stored tree."""
    return registry.run_param_table(read_table(spark, tables_dir, RUNS))


def find_run(spark: SparkSession, tables_dir: str, experiment: str = "cover-type-hpo", run_name: str = "best_ABCMeta", registry_dir: str | None = None) -> DataFrame:
    """The newest run with an exact name in an experiment, among given and newly trained ones."""
    return registry.find_run(read_log(spark, tables_dir, RUNS, registry_dir), experiment, run_name).select(
        "run_id", "status", "started_at", "model_uri"
    )


def current_model_stages(spark: SparkSession, tables_dir: str, registry_dir: str | None = None) -> DataFrame:
    """Current stage of every model version."""
    return registry.current_stages(read_log(spark, tables_dir, STAGE_CHANGES, registry_dir)).drop("_last_change_id")


def production_model_lookup(spark: SparkSession, tables_dir: str, registry_dir: str | None = None) -> DataFrame:
    """Production version, run and stored tree of each model name."""
    return registry.production_lookup(*(read_log(spark, tables_dir, name, registry_dir) for name in (STAGE_CHANGES, RUNS)))


def promote_model_version(
    spark: SparkSession, tables_dir: str, requests: list[tuple[str, int]] | None = None, log_dir: str | None = None
) -> DataFrame:
    """Promote versions to Production, archiving the others in Production.

    The stage log is append-only: the new change rows are appended to
    ``log_dir`` (a stage-change table continuing the given log; by default one
    lasting folder per given log), archives first, with ids after the greatest existing one. The current stages are
    read from the given log plus anything already appended there, so
    repeating a request changes nothing more. A promotion that another one
    overtakes reads the log again and starts over.
    """
    log_dir = log_dir or os.path.join(work_dir(spark), STAGE_CHANGES, fingerprint(spark, table_path(tables_dir, STAGE_CHANGES)))
    if requests and len({name for name, _ in requests}) < len(requests):
        raise ValueError("a promotion names one version per model")
    req = spark.createDataFrame(requests, "model_name string, version bigint") if requests else None
    done = False
    while not done:
        changes = _with_appended_changes(read_table(spark, tables_dir, STAGE_CHANGES), log_dir)
        unknown = req.join(changes, ["model_name", "version"], "left_anti").collect() if req else []
        if unknown:
            raise ValueError(f"no such model version: {', '.join(f'{r.model_name} {r.version}' for r in unknown)}")
        # The plan has one row per version of the requested names; fixing it on the
        # driver before appending keeps the answer independent of the new log rows.
        plan_rows = registry.promotion_plan(changes, req).collect()
        plan = spark.createDataFrame(
            plan_rows, "model_name string, version bigint, old_stage string, new_stage string, run_id string, changed boolean"
        )
        done = not any(r.changed for r in plan_rows) or registry.append_changes(registry.promotion_changes(changes, plan), log_dir)
    return plan.select("model_name", "version", "old_stage", "new_stage", "changed")


def _with_appended_changes(given: DataFrame, log_dir: str) -> DataFrame:
    """Stage changes with those committed under ``log_dir``, one folder per commit."""
    commits = finished_tables(given.sparkSession, log_dir)
    return given.unionByName(given.sparkSession.read.parquet(*commits)) if commits else given


def _exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
