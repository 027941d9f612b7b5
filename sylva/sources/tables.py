"""Reading the project's Parquet tables from a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SAMPLES = "cover_samples"
SURVEY_LINES = "survey_lines"
FEED = "parcel_feed"
PARCEL_LABELS = "parcel_labels"
RUNS = "tuning_runs"
TRIALS = "tuning_trials"
NODES = "model_nodes"
STAGE_CHANGES = "stage_changes"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table as a DataFrame; Parquet keeps the stored schema, so no inference runs."""
    return spark.read.parquet(table_path(folder, name))
