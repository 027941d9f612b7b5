"""Jobs over the labelled samples: data quality, the clean set, profiles, splits, features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.operators import cleaning, drift, features, profiling, splitting
from sylva.plans.common import clean_samples_table, site_split_table
from sylva.schema import KEY, LABEL
from sylva.session import new_output_dir
from sylva.sources.tables import FEED, PARCEL_LABELS, SAMPLES, read_table


def sample_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows (repeats included) and columns of the sample table."""
    return profiling.table_shape(read_table(spark, tables_dir, SAMPLES))


def column_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of every measurement, flag and label column."""
    return profiling.column_summary(read_table(spark, tables_dir, SAMPLES))


def sample_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample rows breaking each data rule, before training."""
    return cleaning.sample_validation_report(read_table(spark, tables_dir, SAMPLES))


def training_set_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean labelled set, written to the working folder for the training jobs."""
    return clean_samples_table(spark, tables_dir)


def class_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cover classes present in the clean set."""
    return profiling.class_labels(clean_samples_table(spark, tables_dir))


def class_priors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of each class in the clean set."""
    return profiling.class_priors(clean_samples_table(spark, tables_dir))


def sample_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` clean samples by sample_id."""
    return profiling.preview(clean_samples_table(spark, tables_dir), KEY, n)


def onehot_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wilderness and soil codes of every raw sample row."""
    return features.onehot_decode(read_table(spark, tables_dir, SAMPLES))


def onehot_pack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sample rows with each flag family packed into an array."""
    return features.onehot_pack(read_table(spark, tables_dir, SAMPLES))


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 54 one-hot features of each clean sample as one array."""
    return features.feature_vectors(clean_samples_table(spark, tables_dir))


def categorical_columns(spark: SparkSession, tables_dir: str, limit: int = 40) -> DataFrame:
    """Which collapsed features are categorical (at most ``limit`` distinct values)."""
    return features.categorical_columns(clean_samples_table(spark, tables_dir), limit)


def category_index_maps(spark: SparkSession, tables_dir: str, limit: int = 40) -> DataFrame:
    """Category code of every value of each categorical collapsed feature."""
    return features.category_index_maps(clean_samples_table(spark, tables_dir), limit)


def feature_quantile_bins(spark: SparkSession, tables_dir: str, bins: int = 40) -> DataFrame:
    """Approximate quantile cut points of each measurement."""
    return features.quantile_cuts(clean_samples_table(spark, tables_dir), bins)


def random_holdout_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Unstratified 90/10 train/test assignment."""
    return splitting.random_holdout(clean_samples_table(spark, tables_dir), seed=seed).select(KEY, "split")


def stratified_holdout_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """90/10 train/test assignment with exact sizes within each class."""
    out = splitting.stratified_holdout(clean_samples_table(spark, tables_dir), seed=seed)
    return out.select(KEY, F.col(LABEL).alias("label"), "split")


def three_way_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """80/16/4 train/dev/test assignment with exact sizes within each class."""
    out = splitting.three_way(clean_samples_table(spark, tables_dir), seed=seed)
    return out.select(KEY, F.col(LABEL).alias("label"), "split")


def kfold_assignment(spark: SparkSession, tables_dir: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Fold 0..k-1 of every clean sample, sizes within one of each other."""
    return splitting.kfold(clean_samples_table(spark, tables_dir), k=k, seed=seed).select(KEY, "fold")


def unseen_category_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows whose wilderness or soil code never occurs in the clean samples."""
    return features.unseen_categories(clean_samples_table(spark, tables_dir), read_table(spark, tables_dir, FEED))


def feed_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed messages breaking each data rule, for monitoring before scoring."""
    return cleaning.feed_validation_report(read_table(spark, tables_dir, FEED))


def site_holdout_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Whole survey sites assigned to train or test, at most a tenth of the samples to test."""
    return site_split_table(spark, tables_dir, seed).select(KEY, "site", "split")


def drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each feature of the feed's parcels has shifted from the clean samples."""
    return drift.drift_report(clean_samples_table(spark, tables_dir), cleaning.clean_parcels(read_table(spark, tables_dir, FEED)))


def retraining_set_build(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean samples and feed parcels with a confirmed class, written for the next training."""
    out = output_dir or new_output_dir(spark, "retraining_set")
    tables = (read_table(spark, tables_dir, name) for name in (FEED, PARCEL_LABELS))
    cleaning.retraining_set(clean_samples_table(spark, tables_dir), *tables).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
