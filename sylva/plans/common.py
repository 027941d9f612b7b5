"""Shared inputs of the jobs: the clean sample table and the stored tree."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.operators import cleaning, splitting
from sylva.operators.trees import NodeTable, Tree, load_stored_model, load_stored_tree
from sylva.schema import LABEL
from sylva.session import work_dir
from sylva.sources.tables import NODES, RUNS, SAMPLES, read_table, table_path


def fingerprint(spark: SparkSession, path: str) -> str:
    """Identity of a table's files (paths, sizes, modification times)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    items = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        st = it.next()
        items.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(items)).encode()).hexdigest()[:20]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def clean_samples_path(spark: SparkSession, tables_dir: str) -> str:
    """Folder of the written clean samples for the current sample table (written on first use)."""
    src = table_path(tables_dir, SAMPLES)
    version = os.path.join(work_dir(spark), "clean_samples", fingerprint(spark, src))
    done = finished_table(spark, version)
    if done is None:
        done = os.path.join(version, uuid.uuid4().hex)
        cleaning.clean_samples(read_table(spark, tables_dir, SAMPLES)).write.mode("errorifexists").parquet(done)
    return done


def clean_samples_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean samples, written once per version of the sample table and read back.

    Every training and evaluation job starts from this table, so it is
    materialised in the shared working folder instead of being recomputed
    (and re-shuffled) by each consumer; the folder name follows the input
    files, so a changed input gets a new table.
    """
    return spark.read.parquet(clean_samples_path(spark, tables_dir))


def finished_table(spark: SparkSession, folder: str, mark: str = "_SUCCESS") -> str | None:
    """A completely written table under ``folder`` (one holding ``mark``, which is written last), if any."""
    return next(iter(finished_tables(spark, folder, mark)), None)


def finished_tables(spark: SparkSession, folder: str, mark: str = "_SUCCESS") -> list[str]:
    """All completely written tables under ``folder``, in the order of their names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    folders = sorted((st.getPath() for st in fs.listStatus(hpath) if st.isDirectory()), key=lambda path: path.getName())
    return [path.toString() for path in folders if fs.exists(jvm.org.apache.hadoop.fs.Path(path, mark))]


def labelled(df: DataFrame) -> DataFrame:
    """Rows with a ``label`` column (the cover class as double) for training and metrics."""
    return df.withColumn("label", F.col(LABEL).cast("double"))


def _written_split(spark: SparkSession, tables_dir: str, kind: str, seed: int, make) -> DataFrame:
    """A split of the clean samples, written once per clean-table version and seed.

    Training jobs read a split many times (every fit, the validation and test
    scoring); reading a written table avoids re-ranking the clean samples each time.
    """
    clean_path = clean_samples_path(spark, tables_dir)
    key = hashlib.sha1(f"{clean_path}|{kind}|{seed}".encode()).hexdigest()[:20]
    version = os.path.join(work_dir(spark), f"{kind}_split", key)
    done = finished_table(spark, version)
    if done is None:
        done = os.path.join(version, uuid.uuid4().hex)
        labelled(make(spark.read.parquet(clean_path), seed=seed)).write.mode("errorifexists").parquet(done)
    return spark.read.parquet(done)


def stratified_split_table(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Clean samples with their 90/10 stratified ``split`` and a ``label`` column."""
    return _written_split(spark, tables_dir, "stratified", seed, splitting.stratified_holdout)


def three_way_split_table(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Clean samples with their 80/16/4 stratified ``split`` and a ``label`` column."""
    return _written_split(spark, tables_dir, "three_way", seed, splitting.three_way)


def site_split_table(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Clean samples with their ``site``, the ``split`` of whole sites and a ``label`` column."""
    return _written_split(spark, tables_dir, "site", seed, splitting.site_holdout)


def stored_tree(spark: SparkSession, tables_dir: str, model_uri: str | None = None) -> Tree:
    """A stored tree (default: the newest run's) with its feature order, on the driver."""
    return load_stored_tree(read_table(spark, tables_dir, RUNS), read_table(spark, tables_dir, NODES), model_uri)


def stored_model(spark: SparkSession, tables_dir: str, model_uri: str | None = None) -> Tree | NodeTable:
    """A stored tree for scoring: compiled when small enough, else kept as a node table."""
    return load_stored_model(read_table(spark, tables_dir, RUNS), read_table(spark, tables_dir, NODES), model_uri)
