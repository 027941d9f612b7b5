"""Session settings and the shared working folder for written tables and models."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "sylva", checkpoint_dir: str | None = None
) -> SparkSession:
    """A session with the settings the jobs are written for.

    On a cluster, pass the master through spark-submit and size
    ``spark.sql.shuffle.partitions`` to the data (about 128 MB per partition);
    AQE then coalesces small partitions and splits skewed ones at run time.
    """
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return (
        builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for tables, models and stream checkpoints this library writes.

    It is the session's ``spark.checkpoint.dir``, which on a cluster must name
    storage every executor can reach. Only a local-mode session without that
    setting gets a fresh folder of its own, as tests do. What is written there outlives the
    application, so a later one finds the models, runs and tables of this one.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None)
    if path and sc._jsc.sc().getCheckpointDir().isDefined():
        return path
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="sylva-")
    sc.setCheckpointDir(path)
    return sc._jsc.sc().getCheckpointDir().get()


def new_output_dir(spark: SparkSession, kind: str) -> str:
    """A fresh, unique folder under the working folder for one job's output."""
    return os.path.join(work_dir(spark), kind, uuid.uuid4().hex)
