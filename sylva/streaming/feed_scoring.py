"""Scoring parcel feed messages as they arrive.

The feed is read with ``readStream`` and a declared schema (no inference at
start-up), scored with a tree that is fixed when the stream starts, and
appended to a Parquet folder. The file sink and the checkpoint together make
the output exactly-once: a query restarted from the same checkpoint resumes
after the last committed batch, so no row is lost or written twice. Scoring
is a stateless projection, so no watermark or state store is needed and late
messages are scored like any other.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions.routing import predict
from sylva.operators import trees
from sylva.plans.common import fingerprint
from sylva.plans.registry import production_model_lookup, read_log
from sylva.schema import FEED_SCHEMA
from sylva.session import work_dir
from sylva.sources.tables import FEED, NODES, RUNS, table_path


def production_tree(
    spark: SparkSession, tables_dir: str, model_name: str = "cover_tree_onehot", registry_dir: str | None = None
) -> trees.Tree | trees.NodeTable:
    """The production version's tree of ``model_name``; the newest stored tree if none."""
    prod = production_model_lookup(spark, tables_dir, registry_dir).where(
        (F.col("model_name") == model_name) & F.col("model_uri").isNotNull()
    ).select("model_uri").collect()
    uri = prod[0]["model_uri"] if prod else None
    return trees.load_stored_model(*(read_log(spark, tables_dir, name, registry_dir) for name in (RUNS, NODES)), uri)


def start_feed_scoring(
    spark: SparkSession,
    feed_path: str,
    tree: trees.Tree,
    output_dir: str,
    checkpoint_dir: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
):
    """Start the scoring stream; returns the StreamingQuery.

    With ``available_now`` the query processes everything present and stops,
    which suits scheduled runs; otherwise it runs on a ``processing_time``
    trigger until stopped.
    """
    feed = read_stream(spark, feed_path, FEED_SCHEMA, max_files_per_trigger)
    scored = predict(feed, tree).select("feed_id", "received_at", "observed_at", "prediction")
    writer = scored.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(output_dir)


def read_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder, or one file of it, as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, pattern = _stream_source(spark, path)
    return (reader.option("pathGlobFilter", pattern) if pattern else reader).parquet(folder)


def stream_dir(spark: SparkSession, kind: str, sources: list[str], model_uri: str | None) -> str:
    """The lasting folder of one model's stream over ``sources``, so that a later call resumes it.

    A folder is the same source while files are added to it. A single file can't grow: one that was
    replaced is another source.
    """
    parts = [path if _stream_source(spark, path)[1] is None else f"{path}:{fingerprint(spark, path)}" for path in sources]
    return os.path.join(work_dir(spark), kind, hashlib.sha1("|".join([*parts, str(model_uri)]).encode()).hexdigest()[:20])


def _stream_source(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream watches a folder; a single file is watched through its folder and name."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return path, None
    return os.path.dirname(path), os.path.basename(path)


def stream_score_feed(
    spark: SparkSession, tables_dir: str, model_name: str = "cover_tree_onehot", output_dir: str | None = None, registry_dir: str | None = None
) -> DataFrame:
    """Score the feed as a stream with the current production tree; return all that was written.

    A repeated call scores only what has arrived since, unless another version is in production.
    """
    tree = production_tree(spark, tables_dir, model_name, registry_dir)
    base = output_dir or stream_dir(spark, "feed_stream", [table_path(tables_dir, FEED)], tree.model_uri)
    out, ckpt = os.path.join(base, "predictions"), os.path.join(base, "checkpoint")
    query = start_feed_scoring(spark, table_path(tables_dir, FEED), tree, out, ckpt)
    query.awaitTermination()
    return spark.read.parquet(out)
