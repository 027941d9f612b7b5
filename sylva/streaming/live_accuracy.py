"""Does the tree in production still hold up? Its predictions against classes confirmed later.

Parcels and labels are read as two streams and meet in one streaming aggregation per parcel, whose
state is the parcel's first arrival, scored, and its latest valid label. A label may come months
after its parcel and be corrected later still, so no watermark drops state.

Every micro-batch appends the new state of the parcels it touched, with its own number. The report
takes each parcel's last state. A batch that is repeated after a failure appends the same states
again, which changes nothing; so a restart neither loses nor doubles a parcel or label.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions.routing import predict
from sylva.operators import trees
from sylva.schema import CLASSES, FEED_SCHEMA, PARCEL_LABEL_SCHEMA
from sylva.sources.tables import FEED, PARCEL_LABELS, table_path
from sylva.streaming.feed_scoring import production_tree, read_stream, stream_dir

STATE_SCHEMA = (
    "feed_id bigint, parcel struct<received_at: timestamp, prediction: double, expected: double>, "
    "label struct<labelled_at: timestamp, label_id: bigint, cover_type: int>, batch bigint"
)


def parcel_states(feed: DataFrame, labels: DataFrame, tree: trees.Tree | trees.NodeTable) -> DataFrame:
    """Per feed_id: its first arrival with prediction and expected accuracy, and its latest label.

    ``feed`` and ``labels`` may be streams or tables. Rows without a feed_id, parcels without an
    arrival time and labels that name no cover class take no part.
    """
    scored = predict(feed.where("feed_id is not null and received_at is not null"), tree)
    expected = F.element_at("probability", F.col("prediction").cast("int") + 1)
    parcels = scored.select("feed_id", F.struct("received_at", "prediction", expected.alias("expected")).alias("parcel"))
    valid = labels.where(F.col("feed_id").isNotNull() & F.col("Cover_Type").isin([int(c) for c in CLASSES]))
    confirmed = valid.select("feed_id", F.struct("labelled_at", "label_id", F.col("Cover_Type").alias("cover_type")).alias("label"))
    both = parcels.unionByName(confirmed, allowMissingColumns=True)
    return both.groupBy("feed_id").agg(F.min("parcel").alias("parcel"), F.max("label").alias("label"))


def daily_accuracy(states: DataFrame) -> DataFrame:
    """Per UTC day of arrival: parcels, those labelled and scored, and the accuracy found and expected."""
    day = F.expr("date_from_unix_date(cast(floor(unix_micros(parcel.received_at) / 86400000000) as int))")
    counted = F.col("label").isNotNull() & F.col("parcel.prediction").isNotNull()
    right = counted & (F.col("parcel.prediction") == F.col("label.cover_type"))
    return (
        states.where("parcel is not null")
        .groupBy(day.alias("received_on"))
        .agg(
            F.count("*").alias("n_parcels"),
            F.count_if(counted).alias("n_labelled"),
            F.count_if(right).alias("n_correct"),
            F.avg(F.when(counted, right.cast("double"))).alias("accuracy"),
            F.avg(F.when(counted, F.col("parcel.expected"))).alias("expected_accuracy"),
        )
    )


def start_accuracy_stream(
    spark: SparkSession,
    feed_path: str,
    labels_path: str,
    tree: trees.Tree | trees.NodeTable,
    states_dir: str,
    checkpoint_dir: str,
    *,
    max_files_per_trigger: int | None = None,
):
    """Process what has arrived in both folders since the last call; returns the StreamingQuery."""
    feed = read_stream(spark, feed_path, FEED_SCHEMA, max_files_per_trigger)
    labels = read_stream(spark, labels_path, PARCEL_LABEL_SCHEMA, max_files_per_trigger)

    def keep(changed: DataFrame, batch: int) -> None:
        changed.withColumn("batch", F.lit(batch).cast("bigint")).write.mode("append").parquet(states_dir)

    stream = parcel_states(feed, labels, tree).writeStream.outputMode("update").foreachBatch(keep)
    return stream.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()


def current_states(spark: SparkSession, states_dir: str) -> DataFrame:
    """The last written state of every parcel."""
    written = spark.read.schema(STATE_SCHEMA).parquet(states_dir)
    return written.groupBy("feed_id").agg(F.max_by(F.struct("parcel", "label"), "batch").alias("last")).select("feed_id", "last.*")


def live_accuracy_report(
    spark: SparkSession, tables_dir: str, model_name: str = "cover_tree_onehot", output_dir: str | None = None, registry_dir: str | None = None
) -> DataFrame:
    """Daily accuracy of the production tree on the feed, from labels confirmed since.

    A repeated call reads only new parcels and labels, unless another version is in production.
    """
    tree = production_tree(spark, tables_dir, model_name, registry_dir)
    sources = [table_path(tables_dir, name) for name in (FEED, PARCEL_LABELS)]
    base = output_dir or stream_dir(spark, "live_accuracy", sources, tree.model_uri)
    states = os.path.join(base, "states")
    start_accuracy_stream(spark, *sources, tree, states, os.path.join(base, "checkpoint")).awaitTermination()
    return daily_accuracy(current_states(spark, states))
