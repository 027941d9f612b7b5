"""Daily accuracy from parcels and labels that arrive apart, against plain Python."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sylva.schema import PARCEL_LABEL_SCHEMA
from sylva.sources.tables import FEED, PARCEL_LABELS, read_table
from sylva.functions.routing import predict
from sylva.streaming import feed_scoring, live_accuracy


def plain_report(scored, labels):
    """``scored``: (feed_id, received_at, prediction, probability); ``labels``: (label_id, feed_id, labelled_at, class)."""
    first, last = {}, {}
    for feed_id, at, prediction, probability in scored:
        if feed_id is not None and at is not None and (feed_id not in first or at < first[feed_id][0]):
            first[feed_id] = at, prediction, probability
    for label_id, feed_id, at, cover_type in labels:
        if cover_type in range(1, 8) and (feed_id not in last or (at, label_id) > last[feed_id][:2]):
            last[feed_id] = at, label_id, cover_type
    days = defaultdict(lambda: [0, 0, 0, 0.0])
    for feed_id, (at, prediction, probability) in first.items():
        day = days[at.date()]
        day[0] += 1
        if feed_id in last and prediction is not None:
            day[1] += 1
            day[2] += last[feed_id][2] == prediction
            day[3] += probability[int(prediction)]
    return {d: (n, k, right, right / k if k else None, pytest.approx(total / k) if k else None) for d, (n, k, right, total) in days.items()}


def rows(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_report_matches_plain_counts_and_repeats(spark, small):
    tree = feed_scoring.production_tree(spark, small)
    scored = predict(read_table(spark, small, FEED), tree).select("feed_id", "received_at", "prediction", "probability").collect()
    want = plain_report(scored, read_table(spark, small, PARCEL_LABELS).select("label_id", "feed_id", "labelled_at", "Cover_Type").collect())
    assert rows(live_accuracy.live_accuracy_report(spark, small)) == want
    assert rows(live_accuracy.live_accuracy_report(spark, small)) == want


def test_labels_after_a_restart_correct_earlier_days(spark, small, tmp_path):
    """Three arrivals with a restart before each: parcels alone, their labels, then corrections and re-sent parcels."""
    tree = feed_scoring.production_tree(spark, small)
    feed = read_table(spark, small, FEED).where("feed_id is not null").orderBy("received_at", "feed_id").limit(60)
    feed = spark.createDataFrame(feed.collect(), feed.schema)
    ids = [r.feed_id for r in feed.select("feed_id").distinct().orderBy("feed_id").collect()]
    at = dt.datetime(2025, 8, 1)
    first = [(i, x, at, 1 + i % 7) for i, x in enumerate(ids[::2])] + [(900, ids[1], at, None), (901, ids[1], at, 8), (902, -5, at, 1)]
    later = [(1000 + i, x, at + dt.timedelta(days=1), 2) for i, x in enumerate(ids[::4])] + [(1, ids[2], at - dt.timedelta(days=9), 5)]
    again = feed.withColumn("received_at", F.col("received_at") + F.expr("interval 2 days"))

    folders = {name: str(tmp_path / name) for name in ("feed", "labels", "states", "checkpoint")}
    arrivals = [(feed, []), (None, first), (again, later)]
    seen, labels = [], []
    for parcels, new in arrivals:
        if parcels is not None:
            parcels.write.mode("append").parquet(folders["feed"])
            seen += predict(parcels, tree).select("feed_id", "received_at", "prediction", "probability").collect()
        spark.createDataFrame(new, PARCEL_LABEL_SCHEMA).write.mode("append").parquet(folders["labels"])
        labels += new
        query = live_accuracy.start_accuracy_stream(spark, folders["feed"], folders["labels"], tree, folders["states"], folders["checkpoint"], max_files_per_trigger=1)
        query.awaitTermination()
        assert rows(live_accuracy.daily_accuracy(live_accuracy.current_states(spark, folders["states"]))) == plain_report(seen, labels)
    # a batch that is written again after a failure changes nothing
    spark.read.parquet(folders["states"]).write.parquet(str(tmp_path / "repeated"))
    spark.read.parquet(str(tmp_path / "repeated")).write.mode("append").parquet(folders["states"])
    assert rows(live_accuracy.daily_accuracy(live_accuracy.current_states(spark, folders["states"]))) == plain_report(seen, labels)
