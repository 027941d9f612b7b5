"""Cutting lineage, and connected components of a link table, for the operators of this package."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.session import work_dir


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the session's shared checkpoint folder.

    A lost executor takes nothing with it: the rows are read again from that folder. Collecting
    garbage first lets Spark delete the shuffle files that only earlier, finished steps used; by
    itself it does so every half hour. Python goes first, as its DataFrames hold on to Spark's.
    """
    work_dir(df.sparkSession)
    gc.collect()
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a, b): one row (node, root) per node, root its least node.

    Two steps alternate until nothing changes: every node hangs its larger neighbours, then its
    smaller ones, from the least node next to it. Neither step adds links, and the number of rounds
    grows with the logarithm of the longest chain.
    """
    edges = kept(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node <> root").distinct())
    before = None
    while (state := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()) != before:
        before = state
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), "node").alias("least"))
        edges = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = edges.groupBy("node").agg(F.min("root").alias("least"))
        edges = kept(edges.join(least, "node").select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root")).where("node <> root").distinct())
    return edges.union(edges.select(F.col("root").alias("node"), "root").distinct())


def named_classes(sized: DataFrame, classes: DataFrame) -> DataFrame:
    """``sized`` (doc_id, text_id, n_shingles) with ``component_id``, the least doc_id of its class of texts.

    ``classes`` (node, root) places texts; one that it lacks is a class of its own. Rows without
    shingles are alone. Ids are worked out per text, so copies meet them in one last join.
    """
    texts = sized.where("n_shingles > 0").groupBy("text_id").agg(F.min("doc_id").alias("least"))
    placed = texts.join(classes.withColumnRenamed("node", "text_id"), "text_id", "left").withColumn("root", F.coalesce("root", "text_id"))
    names = placed.join(placed.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("text_id", "component_id")
    named = sized.select("doc_id", "text_id", "n_shingles").join(names, "text_id", "left")
    return named.select("doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
