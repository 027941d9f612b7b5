"""Batches of documents of similar length: bucket limits that waste the least padding, filled to a token budget."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylva.llm.staging import kept
from sylva.llm.words import word_hashes
from sylva.sources.tables import read_table

BUCKETS = 16
TOKEN_BUDGET = 65_536


@F.arrow_udf(T.LongType())
def n_words(texts: pa.Array) -> pa.Array:
    """Words of each text, 0 for null."""
    return pa.array([len(x) for x in word_hashes(texts)], pa.int64())


def best_limits(lengths: np.ndarray, counts: np.ndarray, totals: np.ndarray, buckets: int) -> list[int]:
    """Upper limits of at most ``buckets`` buckets that minimise padding over a histogram.

    ``lengths`` are the ascending candidate limits, with the documents that each one admits beyond
    the one before, and their tokens. Dynamic programming: the best split of the first j candidates
    into k buckets extends the best split of some i < j into k - 1.
    """
    m = len(lengths)
    n, t = np.concatenate(([0], np.cumsum(counts))), np.concatenate(([0], np.cumsum(totals)))
    cost = np.full((m + 1, m + 1), np.inf)
    upper = np.triu_indices(m + 1, 1)
    cost[upper] = lengths[upper[1] - 1] * (n[upper[1]] - n[upper[0]]).astype(float) - (t[upper[1]] - t[upper[0]])
    best, came = np.full(m + 1, np.inf), []
    best[0] = 0
    for _ in range(min(buckets, m)):
        ways = best[:, None] + cost
        came.append(ways.argmin(axis=0))
        best = ways.min(axis=0)
    limits, j = [], m
    for step in reversed(came):
        if not j:
            break
        limits.append(int(lengths[j - 1]))
        j = int(step[j])
    return limits[::-1]


def length_batches(docs: DataFrame, buckets: int = BUCKETS, token_budget: int = TOKEN_BUDGET) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its length, padded length, batch and place in the batch.

    A batch holds documents of one bucket, as many as fit the token budget at the bucket's padded
    length, and at least one. Empty and null texts have length 0 and go to the shortest bucket.
    The histogram has at most 128 candidate limits per doubling of length, so it stays small.
    """
    rows = kept(docs.select("doc_id", n_words("text").alias("n_tokens")).withColumn("place", F.monotonically_increasing_id()))
    step = F.greatest(F.lit(8), F.pow(F.lit(2.0), F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))) - 7))
    rows = rows.withColumn("limit", (F.greatest(F.ceil(F.col("n_tokens") / step), F.lit(1)) * step).cast("long"))
    found = rows.groupBy("limit").agg(F.count("*").alias("n"), F.sum("n_tokens").alias("t")).orderBy("limit").collect()
    limits = best_limits(*(np.array([r[k] for r in found], np.int64) for k in range(3)), buckets) if found else [8]
    rows = rows.withColumn("padded_length", F.element_at(F.filter(F.array(*map(F.lit, limits)), lambda x: x >= F.col("limit")), 1).cast("long"))

    # number the documents of a bucket part by part: places count on from the parts before
    rows = rows.withColumn("part", F.shiftright("place", 33))
    before = Window.partitionBy("padded_length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("padded_length", "part").agg(F.count("*").alias("n")).withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    within = F.row_number().over(Window.partitionBy("padded_length", "part").orderBy("place")) - 1
    numbered = rows.withColumn("within", within).join(parts, ["padded_length", "part"]).withColumn("number", F.col("within") + F.col("offset"))
    capacity = F.greatest(F.floor(F.lit(token_budget) / F.col("padded_length")), F.lit(1))
    return numbered.select("doc_id", "n_tokens", "padded_length", F.floor(F.col("number") / capacity).alias("batch"), (F.col("number") % capacity).alias("slot"))


def document_batches(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in length-bucketed batches of 65,536 tokens."""
    return length_batches(read_table(spark, tables, "documents"))
