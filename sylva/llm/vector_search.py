"""Approximate nearest neighbours by cosine over balanced posting lists.

A bounded sample gives the centroids of the lists. Every vector is indexed in its nearest list and,
near a border, in others as well, found by an in-memory neighbour graph. A query opens all lists
whose centroids are nearly as close as the nearest one; members are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylva.llm.staging import kept
from sylva.sources.tables import read_table

#: Vectors sampled to fit the centroids, in the order of a hash of vec_id.
SAMPLE = 20_000
LIST_SIZE, MAX_LISTS = 400, 4096
#: Lists that a vector is copied to, at most; and how much farther than the nearest centroid, as a
#: ratio of cosine distances, the centroids of those lists and of the lists that a query opens may be.
#: The opened lists have no fixed number: the more lists there are, the more of them hold neighbours.
COPIES, COPY_RATIO = 3, 1.15
PROBE_RATIO = 1.6
#: Members and queries that one task compares at a time; longer lists are dealt out.
CHUNK, QUERY_CHUNK = 8192, 1024


def _unit(x: np.ndarray) -> np.ndarray:
    """Rows of length 1. Scaling by the largest component first keeps very small and large ones in range."""
    x = x.astype(np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)


@dataclass
class Lists:
    """Unit centroids of the posting lists, and each one's neighbours in the search graph."""

    centroids: np.ndarray
    neighbours: np.ndarray

    def nearest(self, vectors: np.ndarray, width: int, ratio: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(row, list) pairs of the lists within ``ratio`` of the nearest, ``width`` at most per row."""
        beam = min(2 * width, len(self.centroids))
        for at in range(0, len(vectors), 256):
            x = _unit(vectors[at : at + 256])
            rows = np.arange(len(x))[:, None]
            score = np.full((len(x), len(self.centroids)), -np.inf, np.float32)
            open_ = np.tile(np.linspace(0, len(self.centroids) - 1, beam).astype(int), (len(x), 1))
            score[rows, open_] = np.einsum("id,ijd->ij", x, self.centroids[open_])
            while True:
                near = self.neighbours[open_].reshape(len(x), -1)
                score[rows, near] = np.einsum("id,ijd->ij", x, self.centroids[near])
                best = np.argpartition(-score, beam - 1, axis=1)[:, :beam]
                if (np.sort(best, axis=1) == np.sort(open_, axis=1)).all():
                    break
                open_ = best
            found = np.take_along_axis(score, open_, axis=1)
            order = np.argsort(-found, axis=1, kind="stable")[:, :width]
            found, lists = np.take_along_axis(found, order, axis=1), np.take_along_axis(open_, order, axis=1)
            row, place = np.nonzero(1 - found <= ratio * (1 - found[:, :1]) + 1e-6)
            yield row + at, lists[row, place]

    def within(self, vectors: np.ndarray, ratio: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(row, list) pairs of all lists within ``ratio`` of the nearest."""
        for at in range(0, len(vectors), 64):
            far = 1 - _unit(vectors[at : at + 64]) @ self.centroids.T
            row, found = np.nonzero(far <= ratio * far.min(axis=1, keepdims=True) + 1e-6)
            yield row + at, found


def fit_lists(sample: np.ndarray, n_lists: int, rounds: int = 12, degree: int = 16) -> Lists:
    """Spherical k-means in which full lists repel, so that list sizes stay balanced."""
    x = _unit(sample)
    n_lists = min(n_lists, len(x))
    centroids = x[np.random.default_rng(3).choice(len(x), n_lists, replace=False)]
    load = np.ones(n_lists)
    for _ in range(rounds):
        own = np.concatenate([np.argmax(x[i : i + 2048] @ centroids.T - 0.05 * np.log(load), axis=1) for i in range(0, len(x), 2048)])
        size = np.bincount(own, minlength=n_lists)
        load = np.sqrt(load * np.maximum(size, 0.1) * n_lists / len(x))
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, x)
        norm = np.linalg.norm(sums, axis=1)
        centroids[norm > 0] = sums[norm > 0] / norm[norm > 0, None]
    near = np.concatenate([np.argsort(-(centroids[i : i + 512] @ centroids.T), axis=1, kind="stable")[:, : degree + 1] for i in range(0, n_lists, 512)])
    return Lists(centroids, near)


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _in_lists(pairs: Callable[[np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for row, found in pairs(_matrix(batch.column("vector"))):
                    yield pa.record_batch([pa.array(found, pa.int32()), *batch.take(pa.array(row)).columns], ["list", "id", "vector"])

    return run


def _compare(k: int):
    def run(queries: pa.Table, members: pa.Table) -> pa.Table:
        out: list[tuple[int, int, float]] = []
        if queries.num_rows and members.num_rows:
            q, m = (_matrix(t["vector"]).astype(np.float64) for t in (queries, members))
            q, m = (x * np.exp2(-np.frexp(np.abs(x).max(axis=1, keepdims=True))[1].astype(np.float64)) for x in (q, m))  # exact, and leaves cosines as they are
            ids, lengths = members["id"].to_numpy(), np.sqrt((m * m).sum(axis=1))
            for query, x in zip(queries["id"].to_pylist(), q, strict=True):
                rough = np.where(ids == query, -np.inf, m @ x / lengths)
                least = np.partition(rough, max(len(rough) - k, 0))[max(len(rough) - k, 0)]
                near = np.flatnonzero((rough >= least - 1e-9) & (ids != query))
                score = (m[near] * x).sum(axis=1) / (lengths[near] * np.sqrt((x * x).sum()))  # equal vectors get equal scores
                for i in np.lexsort((ids[near], -score))[:k]:
                    out.append((query, int(ids[near[i]]), float(score[i])))
        return pa.table([pa.array([r[i] for r in out], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` (vec_id, embedding) nearest to each of ``queries`` (the same columns).

    Returns query_id, rank (from 1), vec_id and score, the cosine in double precision; ties go to the
    smaller vec_id. A row with the query's own vec_id is no candidate. Rows without an id, and vectors
    that are null, zero or hold null or non-finite components, take no part; repeated rows count once.
    """
    spark = vectors.sparkSession
    pick = lambda df: df.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    members, asked = pick(vectors), pick(queries)
    n = members.count()
    schema = "query_id long, rank int, vec_id long, score double"
    if not n:
        return spark.createDataFrame([], schema)
    sample = members.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
    lists = fit_lists(_matrix(sample["vector"]), min(MAX_LISTS, max(1, n // LIST_SIZE)))

    kind = f"list int, {members.schema.simpleString()[7:-1].replace('id:', 'id ').replace('vector:', 'vector ').replace(',', ', ')}"
    indexed = kept(members.mapInArrow(_in_lists(lambda x: lists.nearest(x, COPIES, COPY_RATIO)), kind))
    searched = kept(asked.mapInArrow(_in_lists(lambda x: lists.within(x, PROBE_RATIO)), kind))
    parts = lambda df, size, name: df.groupBy("list").agg(F.ceil(F.count("*") / size).cast("int").alias(name))
    plan = parts(indexed, CHUNK, "parts").join(parts(searched, QUERY_CHUNK, "query_parts"), "list")
    deal = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = searched.join(plan, "list").withColumn("query_part", deal("query_parts")).withColumn("part", every("parts"))
    right = indexed.join(plan, "list").withColumn("part", deal("parts")).withColumn("query_part", every("query_parts"))
    keys = ["list", "part", "query_part"]
    grouped = [df.select(*keys, "id", "vector").groupBy(*keys) for df in (left, right)]
    found = grouped[0].cogroup(grouped[1]).applyInArrow(_compare(k), "query_id long, vec_id long, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, tables, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
