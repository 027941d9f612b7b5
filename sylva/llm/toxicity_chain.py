"""Toxicity by a chain of linear classifiers: each category's model also sees the earlier ones' probabilities.

While training, those probabilities come from models that did not see the row (k folds), so a later
model learns how far to trust an earlier one on new texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.llm.words import LETTERS, distinct, word_hashes
from sylva.sources.tables import read_table

#: Labelled documents used for fitting, the first in the order of a hash of doc_id.
MAX_TRAINING_ROWS = 12_000
#: Words that a model looks for: those whose presence depends most on the category.
TELLING_WORDS = 256
FOLDS = 3
_SHAPE = 2  # columns beside the words: length, and share of distinct words


def _shape(distinct: np.ndarray, n: np.ndarray) -> np.ndarray:
    return np.column_stack((np.log1p(n) / 10, distinct / np.maximum(n, 1)))


@dataclass
class Linear:
    """A logistic model over telling words, text shape and earlier categories' probabilities."""

    words: np.ndarray
    weights: np.ndarray

    def probability(self, found: np.ndarray, bounds: np.ndarray, others: np.ndarray) -> np.ndarray:
        """``found``: the distinct words of all texts, those of text i between bounds i and i + 1."""
        score = self.weights[0] + others @ self.weights[1 : 1 + others.shape[1]]
        at = np.minimum(np.searchsorted(self.words, found), len(self.words) - 1)
        gain = np.where(self.words[at] == found, self.weights[1 + others.shape[1] :][at], 0.0)
        sums = np.concatenate(([0.0], np.cumsum(gain)))
        return 1 / (1 + np.exp(-np.clip(score + sums[bounds[1:]] - sums[bounds[:-1]], -30, 30)))


def _fit(found: np.ndarray, bounds: np.ndarray, others: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> Linear:
    """Newton's method on the words with the largest chi-square statistic for ``y``."""
    rows = np.repeat(np.arange(len(y)), np.diff(bounds))
    words, code = np.unique(found, return_inverse=True)
    total, hits = np.bincount(code, minlength=len(words)), np.bincount(code, weights=y[rows], minlength=len(words))
    share = y.mean()
    chi = (hits - total * share) ** 2 / np.maximum(total * share * (1 - share), 1e-9)
    best = np.sort(np.argsort(-chi, kind="stable")[:TELLING_WORDS])
    place = np.full(len(words), -1)
    place[best] = np.arange(len(best))
    first = 1 + others.shape[1]
    x = np.zeros((len(y), first + len(best)))
    x[:, 0], x[:, 1:first] = 1, others
    seen = place[code] >= 0
    x[rows[seen], first + place[code][seen]] = 1
    weights, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[0] = 1e-6
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        weights += np.linalg.solve(hessian, x.T @ (y - p) - penalty * weights)
    return Linear(words[best] if len(best) else np.zeros(1, np.uint64), weights if len(best) else np.append(weights, 0.0))


@dataclass
class Chain:
    """A fitted chain: one model per category, in order."""

    categories: list[str]
    models: list[Linear]

    def probabilities(self, found: np.ndarray, bounds: np.ndarray, shape: np.ndarray) -> np.ndarray:
        others = shape
        for model in self.models:
            others = np.column_stack((others, model.probability(found, bounds, others)))
        return others[:, _SHAPE:]


def _distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found, counts, n = [], [], []
    for words in word_hashes(texts, LETTERS):
        found.append(distinct(words)[0])
        counts.append(len(found[-1]))
        n.append(len(words))
    return np.concatenate(found or [np.zeros(0, np.uint64)]), np.cumsum([0, *counts]), _shape(np.array(counts, float), np.array(n, float))


def fit_chain(rows: DataFrame, categories: list[str], folds: int = FOLDS) -> Chain:
    """Fit a chain on ``rows`` (text and one 0/1 column per category, none null); all rows are held on the driver.

    Without rows there is nothing to learn: the chain then finds every category as good as impossible.
    """
    y = rows.select("doc_id", *categories, "text").mapInArrow(_word_rows, rows.select("doc_id", *(F.col(x).cast("double").alias(x) for x in categories), F.expr("cast(array() as array<bigint>) as words"), F.lit(0.0).alias("length"), F.lit(0.0).alias("distinct")).schema).toArrow().combine_chunks().sort_by("doc_id")
    if not y.num_rows:
        return Chain(categories, [Linear(np.zeros(1, np.uint64), np.append(-30.0, np.zeros(_SHAPE + i + 1))) for i in range(len(categories))])
    words = y["words"].combine_chunks()
    found, bounds = words.flatten().to_numpy().view(np.uint64), np.concatenate(([0], np.cumsum(words.value_lengths().to_numpy())))
    others = np.column_stack((y["length"].to_numpy(), y["distinct"].to_numpy()))
    fold = np.arange(len(words)) % folds
    models = []
    for category in categories:
        target = y[category].to_numpy()
        models.append(_fit(found, bounds, others, target))
        unseen = np.full(len(target), target.mean())
        for k in range(folds):
            out, kept = np.flatnonzero(fold == k), np.flatnonzero(fold != k)
            if len(kept) and len(out):
                unseen[out] = _fit(*_part(found, bounds, kept), others[kept], target[kept]).probability(*_part(found, bounds, out), others[out])
        others = np.column_stack((others, unseen))
    return Chain(categories, models)


def _part(found: np.ndarray, bounds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([found[bounds[i] : bounds[i + 1]] for i in rows]), np.concatenate(([0], np.cumsum(np.diff(bounds)[rows])))


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, bounds, shape = _distinct_words(batch.column("text"))
        words = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(found.view(np.int64)))
        labels = [x.cast(pa.float64()) for x in batch.columns[1:-1]]
        yield pa.record_batch([batch.column(0), *labels, words, pa.array(shape[:, 0]), pa.array(shape[:, 1])], [*batch.schema.names[:-1], "words", "length", "distinct"])


def labelled_sample(docs: DataFrame, labels: DataFrame, categories: list[str], max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """At most ``max_rows`` documents with all their labels; of several label rows the least counts."""
    chosen = labels.dropna(subset=["doc_id", *categories]).groupBy("doc_id").agg(F.min(F.struct(*categories)).alias("y"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).select("doc_id", "y.*")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most max_rows small rows


def probabilities(text: Column, chain: Chain) -> Column:
    """The probability of each of the chain's categories, as an array in their order."""

    @F.arrow_udf("array<double>")
    def score(texts: pa.Array) -> pa.Array:
        found = chain.probabilities(*_distinct_words(texts))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]), pa.array(found.ravel()))

    return score(text)


def table_chain(docs: DataFrame, labels: DataFrame) -> Chain:
    """A chain for low quality, then toxicity, from ``labels`` (doc_id, quality, toxic)."""
    labels = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), F.col("toxic").alias("is_toxic"))
    return fit_chain(labelled_sample(docs, labels, ["low_quality", "is_toxic"]), ["low_quality", "is_toxic"])


def is_toxic(text: Column, chain: Chain, threshold: float = 0.5) -> Column:
    """Whether the chain's last probability reaches the threshold; never for a null or empty text."""
    last = probabilities(text, chain)[len(chain.categories) - 1]
    return (F.coalesce(F.length(text), F.lit(0)) > 0) & (last >= threshold)


def toxicity(docs: DataFrame, chain: Chain, threshold: float = 0.5) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): each category's probability, and ``toxic``.

    ``toxic`` says whether the last category's probability reaches the threshold. A null or empty
    text has no words and is never toxic. Repeated rows get equal results; other columns are ignored.
    """
    p = docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("n"), probabilities(F.col("text"), chain).alias("p"))
    return p.select("doc_id", *(F.col("p")[i].alias(f"p_{x}") for i, x in enumerate(chain.categories)), ((F.col("n") > 0) & (F.col("p")[len(chain.categories) - 1] >= threshold)).alias("toxic"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Low-quality and toxicity probabilities of all documents, by a chain fitted on the labels table."""
    docs = read_table(spark, tables, "documents")
    return toxicity(docs, table_chain(docs, read_table(spark, tables, "labels")))
