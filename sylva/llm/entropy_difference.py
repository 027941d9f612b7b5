"""Cross-entropy difference: how much better a target corpus explains a document than the background does.

Two bigram models, of the target and of the whole corpus, share one vocabulary, every word of the
corpus, and one smoothing. A document's score is the mean difference of their losses per word; low
scores read like the target.

The counts stay a distributed table, which grows with the corpus. Documents are dealt into blocks;
each block asks for the counts of its own word pairs and is scored with just those.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.llm.words import distinct, mix, word_hashes
from sylva.sources.tables import read_table

#: Bytes of text in a block, on average.
BLOCK_BYTES = 8 << 20
#: Weight of the shorter context against the counts of a longer one.
SMOOTHING = 8.0
#: Keys beside those of words and pairs: the number of all words, and the start of a text.
_ALL, _START = np.uint64(0), np.uint64(1)
_BEFORE = np.uint64(0x9E3779B97F4A7C15)


def _grams(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words in order, the word before each, the key of both together, and the text each is in."""
    found = [words for chunk in texts.chunks for words in word_hashes(chunk)]
    words = np.concatenate([np.zeros(0, np.uint64), *found])
    sizes = np.array([len(x) for x in found], np.int64)
    before = np.roll(words, 1)
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = _START
    return words, before, mix(before * _BEFORE + words), np.repeat(np.arange(len(sizes)), sizes)


def _distinct_grams(words: np.ndarray, before: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return distinct(np.concatenate((words, before[before == _START], pairs, np.full(len(words), _ALL))))


def _packed(grams: np.ndarray) -> np.ndarray:
    """The six low bytes of each gram. Grams are packed per bucket, so the bucket tells them apart as well."""
    return np.ascontiguousarray(grams.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6])


def _unpacked(data: bytes) -> np.ndarray:
    grams = np.zeros((len(data) // 6, 8), np.uint8)
    grams[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return grams.view("<u8").ravel()


def _written(counts: np.ndarray) -> bytes:
    """Counts as all their first bytes, then all their second ones, and so on: most are zeros, which compress well."""
    return np.ascontiguousarray(counts.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes()


def _read(data: list[bytes]) -> np.ndarray:
    parts = [np.ascontiguousarray(np.frombuffer(x, np.uint8).reshape(8, -1).T).view("<i8").ravel() for x in data]
    return np.concatenate([np.zeros(0, np.int64), *parts])


def _in_buckets(grams: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that sorts a block's grams by bucket, the buckets that it has, and where each begins."""
    bucket = (grams % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    found, sizes = distinct(bucket)
    return order, found, np.concatenate(([0], np.cumsum(sizes)))


def _block_counts(buckets: int):
    """How often a block has each word and pair, in all of its texts and in those of the target."""

    def run(block: pa.Table, target: pa.Table) -> pa.Table:
        rows: list[tuple[int, int, bytes, bytes, bytes]] = []
        if len(block):
            words, before, pairs, text = _grams(block["text"])
            wanted = pc.is_in(block["doc_id"], value_set=target["doc_id"].combine_chunks()).to_numpy()[text]
            grams, n = _distinct_grams(words, before, pairs)
            near, n_near = _distinct_grams(words[wanted], before[wanted], pairs[wanted])
            n_target = np.zeros(len(grams), np.int64)
            n_target[np.searchsorted(grams, near)] = n_near
            order, found, at = _in_buckets(grams, buckets)
            packed, n, n_target = _packed(grams[order] // np.uint64(buckets)), n[order], n_target[order]
            here = block["block"][0].as_py()
            rows = [(b, here, packed[i:j].tobytes(), _written(n[i:j]), _written(n_target[i:j])) for b, i, j in zip(found.tolist(), at[:-1], at[1:], strict=True)]
        types = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
        return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], ["bucket", "block", "grams", "n", "n_target"])

    return run


def _corpus_counts(bucket: pa.Table) -> pa.Table:
    """The counts of a bucket's grams over all blocks, for each block in the order in which it sent them."""
    parts = [_unpacked(x) for x in bucket["grams"].to_pylist()]
    _, code = np.unique(np.concatenate(parts), return_inverse=True)
    ends = np.cumsum([len(x) for x in parts])[:-1]
    columns = []
    for name in ("n", "n_target"):
        totals = np.bincount(code, weights=_read(bucket[name].to_pylist())).astype(np.int64)
        columns.append(pa.array([_written(x) for x in np.split(totals[code], ends)], pa.binary()))
    return pa.table([bucket["block"], bucket["bucket"], *columns], ["block", "bucket", "n", "n_target"])


def _scored(buckets: int):
    def run(block: pa.Table, counts: pa.Table) -> pa.Table:
        words, before, pairs, text = _grams(block["text"])
        grams, _ = _distinct_grams(words, before, pairs)
        order, counts = _in_buckets(grams, buckets)[0], counts.sort_by("bucket")
        known = np.zeros((2, len(grams)), np.int64)
        for row, name in zip(known, ("n", "n_target"), strict=True):
            row[order] = _read(counts[name].to_pylist())
        known[:, known[0] == 1] = 0
        count = lambda keys: known[:, np.searchsorted(grams, keys)]

        all_words, target_words = count(_ALL) if len(words) else (0, 0)
        single, context, both = count(words), count(before), count(pairs)
        far = np.maximum(single[0], 1) / max(all_words, 1)
        near = (single[1] + SMOOTHING * far) / (target_words + SMOOTHING)
        sizes = np.bincount(text, minlength=len(block))
        losses = []
        for i, share in ((1, near), (0, far)):
            loss = -np.log((both[i] + SMOOTHING * share) / (context[i] + SMOOTHING))
            losses.append(pa.array(np.bincount(text, weights=loss, minlength=len(block)) / np.maximum(sizes, 1), mask=sizes == 0))
        return pa.table([block["doc_id"], pa.array(sizes), *losses], ["doc_id", "n_words", "target_loss", "background_loss"])

    return run


def entropy_differences(docs: DataFrame, target: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): words, loss under both models, and their difference.

    The rows whose doc_id is in ``target`` are the target corpus, all rows the background. Words and
    pairs that occur only once in the corpus tell nothing and count as unseen. Texts that are null
    or without words have null losses. Repeated rows count as often as they occur.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = size // BLOCK_BYTES + 1  # of blocks, and of buckets of grams: both keep their size as the corpus grows
    block = lambda *key: F.pmod(F.xxhash64(*key), F.lit(n)).alias("block")
    blocks = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").select("*", block(F.coalesce("doc_id", F.xxhash64("text")))).groupBy("block")
    wanted = target.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id")).distinct().select("*", block("doc_id")).groupBy("block")
    asked = blocks.cogroup(wanted).applyInArrow(_block_counts(n), "bucket bigint, block bigint, grams binary, n binary, n_target binary")
    # a block sends each gram once, so no bucket grows with a frequent word
    counts = asked.groupBy("bucket").applyInArrow(_corpus_counts, "block bigint, bucket bigint, n binary, n_target binary")
    scored = blocks.cogroup(counts.groupBy("block")).applyInArrow(_scored(n), "doc_id bigint, n_words bigint, target_loss double, background_loss double")
    return scored.withColumn("difference", F.col("target_loss") - F.col("background_loss"))


def document_entropy_differences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents against a target of those labelled good and not toxic."""
    return entropy_differences(read_table(spark, tables, "documents"), read_table(spark, tables, "labels").where("quality = 1 and toxic = 0"))
