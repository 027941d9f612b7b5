"""Near duplicates by MinHash: one-permutation hashing, banded buckets and star-shaped candidates.

One hash of every shingle serves all bins of a signature: a bin keeps the least hash that falls into
it. An empty bin borrows from a filled one, picked by a fixed random order of its own (Shrivastava's
optimal densification, 2017), so short texts get signatures as good as long ones. Texts that agree
in all bins of a band share a bucket.

Members of a bucket are candidates of one of them only, the centre of a star. Buckets whose members
stay in different classes may hide links between the points of the star; their members are compared
in blocks, class against class. Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylva.llm.marks import is_marked, marks
from sylva.llm.staging import components, kept, named_classes
from sylva.llm.words import WIDTH, mix, shingle_set, word_hashes
from sylva.sources.tables import read_table

#: Least similarity in hundredths.
PERCENT = 85
#: Texts of that similarity share none of the buckets once in 700 million pairs.
BANDS, ROWS = 64, 8
BINS = BANDS * ROWS
#: Shingles of the texts that are compared with others at a time.
BLOCK = 1 << 18
#: Bits of the bitmap of texts whose sets are compared.
COMPARED = 1 << 26

_random = np.random.default_rng(11)
#: For each filled bin (row), its place in the order in which each bin (column) looks for one; its own comes first.
_TURN = np.argsort(_random.random((BINS, BINS)), axis=0).astype(np.uint16) + np.uint16(1)
np.fill_diagonal(_TURN, 0)
_PLACES = _random.integers(1, 2**62, ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BANDS = _random.integers(1, 2**63, BANDS, dtype=np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The bins of an ascending, non-empty array of 64-bit shingle hashes."""
    bins = (shingles >> np.int64(64 - BINS.bit_length() + 1)) + BINS // 2
    first = np.flatnonzero(np.concatenate(([True], bins[1:] != bins[:-1])))
    if len(first) == BINS:
        return shingles[first]
    return shingles[first][np.argmin(_TURN[bins[first]], axis=0)]


def buckets(shingles: np.ndarray) -> np.ndarray:
    """The bucket of each band of a text's signature."""
    bands = signature(shingles).view(np.uint64).reshape(BANDS, ROWS)
    return mix((bands * _PLACES).sum(axis=1, dtype=np.uint64) + _BANDS).view(np.int64)


def _signed(width: int):
    """Set sizes of all rows; buckets of each text where a task meets it first, as its copies share them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            sizes, counts, found = [], [0], [np.zeros(0, np.int64)]
            for text_id, words in zip(batch.column("text_id").to_pylist(), word_hashes(batch.column("text")), strict=True):
                shingles = shingle_set(words, width)
                sizes.append(len(shingles))
                counts.append(0)
                if len(shingles) and text_id not in seen:
                    seen.add(text_id)
                    found.append(buckets(shingles))
                    counts[-1] = BANDS
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), pa.array(np.concatenate(found)))
            yield pa.record_batch([batch.column("doc_id"), batch.column("text_id"), pa.array(sizes, pa.int64()), lists], ["doc_id", "text_id", "n_shingles", "buckets"])

    return run


def _sets(width: int, marked):
    """The shingle sets of marked texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(is_marked(marked.value, batch.column("text_id").to_numpy())))
            sets = [shingle_set(words, width) for words in word_hashes(batch.column("text"))]
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *sets])))
            yield pa.record_batch([batch.column("text_id"), lists], ["text_id", "shingles"])

    return run


def _compared(percent: int):
    """Links that join all linked texts of two blocks whose classes differ."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                links = list(_new_links(*(column[i].values for column in batch.columns), percent))
                yield pa.record_batch([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    return run


def _new_links(texts: pa.StructArray, others: pa.StructArray, percent: int) -> Iterator[tuple[int, int]]:
    ids, roots = others.field("text_id").to_numpy(), others.field("root").to_numpy()
    sizes, flat = others.field("shingles").value_lengths().to_numpy(), others.field("shingles").flatten().to_numpy()
    order = np.argsort(flat)
    known, owner = flat[order], np.repeat(np.arange(len(ids)), sizes)[order]
    for text_id, root, own in zip(texts.field("text_id").to_pylist(), texts.field("root").to_pylist(), texts.field("shingles"), strict=True):
        own = own.values.to_numpy()
        first, last = np.searchsorted(known, own), np.searchsorted(known, own, side="right")
        held = last - first
        places = np.arange(held.sum()) + np.repeat(first - np.cumsum(held) + held, held)
        shared = np.bincount(owner[places], minlength=len(ids))
        for i in np.flatnonzero((100 * shared >= percent * (len(own) + sizes - shared)) & (roots != root)).tolist():
            if roots[i] != root:
                yield text_id, int(ids[i])
                roots = np.where(roots == roots[i], root, roots)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose ``sets`` (text_id, shingles) are similar enough."""
    sides = [sets.select(F.col("text_id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab"]
    both = pairs.join(sides[1], "b").join(sides[0], "a").select("a", "b", F.size("set_a").alias("n_a"), F.size("set_b").alias("n_b"), F.size(F.array_intersect("set_a", "set_b")).alias("shared"))
    return both.where(100 * F.col("shared") >= percent * (F.col("n_a") + F.col("n_b") - F.col("shared"))).select("a", "b")


def near_duplicate_texts(signed: DataFrame, texts: DataFrame, percent: int = PERCENT, width: int = WIDTH) -> DataFrame:
    """Classes (node, root) of linked texts; ``signed`` has text_id and buckets, ``texts`` text_id and text."""
    dealt = signed.select(F.explode("buckets").alias("bucket"), "text_id").repartition("bucket")
    shared = dealt.groupBy("bucket").agg(F.min("text_id").alias("least"), F.max("text_id").alias("last")).where("least <> last")
    members = kept(dealt.join(shared, "bucket").select("bucket", "text_id", "least").distinct())
    marked = texts.sparkSession.sparkContext.broadcast(marks(members.select("text_id").distinct(), "text_id", COMPARED))
    sets = texts.mapInArrow(_sets(width, marked), "text_id bigint, shingles array<bigint>")
    sets = kept(sets.join(members.select("text_id").distinct(), "text_id", "left_semi").dropDuplicates(["text_id"]))

    # most texts are settled by one comparison, with the least text of all their buckets
    links = kept(confirmed(members.groupBy("text_id").agg(F.min("least").alias("b")).where("text_id <> b").select(F.col("text_id").alias("a"), "b"), sets, percent))
    members, classes = _undecided(members, links)
    stars = members.groupBy("bucket").agg(F.min(F.struct("text_id", "root")).alias("centre"))
    stars = members.join(stars, "bucket").where("root <> centre.root").select(F.col("text_id").alias("a"), F.col("centre.text_id").alias("b")).distinct()
    links = kept(links.union(confirmed(stars, sets, percent)))
    members, classes = _undecided(members, links)
    return components(links.union(between_classes(members, sets, percent)))


def _undecided(members: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The members (bucket, text_id, root) of buckets that hold several classes, and all classes."""
    classes = components(links)
    placed = members.select("bucket", "text_id").join(classes.withColumnRenamed("node", "text_id"), "text_id", "left").withColumn("root", F.coalesce("root", "text_id"))
    mixed = placed.groupBy("bucket").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x <> y").select("bucket")
    return kept(placed.join(mixed, "bucket", "left_semi")), classes


def between_classes(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between texts that share a bucket and not a class, found block against block."""
    bucket, size = Window.partitionBy("bucket"), F.size("shingles")
    so_far = F.sum(size).over(bucket.orderBy("root", "text_id").rowsBetween(Window.unboundedPreceding, -1))
    placed = members.join(sets, "text_id").withColumn("block", F.floor(F.coalesce(so_far, F.lit(0)) / BLOCK)).withColumn("whole", F.sum(size).over(bucket) <= BLOCK)
    blocks = kept(placed.groupBy("bucket", "block", "whole").agg(F.collect_list(F.struct("text_id", "root", "shingles")).alias("texts")))
    large = blocks.where("not whole")
    pairs = large.join(large.select("bucket", F.col("block").alias("other"), F.col("texts").alias("others")), "bucket").where("block <= other")
    return blocks.where("whole").select("texts", F.col("texts").alias("others")).union(pairs.select("texts", "others")).mapInArrow(_compared(percent), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, percent: int = PERCENT, width: int = WIDTH) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its set size, its class, and whether it stays.

    ``component_id`` is the least doc_id reachable over links of ``percent`` hundredths or more;
    ``kept`` marks that document. A null text, or one without words, has no shingles, is alone and
    stays. Repeated rows give repeated results; a null doc_id is kept and never names a class unless
    all its members lack one. Other columns are ignored.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    signed = kept(texts.mapInArrow(_signed(width), "doc_id bigint, text_id bigint, n_shingles bigint, buckets array<bigint>"))
    classes = near_duplicate_texts(signed, texts.select("text_id", "text"), percent, width)
    return named_classes(signed, classes).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near duplicates among all documents: five-word shingles, similarity 0.85 or more."""
    return near_duplicates(read_table(spark, tables, "documents"))
