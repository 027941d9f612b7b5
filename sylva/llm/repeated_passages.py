"""Passages that repeat across documents, by content-defined chunking with a gear rolling hash.

A text is cut where the hash of its last 32 bytes is the least among its neighbours, so equal passages are
cut alike wherever they stand and whatever was inserted before them. Chunks are compared by digest;
from each shared chunk, both texts are then compared character by character as far as they agree.

Chunks are shuffled once. A chunk that many documents of a batch hold meets other batches as one row,
that of the batch's least document; the others are paired with that document on the spot.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylva.llm.marks import is_marked, marks
from sylva.llm.staging import kept
from sylva.llm.words import text_bytes
from sylva.sources.tables import read_table

_GEAR = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)
#: Bytes of a chunk. A cut's hash is the least of the 24 before and after it, which leaves few long chunks.
LEAST, MOST = 24, 1024
_EDGE = np.full(LEAST, 2**32 - 1, np.uint32)
#: Repeated text shorter than this many characters is a phrase, not a passage.
PASSAGE = 120
#: Bits of the bitmap of documents whose texts are compared.
COMPARED = 1 << 26


def cuts(data: np.ndarray) -> list[int]:
    """Where the chunks of one text's bytes end."""
    h = _GEAR[data]
    for width in (1, 2, 4, 8, 16):
        h[width:] += h[:-width] << np.uint32(width)
    near = np.concatenate((_EDGE, h, _EDGE))
    for width in (1, 2, 4, 8, 8):
        near = np.minimum(near[:-width], near[width:])
    ends, last = [], 0
    for end in (*(np.flatnonzero((h <= near[: len(h)]) & (h <= near[LEAST + 1 :])) + 1).tolist(), len(data)):
        while end - last > MOST:
            last += MOST
            ends.append(last)
        if end - last >= LEAST or end == len(data) > last:
            ends.append(end)
            last = end
    return ends


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = text_bytes(batch.column("text"))
        ids, digests, starts, stops = [], [], [], []
        for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), bounds[:-1], bounds[1:], strict=True):
            if a == b:
                continue
            text = data[a:b]
            ends = cuts(text)
            places = np.concatenate(([0], np.cumsum((text & 0xC0) != 0x80)))[[0, *ends]]
            raw = text.tobytes()
            digests += [xxhash.xxh3_64_intdigest(raw[i:j]) - 2**63 for i, j in zip([0, *ends], ends, strict=False)]
            ids += [doc_id] * len(ends)
            starts.append(places[:-1])
            stops.append(places[1:])
        none = [np.zeros(0, np.int64)]
        yield _paired(np.array(digests, np.int64), np.array(ids, np.int64), np.concatenate(starts or none), np.concatenate(stops or none))


def _paired(digests: np.ndarray, ids: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.RecordBatch:
    """The chunks of one batch, each with the least document of the batch that holds it, if that is another one."""
    order = np.lexsort((starts, ids, digests))
    digests, ids, starts, stops = digests[order], ids[order], starts[order], stops[order]
    begins = np.ones(len(digests), bool)
    begins[1:] = digests[1:] != digests[:-1]
    least = np.flatnonzero(begins)[np.cumsum(begins) - 1]
    alone = ids[least] == ids
    return pa.record_batch(
        [pa.array(digests), pa.array(ids), pa.array(starts, pa.int32()), pa.array(stops, pa.int32()), pa.array(ids[least], mask=alone), pa.array(starts[least], pa.int32(), mask=alone)],
        ["digest", "doc_id", "start", "stop", "first_doc_id", "at"],
    )


def _reach(most: int, same: Callable[[int], bool]) -> int:
    """The greatest length up to ``most`` that is the ``same`` in two texts, as all shorter ones are."""
    high = 32
    while high < most and same(high):
        high *= 2
    return bisect_left(range(1, min(high, most) + 1), True, key=lambda n: not same(n))


def shared_ranges(text: str, other: str, chunks: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Ranges of ``text`` that ``other`` holds, around ``chunks`` (start, stop, start in other).

    Blanks at the ends of what a chunk is extended by don't count.
    """
    reached: dict[int, int] = {}
    for start, stop, at in sorted(chunks):
        shift = start - at
        if start < reached.get(shift, 0) or text[start:stop] != other[at : stop - shift]:
            continue
        before = _reach(min(start, at), lambda n: text[start - n : start] == other[at - n : at])
        after = _reach(min(len(text) - stop, len(other) - stop + shift), lambda n: text[stop : stop + n] == other[stop - shift : stop - shift + n])
        reached[shift] = stop + after
        yield start - len(text[start - before : start].lstrip()), stop + len(text[stop : stop + after].rstrip())


def _extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        out = []
        for row in map(batch.slice, range(batch.num_rows), [1] * batch.num_rows):
            doc_id, first, chunks, text, other = (c[0].as_py() for c in row.columns)
            out += [(doc_id, first, *x) for x in shared_ranges(unpack(text).decode(), unpack(other).decode(), [(c["start"], c["stop"], c["at"]) for c in chunks])]
        kinds = {"doc_id": pa.int64(), "first_doc_id": pa.int64(), "start": pa.int32(), "stop": pa.int32()}
        yield pa.record_batch([pa.array([r[i] for r in out], t) for i, t in enumerate(kinds.values())], list(kinds))


def _marked_texts(marked: Broadcast):
    """Texts of marked documents, and perhaps a few more, compressed: each is shuffled once for every partner."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor().compress
        for batch in batches:
            found = batch.filter(pa.array(is_marked(marked.value, batch.column("doc_id").to_numpy())))
            texts = [pack(text.encode()) for text in found.column("text").to_pylist()]
            yield pa.record_batch([found.column("doc_id"), pa.array(texts, pa.binary())], ["doc_id", "text"])

    return run


def _sharing_documents(texts: DataFrame) -> DataFrame:
    """Pairs of documents (doc_id, first_doc_id) with the chunks that both hold; the second id is the lesser one."""
    chunks = texts.mapInArrow(_chunks, "digest bigint, doc_id bigint, start int, stop int, first_doc_id bigint, at int")
    met = F.first(F.struct("doc_id", "start")).over(Window.partitionBy("digest", "first_doc_id").orderBy("doc_id", "start"))
    again = chunks.withColumn("met", met).select(
        "doc_id", "start", "stop", F.coalesce("first_doc_id", "met.doc_id").alias("first_doc_id"), F.coalesce("at", "met.start").alias("at")
    )
    pairs = again.where("doc_id <> first_doc_id").groupBy("doc_id", "first_doc_id")
    return kept(pairs.agg(F.collect_set(F.struct("start", "stop", "at")).alias("chunks")))


def repeated_passages(docs: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that another document holds already, as character ranges.

    One row per passage: doc_id, start, stop (exclusive), and ``first_doc_id``, a document with a
    lesser id that holds text of the passage. The least of all its documents has no row and keeps it.
    Rows without a doc_id take no part; repeated rows count as one document.
    """
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pairs = _sharing_documents(texts)
    compared = marks(pairs.select(F.explode(F.array("doc_id", "first_doc_id")).alias("doc_id")), "doc_id", COMPARED)
    texts = texts.mapInArrow(_marked_texts(docs.sparkSession.sparkContext.broadcast(compared)), "doc_id bigint, text binary")
    # both joins read one shuffle of the texts, as neither side renames its columns
    both = pairs.alias("p").join(texts.alias("a"), F.expr("p.doc_id = a.doc_id")).join(texts.alias("b"), F.expr("first_doc_id = b.doc_id"))
    ranges = kept(both.select("p.doc_id", "first_doc_id", "chunks", "a.text", F.col("b.text").alias("other")).mapInArrow(_extended, "doc_id bigint, first_doc_id bigint, start int, stop int"))
    in_text = Window.partitionBy("doc_id").orderBy("start", "stop")
    reached = F.max("stop").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    runs = ranges.withColumn("new", F.coalesce((F.col("start") > reached).cast("int"), F.lit(1))).withColumn("run", F.sum("new").over(in_text))
    found = runs.groupBy("doc_id", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.min("first_doc_id").alias("first_doc_id"))
    return found.where(F.col("stop") - F.col("start") >= passage).select("doc_id", "start", "stop", "first_doc_id")


def without_repeats(docs: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """``docs`` with each repeated passage cut from every document but the one that keeps it."""
    cut = repeated_passages(docs, passage).groupBy(F.col("doc_id").alias("d")).agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("cut"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("d")).join(cut, "d", "left")
    text = F.col("row.text")
    left = F.aggregate(
        "cut", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda acc, x: F.struct(x["stop"].alias("at"), F.concat(acc["out"], F.substr(text, acc["at"] + 1, x["start"] - acc["at"])).alias("out")),
        lambda acc: F.concat(acc["out"], F.substr(text, acc["at"] + 1, F.length(text))),
    )
    return rows.select(F.col("row").withField("text", F.coalesce(left, text)).alias("row")).select("row.*")


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Repeated passages of all documents."""
    return repeated_passages(read_table(spark, tables, "documents"))
