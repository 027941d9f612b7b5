"""Phrases that are more than chance neighbours, by Toivonen's sampling method for frequent patterns.

A sample proposes which words and phrases are frequent. One pass over all texts then counts, exactly,
every phrase whose shorter parts were all proposed: the proposals and their negative border, the
least phrases beyond them. Where a phrase of the border turns out to be frequent, longer ones that
hold it may be too, so another pass counts those, until no new ones appear (Toivonen, 1996).

Proposals reach the tasks as a bitmap of fixed size. A phrase that shares a bit with another may be
counted needlessly, never missed. Phrases are counted as 62-bit hashes and written out at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylva.llm.marks import is_marked, marks
from sylva.llm.staging import kept
from sylva.llm.words import CODES, distinct, mix, text_blocks, words_at
from sylva.sources.tables import read_table

#: One document in so many is sampled, and a phrase that occurs so often there is proposed.
SAMPLED, PROPOSED = 4, 2
#: Bits of the bitmap of proposals, 16 MB.
PROPOSALS = 1 << 27
#: Counts that a task gathers before it passes them on.
GATHERED = 1 << 21

BREAKS = b".,;:!?\n\x0b\x0c\r"
_CODES = CODES.copy()
_CODES[list(BREAKS)] = 0
_ENDS_PIECE = np.isin(np.arange(256), list(BREAKS))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PLACES = np.random.default_rng(5).integers(1, 2**62, 4, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: A key's last two bits are the number of its words.
LONGEST = 3


def _key(sums: np.ndarray, n: int) -> np.ndarray:
    return (mix(sums + np.uint64(n)) & np.uint64(2**64 - 4) | np.uint64(n)).view(np.int64)


def _phrases(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Per block of texts: its bytes, where words start, each word's text, and whether the next one belongs to its piece; and the sums that keys of one to ``LONGEST`` words are made of."""
    languages = batch.column("lang_id").to_numpy().view(np.uint64)
    for first, data, bounds in text_blocks(batch.column("text")):
        starts, words = words_at(data, bounds, _CODES)
        text = np.searchsorted(bounds, starts, side="right") - 1
        piece = np.cumsum(_ENDS_PIECE[data])[starts] if len(starts) else starts
        follows = (piece[1:] == piece[:-1]) & (text[1:] == text[:-1])
        sums = [words * _PLACES[1] + languages[first + text]]
        for n in range(2, LONGEST + 1):
            sums.append(sums[-1][:-1] + words[n - 1 :] * _PLACES[n])
        yield data, starts, first + text, follows, sums


def _eligible(keys: list[np.ndarray], follows: np.ndarray, marked: np.ndarray) -> list[np.ndarray]:
    """For phrases of two words or more: whether all their shorter parts are marked."""
    out, whole = [], is_marked(marked, keys[0])
    for longer in keys[1:]:
        whole = whole[:-1] & whole[1:]
        if not out:
            whole &= follows
        out.append(whole)
        whole = whole & is_marked(marked, longer)
    return out


def _counted(longest: int, marked, before):
    """Counts of phrases of up to ``longest`` words whose parts are ``marked``, less those that ``before`` allowed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> pa.RecordBatch:
            keys, counts = (np.concatenate([x[i] for x in gathered] or [np.zeros(0, np.int64)]) for i in (0, 1))
            gathered.clear()
            order = np.argsort(keys)
            keys, counts = keys[order], counts[order]
            first = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1])))
            return pa.record_batch([keys[first], np.add.reduceat(counts, first) if len(first) else counts], ["key", "n"])

        for batch in batches:
            for _, _, text, follows, sums in _phrases(batch):
                keys = [_key(x, n + 1) for n, x in enumerate(sums[:longest])]
                if marked is None:
                    wanted = [follows] if longest > 1 else []
                else:
                    wanted = _eligible(keys, follows, marked.value)
                if before is not None:
                    wanted = [now & ~old for now, old in zip(wanted, _eligible(keys, follows, before.value), strict=True)]
                else:
                    gathered.append(distinct(keys[0]))
                    languages, n = distinct(batch.column("lang_id").to_numpy()[text])
                    gathered.append((_key(languages.view(np.uint64), 0), n))
                gathered += [distinct(k[w]) for k, w in zip(keys[1:], wanted, strict=True)]
                if sum(len(x) for x, _ in gathered) > GATHERED:
                    yield merged()
        yield merged()

    return run


def _spelled(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of a block in lower case with single spaces between, and where each begins and ends there."""
    in_word = _CODES[data] != 0
    before = np.append(0, np.cumsum(in_word))
    sizes = np.diff(before[np.append(starts, len(data))])
    begins = np.cumsum(sizes + 1) - sizes - 1
    spelled = np.full(sizes.sum() + len(sizes), ord(" "), np.uint8)
    spelled[np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)), sizes)] = _LOWER[data[in_word]]
    return spelled, begins, begins + sizes


def _strings(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The slices of ``data`` from ``begins`` to ``ends`` as strings."""
    bounds = np.append(0, np.cumsum(ends - begins))
    places = np.arange(bounds[-1]) + np.repeat(begins - bounds[:-1], ends - begins)
    return pa.StringArray.from_buffers(len(begins), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data[places]))


def _written(marked):
    """The words of phrases whose keys are ``marked``, each where a task meets it first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for batch in batches:
            languages = batch.column("lang_id").to_numpy()
            for data, starts, text, follows, sums in _phrases(batch):
                spelled, begins, ends = _spelled(data, starts)
                every = np.unique(languages[text])
                found = [(_key(every.view(np.uint64), 0), every, pa.array([""] * len(every), pa.string()))]
                joined = np.ones(len(starts), bool)
                for n, x in enumerate(sums, 1):
                    if n > 1:
                        joined = joined[:-1] & follows[n - 2 :]
                    at = np.flatnonzero(joined)
                    keys = _key(x[at], n)
                    wanted = is_marked(marked.value, keys)
                    new, first = np.unique(keys[wanted], return_index=True)
                    fresh = ~np.isin(new, seen, assume_unique=True)
                    at = at[wanted][first[fresh]]
                    found.append((new[fresh], languages[text[at]], _strings(spelled, begins[at], ends[at + n - 1])))
                    seen = np.union1d(seen, new[fresh])
                keys, langs = (np.concatenate([x[i] for x in found]) for i in (0, 1))
                yield pa.record_batch([pa.array(keys), pa.array(langs), pa.concat_arrays([x[2] for x in found])], ["key", "lang_id", "phrase"])

    return run


def _names(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """Language and words of those ``keys`` that occur in ``texts``."""
    marked = texts.sparkSession.sparkContext.broadcast(marks(keys, "key", PROPOSALS))
    return texts.select("lang_id", "text").mapInArrow(_written(marked), "key bigint, lang_id bigint, phrase string").distinct()


def frequent_phrases(docs: DataFrame, least: int = 10) -> DataFrame:
    """Phrases of one to three words of ``docs`` (doc_id, lang, text) that occur ``least`` times or more in a language.

    Returns lang, phrase and n, the exact number of occurrences, overlaps included. Texts are split at
    ``.,;:!?`` and line breaks, and phrases lie within a piece; A-Z count as a-z. The empty phrase
    stands for all word occurrences of a language. A null language is ``und``; null and empty texts,
    and tables without rows, have no phrases.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("und")).alias("lang"), "text").withColumn("lang_id", F.xxhash64("lang"))
    spread = lambda df, run: df.select("lang_id", "text").mapInArrow(run, "key bigint, n bigint").repartition("key").groupBy("key").agg(F.sum("n").alias("n"))

    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0)
    marked = marks(spread(sample, _counted(LONGEST - 1, None, None)).where(F.col("n") >= PROPOSED), "key", PROPOSALS)
    shared = context.broadcast(marked)
    frequent = kept(spread(texts, _counted(LONGEST, shared, None)).where(F.col("n") >= least))
    while not np.array_equal(wider := marked | marks(frequent.where(f"(key & 3) < {LONGEST}"), "key", PROPOSALS), marked):
        before, shared, marked = shared, context.broadcast(wider), wider
        frequent = kept(frequent.union(spread(texts, _counted(LONGEST, shared, before)).where(F.col("n") >= least)))

    # most phrases occur in the sample, which spells them out with far fewer repeats than all texts
    names = kept(_names(sample, frequent))
    names = names.union(_names(texts, frequent.join(names, "key", "left_anti")).join(names, "key", "left_anti"))
    languages = texts.select("lang_id", "lang").distinct()
    return frequent.join(names, "key").join(languages, "lang_id").select("lang", "phrase", "n")


def _parts(words: str, start: str, size: str) -> str:
    return f"array_join(slice({words}, {start}, {size}), ' ')"


def collocations(phrases: DataFrame, contained: int = 50) -> DataFrame:
    """Scores of the phrases of two words or more among ``phrases`` (lang, phrase, n, with the empty phrase).

    A phrase that occurs ``a`` times is cut into a left part that occurs ``l`` times and a right one
    that occurs ``r`` times; its score is a * a / (l * r) in millionths, rounded down, at its weakest
    cut. Dropped are phrases of which a longer one accounts for ``contained`` hundredths or more.
    """
    words = phrases.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words"))
    longer = words.where("size > 1")
    cut = longer.withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
    cut = cut.select("lang", "phrase", F.col("n").alias("a"), "k", F.expr(_parts("words", "1", "k")).alias("left"), F.expr(_parts("words", "k + 1", "size - k")).alias("right"))
    part = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    scored = cut.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    wide = lambda x: f"cast({x} as decimal(19, 0))"
    scored = scored.withColumn("score", F.expr(f"({wide('a')} * {wide('a')} * 1000000) div ({wide('l')} * {wide('r')})"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = longer.where("size > 2").withColumn("width", F.explode(F.expr("sequence(2, size - 1)"))).withColumn("at", F.explode(F.expr("sequence(1, size - width + 1)")))
    inner = inner.groupBy("lang", F.expr(_parts("words", "at", "width")).alias("phrase")).agg(F.max("n").alias("longer"))
    alone = weakest.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < contained * F.col("a")))
    return alone.join(phrases.where("phrase = ''").select("lang", "n"), "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def top_collocations(docs: DataFrame, top: int = 2000, least: int = 10, contained: int = 50) -> DataFrame:
    """The ``top`` collocations of each language of ``docs``, by score, then count, then phrase; see above."""
    found = collocations(kept(frequent_phrases(docs, least)), contained)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """Collocations of all documents, by language."""
    return top_collocations(read_table(spark, tables, "documents"))
