"""Removal of lines that many documents of one host share, and rejection of what is left nearly empty.

Lines are compared by a hash of their normalised form: lower case, digits as 0, single spaces.
Distinct texts are counted, so exact copies of one document don't turn its lines into boilerplate.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylva.llm.staging import kept
from sylva.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
MAX_DOCUMENTS = 20
LEAST_PERCENT_LEFT = 30
LEAST_WORDS = 50
_DIGITS = str.maketrans("123456789", "000000000")


def _line_key(line: str) -> int:
    return xxhash.xxh3_64_intdigest(" ".join(line.lower().translate(_DIGITS).split())) - 2**63


def _measures(text: str | None) -> dict:
    data = (text or "").encode("utf-8", "replace")
    words = data.split()  # bytes split at the six ASCII blanks only
    lines = [x for x in data.split(b"\n") if x.strip()]
    triples = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(triples)) < len(triples):
        counts, covered = Counter(triples), -1
        for i, triple in enumerate(triples):
            if counts[triple] > 1:
                repeated += i + 2 - max(covered, i - 1)
                covered = i + 2
    by_line: Counter = Counter()
    for line in lines:
        by_line[_line_key(line.decode("utf-8", "replace"))] += len(line.split())
    return {
        "n_words": len(words),
        "word_chars": len(b"".join(words).decode("utf-8", "replace")),
        "n_symbols": sum(data.count(x.encode()) for x in SYMBOLS),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated,
        "lines": [{"line": key, "words": n} for key, n in by_line.items()],
    }


_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_LINES = T.ArrayType(T.StructType([T.StructField("line", T.LongType()), T.StructField("words", T.LongType())]))
_MEASURES = T.StructType([*(T.StructField(x, T.LongType()) for x in _COUNTS), T.StructField("lines", _LINES)])
_ARROW = pa.struct([*((x, pa.int64()) for x in _COUNTS), ("lines", pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int64())])))])


@F.arrow_udf(_MEASURES)
def text_measures(texts: pa.Array) -> pa.Array:
    """Word, symbol and repetition counts of each text, and the words in each of its distinct lines."""
    return pa.array([_measures(x) for x in texts.to_pylist()], _ARROW)


@F.arrow_udf(T.StringType())
def _without(texts: pa.Array, removed: pa.Array) -> pa.Array:
    out = []
    for text, keys in zip(texts.to_pylist(), removed.to_pylist(), strict=True):
        out.append("\n".join(x for x in text.split("\n") if _line_key(x) not in set(keys)) if text and keys else text)
    return pa.array(out, pa.string())


def common_lines(measured: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """For each text (host, text_id) with lines in over ``max_documents`` distinct texts of its host: those lines."""
    lines = measured.select("host", "text_id", F.inline("lines"))
    common = lines.groupBy("host", "line").agg(F.countDistinct("text_id").alias("n")).where(F.col("n") > max_documents).select("host", "line")
    return lines.join(common, ["host", "line"]).groupBy("host", "text_id").agg(F.collect_set(F.struct("line", "words")).alias("common"))


def _measured(docs: DataFrame, host: Column) -> DataFrame:
    rows = docs.select("doc_id", F.coalesce(host.cast("string"), F.lit("")).alias("host"), F.xxhash64("text").alias("text_id"), text_measures("text").alias("m"))
    return kept(rows.select("doc_id", "host", "text_id", "m.*"))


def line_verdicts(docs: DataFrame, host: Column, max_documents: int = MAX_DOCUMENTS, least_percent: int = LEAST_PERCENT_LEFT) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its counts, the words left, and whether it is kept.

    A document fails with fewer than 50 words, with over half of its words in repeated three-word
    windows, or when under ``least_percent`` of its words are left. A null or empty text has no
    words and fails. Documents without a host share one. Repeated rows get equal results.
    """
    measured = _measured(docs, host)
    rows = measured.drop("lines").join(common_lines(measured, max_documents), ["host", "text_id"], "left")
    gone = F.coalesce(F.expr("aggregate(common, 0L, (n, x) -> n + x.words)"), F.lit(0))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rows.withColumn("words_left", F.col("n_words") - gone).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (100 * F.col("words_left") >= least_percent * F.col("n_words"))).alias("kept"), "words_left",
    )


def without_common_lines(docs: DataFrame, host: Column, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """``docs`` with the lines that many documents of their host share removed from ``text``."""
    common = common_lines(_measured(docs, host), max_documents).select(F.col("host").alias("h"), F.col("text_id").alias("t"), F.expr("transform(common, x -> x.line)").alias("gone"))
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(host.cast("string"), F.lit("")).alias("h"), F.xxhash64("text").alias("t")).join(common, ["h", "t"], "left")
    return rows.select(F.col("row").withField("text", _without("row.text", "gone")).alias("row")).select("row.*")


def document_line_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Line-frequency verdict on every document, with its source as the host."""
    return line_verdicts(read_table(spark, tables, "documents"), F.col("source"))
