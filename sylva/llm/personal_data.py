"""Personal data in texts: fixed patterns, and more identifiers found from the words that lead up to them.

Matches of the fixed patterns are the seeds. Whatever looks like an identifier, and the two words
before it, form a graph of contexts and values. A context is trusted as far as its values are known
to be personal data, a value as far as its contexts are trusted; a few rounds spread this trust,
and the values of highly trusted contexts are personal data as well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylva.llm.staging import kept
from sylva.sources.tables import read_table

#: Kinds in the order that ranks spans with the same start. Each pattern begins where a run of its
#: first characters begins, or where the match before ended, so that long runs are read once.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for its pattern to be worth a search.
_HINTS = {"email": r"@[A-Za-z0-9-]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
FOUND = "context"
KINDS = [*PATTERNS, FOUND]
#: A value of seven characters or more that holds a digit, and the two words or fewer that end a text.
_VALUE = r"(?<![^\s=:\"'])(?=[A-Za-z_@.+-]{0,60}[0-9])[A-Za-z0-9_@.+-]{7,80}(?<=[A-Za-z0-9])(?![^\s\"',.;)])"
_LEAD = r"(?<![^\s])(?:[^\s]++\s++)?[^\s]+?[\s=:\"']*$"
#: Characters before a value that hold its context, even where that is two other values.
_BEFORE = 200
TRUST, SUPPORT, ROUNDS = 0.9, 3, 3


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _chunks(items: Column) -> Column:
    """A non-empty array as runs of about the root of its length, so that work along each run stays short."""
    size = F.ceil(F.sqrt(F.size(items))).cast("int")
    return F.transform(F.sequence(F.lit(1), F.size(items), size), lambda first: F.slice(items, first, size))


def _before(amounts: Column, add: Callable[[Column, Column], Column]) -> Column:
    """What all earlier ``amounts`` come to at each one."""
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<int>)").alias("out"))
    return F.aggregate(amounts, start, lambda acc, x: F.struct(add(acc["at"], x).alias("at"), F.concat(acc["out"], F.array(acc["at"])).alias("out")), lambda acc: acc["out"])


def _placed(text: Column, pattern: str) -> Column:
    """Matches with their places: the gaps between matches give every start."""
    matches, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    none = F.expr("cast(array() as array<struct<start: int, stop: int, value: string>>)")

    def step(acc: Column, pair: Column) -> Column:
        begin = acc["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["match"])
        return F.struct(end.alias("at"), F.concat(acc["out"], F.array(F.struct(begin.alias("start"), end.alias("stop"), pair["match"].alias("value")))).alias("out"))

    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(matches)), matches, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
    length = lambda run: F.aggregate(run, F.lit(0), lambda n, x: n + F.length(x["gap"]) + F.length(x["match"]))
    placed = lambda run, at: F.aggregate(run, F.struct(at.alias("at"), none.alias("out")), step, lambda acc: acc["out"])
    whole = lambda runs: F.flatten(F.zip_with(runs, _before(F.transform(runs, length), lambda at, n: at + n), placed))
    return _once(pairs, lambda found: F.when(F.size(found) > 0, _once(_chunks(found), whole)).otherwise(none))


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.substr(F.reverse(digits), i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(?:\.|$)){4}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _checked(matches: Column, rank: int, kind: str) -> Column:
    good = F.filter(matches, lambda x: _holds(kind, x["value"]))
    return F.transform(good, lambda x: F.struct(x["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), x["stop"].alias("stop")))


def base_spans(text: Column) -> Column:
    """Fixed-pattern matches as an array of (start, rank, kind, stop), in order; stop is exclusive."""
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        found.append(F.when(text.rlike(_HINTS[kind]), _checked(_placed(text, pattern), rank, kind)).otherwise(F.expr("cast(array() as array<struct<start: int, rank: int, kind: string, stop: int>>)")))
    return F.array_sort(F.concat(*found))


def trusted_contexts(seen: DataFrame, rounds: int = ROUNDS, trust: float = TRUST, support: int = SUPPORT) -> DataFrame:
    """Contexts of ``seen`` (context, value, known) whose values are personal data with high trust.

    A context needs ``support`` distinct known values. Every round is two aggregations and a join.
    """
    edges = kept(seen.groupBy("context", "value").agg(F.max(F.col("known").cast("double")).alias("known")))
    supported = edges.groupBy("context").agg(F.sum("known").alias("seeds")).where(F.col("seeds") >= support).select("context")
    edges = kept(edges.join(supported, "context"))
    values = edges.groupBy("value").agg(F.max("known").alias("score"))
    for _ in range(rounds):
        contexts = edges.join(values, "value").groupBy("context").agg(F.avg("score").alias("trust"))
        doubt = F.exp(F.sum(F.log1p(-F.least(F.col("trust"), F.lit(0.999)))))
        values = kept(edges.join(contexts, "context").groupBy("value").agg(F.greatest(F.max("known"), 1 - doubt).alias("score")))
    known_share = edges.join(values, "value").groupBy("context").agg(F.avg("score").alias("trust"))
    return known_share.where(F.col("trust") >= trust).select("context")


def _context(text: Column, start: Column) -> Column:
    """The words that lead up to a value, in lower case; other values among them are written as #."""
    before = F.regexp_replace(F.substr(text, F.greatest(start - _BEFORE, F.lit(0)) + 1, F.least(start, F.lit(_BEFORE))), _VALUE, "#")
    return F.lower(F.regexp_replace(F.regexp_extract(before, _LEAD, 0), r"\s+", " "))


def _searched(docs: DataFrame) -> DataFrame:
    """Distinct texts with anything to find: their base spans, and values with their contexts."""
    texts = docs.where(F.col("text").rlike(r"[0-9@]")).select(F.xxhash64("text").alias("text_id"), "text")
    values = F.transform(
        _placed(F.col("text"), _VALUE),
        lambda x: F.struct(_context(F.col("text"), x["start"]).alias("context"), x["start"].alias("start"), x["stop"].alias("stop"), x["value"].alias("value")),
    )
    return texts.select("text_id", base_spans(F.col("text")).alias("base"), values.alias("values")).where("size(base) + size(values) > 0").dropDuplicates(["text_id"])


def text_spans(docs: DataFrame) -> DataFrame:
    """All personal data of each distinct text that has any: text_id (xxhash64 of it), base, spans."""
    searched = kept(_searched(docs))
    known = searched.select("text_id", F.inline("base")).select("text_id", "start", F.col("stop").alias("base_stop"), F.col("start").alias("base_start"))
    both = searched.select("text_id", F.inline("values")).unionByName(known, allowMissingColumns=True)
    # a value is inside known data if an earlier span reaches it or the next one begins in it
    so_far = lambda order: Window.partitionBy("text_id").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    inside = (F.max("base_stop").over(so_far(F.asc("start"))) > F.col("start")) | (F.min("base_start").over(so_far(F.desc("start"))) < F.col("stop"))
    seen = both.withColumn("known", F.coalesce(inside, F.lit(False))).where("value is not null").select("text_id", "context", "value", "start", "stop", "known")
    new = seen.where(~F.col("known")).join(trusted_contexts(seen), "context", "left_semi")
    more = new.groupBy("text_id").agg(F.collect_set(F.struct("start", F.lit(len(PATTERNS)).alias("rank"), F.lit(FOUND).alias("kind"), "stop")).alias("more"))
    none = F.expr("cast(array() as array<struct<start: int, rank: int, kind: string, stop: int>>)")
    return searched.join(more, "text_id", "left").select("text_id", "base", F.array_sort(F.concat("base", F.coalesce("more", none))).alias("spans"))


def _written(spans: Column) -> Column:
    return F.coalesce(F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ","), F.lit(""))


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): counts by kind and all spans, in code points.

    Null and empty texts have none. Repeated rows get equal results; other columns are ignored.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_id")).join(text_spans(docs), "text_id", "left")
    count = lambda kind: F.coalesce(F.size(F.filter("base", lambda x: x["kind"] == kind)), F.lit(0))
    counts = [F.greatest(count(kind), F.lit(0)).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return rows.select("doc_id", *counts, F.sha2(_written(F.col("base")), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with every piece of personal data in ``text`` replaced by its kind in brackets.

    Null and empty texts, and all other columns, stay as they are.
    """
    spans = text_spans(docs).select(F.col("text_id").alias("t"), F.col("spans").alias("s"))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("t")).join(spans, "t", "left")
    text = F.col("row.text")

    def step(acc: Column, x: Column) -> Column:
        new = F.concat(acc["out"], F.substr(text, acc["at"] + 1, x["start"] - acc["at"]), F.lit("["), F.upper(x["kind"]), F.lit("]"))
        free = x["start"] >= acc["at"]
        return F.struct(F.greatest(acc["at"], x["stop"]).alias("at"), F.when(free, new).otherwise(acc["out"]).alias("out"))

    written = lambda run, at: F.aggregate(run, F.struct(at.alias("at"), F.lit("").alias("out")), step, lambda acc: acc["out"])
    furthest = lambda run: F.array_max(F.transform(run, lambda x: x["stop"]))
    parts = _once(_chunks(F.col("s")), lambda runs: F.zip_with(runs, _before(F.transform(runs, furthest), F.greatest), written))
    new = F.concat(F.array_join(parts, ""), F.substr(text, furthest(F.col("s")) + 1, F.length(text)))
    return rows.select(F.col("row").withField("text", F.when(F.size("s") > 0, new).otherwise(text)).alias("row")).select("row.*")


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in all documents."""
    return personal_data(read_table(spark, tables, "documents"))
