"""How the filters of a corpus interact: what each one removes, in every order and on fair average.

Removing documents is a game whose coalitions are sets of filters; a coalition's worth is the number
of documents that fail any of them. The potential of a coalition follows from those of the
coalitions with one filter less, and a filter's Shapley value is what the potential of all filters
loses without it (Hart and Mas-Colell, 1989). Every step of every order is a difference of worths.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.sources.tables import read_table

WORDS = r"[\x20\x09-\x0D]+"


def _worth(counted: Column, n_filters: int) -> Column:
    """The sum of ``counted`` over the rows that fail any filter of each coalition, by coalition number."""
    return F.array(*(F.coalesce(F.sum(F.when(F.col("mask").bitwiseAND(s) != 0, counted)), F.lit(0)).cast("long") for s in range(2**n_filters)))


def _potential(worth: Column, n_filters: int) -> Column:
    """Potentials of all coalitions times the number of orders, which makes them whole numbers."""
    bits = F.array(*(F.lit(2**i) for i in range(n_filters)))
    orders = factorial(n_filters)

    def add(known: Column, s: Column) -> Column:
        smaller = F.aggregate(F.filter(bits, lambda b: s.bitwiseAND(b) != 0), F.lit(0).cast("long"), lambda total, b: total + F.get(known, s - b))
        value = F.call_function("div", F.get(worth, s) * orders + smaller, F.bit_count(s))
        return F.concat(known, F.array(value))

    return F.aggregate(F.sequence(F.lit(1), F.lit(2**n_filters - 1)), F.array(F.lit(0).cast("long")), add)


def filter_interactions(rows: DataFrame, filters: dict[str, Column], part: Column, lost: dict[str, Column]) -> DataFrame:
    """What every filter does at every step of every order of ``filters``, for each value of ``part``.

    ``filters`` maps one letter to the condition under which a row fails; null counts as passing.
    ``lost`` maps names to conditions on rows whose removal is to be counted. Returned per part,
    filter_order and step: rows ``kept`` after the step, ``removed`` by it, ``redundant`` (failing
    its filter, but removed before), ``unique_fails`` (failing no other filter), one count per
    entry of ``lost``, and ``shapley``, the filter's removals summed over all orders. A null part
    is the empty string. No rows give no result.
    """
    letters = list(filters)
    n = len(letters)
    fails = sum((F.when(condition, 2**i).otherwise(0) for i, condition in enumerate(filters.values())), F.lit(0))
    flags = [F.coalesce(condition, F.lit(False)).alias(f"_{name}") for name, condition in lost.items()]
    profile = rows.select(F.coalesce(part, F.lit("")).alias("part"), fails.alias("mask"), *flags)
    profile = profile.groupBy(*profile.columns).agg(F.count("*").alias("n"))
    worths = [_worth(F.when(F.col(f"_{name}"), F.col("n")), n).alias(f"_{name}") for name in lost]
    games = profile.groupBy("part").agg(F.sum("n").alias("all"), _worth(F.col("n"), n).alias("worth"), *worths)
    games = games.withColumn("potential", _potential(F.col("worth"), n))

    orders = F.array(*(F.lit("".join(order)) for order in permutations(letters)))
    steps = games.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n))))
    place = [F.instr("filter_order", letter) for letter in letters]
    own = sum((F.when(at == F.col("step"), 2**i).otherwise(0) for i, at in enumerate(place)), F.lit(0))
    before = sum((F.when(at < F.col("step"), 2**i).otherwise(0) for i, at in enumerate(place)), F.lit(0))
    steps = steps.withColumn("own", own).withColumn("before", before)
    gained = lambda worth: F.get(worth, F.col("before") + F.col("own")) - F.get(worth, F.col("before"))
    everyone = 2**n - 1
    return steps.select(
        "part", "filter_order", "step",
        (F.col("all") - F.get("worth", F.col("before") + F.col("own"))).alias("kept"),
        gained("worth").alias("removed"),
        (F.get("worth", F.col("own")) - gained("worth")).alias("redundant"),
        (F.get("worth", F.lit(everyone)) - F.get("worth", everyone - F.col("own"))).alias("unique_fails"),
        *(gained(f"_{name}").alias(name) for name in lost),
        (F.get("potential", F.lit(everyone)) - F.get("potential", everyone - F.col("own"))).alias("shapley"),
    )


def judged_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, lang) with their measures for the filters, and whether ``labels`` call them good or toxic.

    Null texts are empty. ``repeated`` says that a smaller doc_id has the same text; a row without
    a doc_id neither repeats nor is repeated. Of several label rows of a document any may say so.
    """
    text = F.coalesce("text", F.lit(""))
    words = docs.select("doc_id", "lang", text.alias("text"), F.array_remove(F.split(text, WORDS), "").alias("words"))
    measured = words.select(
        "doc_id", "lang", F.md5("text").alias("digest"),
        F.size("words").alias("n_words"), F.size(F.array_distinct("words")).alias("n_distinct"),
        F.length("text").alias("n_chars"), F.regexp_count("text", F.lit("[A-Z]")).alias("n_capitals"),
        F.col("text").rlike(r"[#$%&*|]").alias("has_symbols"),
    )
    # joined by text and doc_id together, so a much-copied text is spread over many tasks
    first = measured.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marked = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("is_toxic"))
    judged = measured.join(first, ["digest", "doc_id"], "left").join(marked, "doc_id", "left")
    return judged.withColumn("repeated", F.col("first").isNull() & F.col("doc_id").isNotNull())


def document_filter_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Five filters over all documents, by language: short, repetitive, shouting, with symbols, repeated."""
    docs = judged_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
    filters = {
        "A": F.col("n_words") < 200,
        "B": 100 * F.col("n_distinct") < 50 * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > 3 * F.col("n_chars"),
        "D": F.col("has_symbols"),
        "E": F.col("repeated"),
    }
    return filter_interactions(docs, filters, F.col("lang"), {"good_lost": F.col("good"), "toxic_lost": F.col("is_toxic")})
