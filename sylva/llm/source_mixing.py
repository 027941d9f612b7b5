"""Mixing sources by temperature: token shares to a power, realised as repeated seeded permutations.

A power below 1 flattens the shares, so small sources repeat. The power is found by bisection: the
flattest mix in which no source repeats more often than a limit allows, or the one nearest to the
natural shares that reaches a target entropy. The largest source is passed once in full, so every
document is used.
"""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylva.llm.staging import kept
from sylva.sources.tables import read_table

REPEATS = 2.0
#: Beyond it the largest source has practically everything.
MOST_POWER = 64.0
_SLICES = 4096
#: An estimate of a text's tokens that needs no tokenizer: four bytes each, one at least.
TOKENS = "greatest(ceil(coalesce(octet_length(text), 0) / 4), 1)"


def mixing_power(sources: DataFrame, repeats: float | None = REPEATS, entropy: float | None = None, steps: int = 30) -> float:
    """The power for ``sources`` (source, tokens), 0 for equal shares and 1 for natural ones.

    ``repeats`` bounds how often a source is passed for one pass of the least repeated one;
    ``entropy`` is the target in nats, used where ``repeats`` is None. A target below the entropy of
    the natural shares takes a power above 1, ``MOST_POWER`` at most.
    """
    low, high = 0.0, 1.0 if repeats is not None else MOST_POWER
    most = sources.agg(F.max("tokens")).first()[0] or 1
    for _ in range(steps):
        power = (low + high) / 2
        weight = F.pow(F.col("tokens") / F.lit(float(most)), F.lit(power))
        row = sources.agg(
            (F.max(weight / F.col("tokens")) / F.min(weight / F.col("tokens"))).alias("ratio"), F.sum(weight).alias("all"), F.sum(F.when(weight > 0, weight * F.log(weight))).alias("logs")
        ).first()
        if row["all"] is None:
            break
        too_flat = row["ratio"] > repeats if repeats is not None else log(row["all"]) - row["logs"] / row["all"] > entropy
        low, high = (power, high) if too_flat else (low, power)
    return high


def mixing_plan(docs: DataFrame, repeats: float | None = REPEATS, entropy: float | None = None, seed: int = 42) -> DataFrame:
    """The rows of ``docs`` (source, text and any others) as ``row``, each as often as its source's weight asks.

    Added are ``mix_pass`` (from 1) and ``mix_position`` (0 to 1). Sorted by position, every stretch
    of the output holds the sources in their weights, and each pass of a source is a permutation of
    its own. The last pass is partial: its documents, in permuted order, end where the source's
    token budget does. Rows without a source form one; empty and null texts count as one token.
    """
    draw = lambda *salt: F.pmod(F.xxhash64(F.lit(seed), *salt, F.col("row")), F.lit(2**40)) / F.lit(float(2**40))
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("s"), F.expr(TOKENS).alias("tokens"))
    rows = rows.withColumn("u", draw(F.lit("last"))).withColumn("slice", F.floor(F.col("u") * _SLICES))
    slices = kept(rows.groupBy("s", "slice").agg(F.sum("tokens").alias("tokens")))
    sources = kept(slices.groupBy("s").agg(F.sum("tokens").alias("tokens")))
    power = mixing_power(sources, repeats, entropy)
    most = sources.agg(F.max("tokens")).first()[0] or 1
    passes = sources.select("s", F.pow(F.col("tokens") / F.lit(float(most)), F.lit(power - 1)).alias("passes"), F.col("tokens").alias("all"))

    # the slice of each source in which its budget for the last pass runs out
    running = F.sum("tokens").over(Window.partitionBy("s").orderBy("slice"))
    budget = F.expr("(passes - floor(passes)) * all")
    ends = slices.withColumn("sum", running).join(passes, "s").where(F.col("sum") > budget).groupBy("s", "passes").agg(F.min(F.struct("slice", (budget - (F.col("sum") - F.col("tokens"))).alias("left"))).alias("end"))
    # rows meet the plan by source and slice, so a large source is spread over many tasks
    planned = rows.join(slices.select("s", "slice").join(ends, "s"), ["s", "slice"])
    spent = F.sum("tokens").over(Window.partitionBy("s", "slice").orderBy("u").rowsBetween(Window.unboundedPreceding, 0))
    in_last = (F.col("slice") < F.col("end.slice")) | ((F.col("slice") == F.col("end.slice")) & (F.col("spent") <= F.col("end.left")))
    times = planned.withColumn("spent", spent).withColumn("times", (F.floor("passes") + in_last.cast("int")).cast("int"))
    out = times.select("row", "u", "passes", F.explode(F.sequence(F.lit(1), "times")).alias("mix_pass"))
    at = F.when(F.col("mix_pass") > F.floor("passes"), F.col("u")).otherwise(draw(F.col("mix_pass")))
    return out.select("row", "mix_pass", F.least((F.col("mix_pass") - 1 + at) / F.col("passes"), F.lit(1.0)).alias("mix_position"))


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The mixing plan of all documents: which ones, in which pass, at which position."""
    return mixing_plan(read_table(spark, tables, "documents")).select("row.doc_id", "row.source", "mix_pass", "mix_position")
