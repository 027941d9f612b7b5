"""Repeatable train/test/dev splits and cross-validation folds.

Every row gets a uniform draw that depends only on a seed and its key
(``sylva.functions.draws``), so the split never changes with partitioning or
run order.

Exact per-class sizes need each row's rank in its class by draw. A window over
a whole class would put a class -- possibly a third of the table -- into one
task. Instead rows are bucketed by the leading bits of their draw; the
per-(class, bucket) counts locate, for each class and cut point, the one
bucket holding the cut, and only the rows of those buckets are ranked with a
window. All other rows learn their side from their bucket number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sylva.functions.draws import uniform
from sylva.schema import KEY, LABEL
from sylva.session import work_dir

DEFAULT_BUCKETS = 1 << 20

# Stratified cuts need one row per (stratum, cut point) on the driver.
MAX_CUT_ROWS = 100_000


def ranked_cut(
    df: DataFrame,
    cuts: list[tuple[int, int]],
    names: list[str],
    *,
    key: str = KEY,
    strata: list[str] | None = None,
    seed: int = 42,
    purpose: str = "split",
    buckets: int = DEFAULT_BUCKETS,
    out: str = "split",
) -> DataFrame:
    """Cut each stratum, ordered by a seeded draw, at exact sizes.

    ``cuts`` are fractions ``(num, den)``; with ``n`` rows in a stratum the
    first ``floor(num * n / den)`` rows by ``(draw, key)`` fall before cut j,
    and row r (1-based) goes to ``names[j]`` where j counts the cuts it lies
    past. Rows are bucketed by the leading bits of their draw. Counting rows
    per (stratum, bucket) is one map-side-combined aggregation; a running sum
    over that count table finds, per stratum and cut, the bucket holding the
    cut and the rows before it. That cut table (strata x cuts rows) becomes
    literal expressions, so every row learns its side from its bucket alone,
    and only the rows of the few buckets that hold a cut -- about n / buckets
    each -- are ranked with a window.
    """
    strata = strata or []
    if len(names) != len(cuts) + 1:
        raise ValueError("need one name more than cuts")
    x = df.withColumn("_u", uniform(seed, purpose, key)).withColumn("_b", F.floor(F.col("_u") * buckets).cast("long"))
    counts = x.groupBy(*strata, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    by_stratum = Window.partitionBy(*strata) if strata else Window.partitionBy()
    running = by_stratum.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    table = counts.select(
        *strata, "_b", "_cnt", (F.sum("_cnt").over(running) - F.col("_cnt")).alias("_before"), F.sum("_cnt").over(by_stratum).alias("_n")
    )
    holders = []
    for j, (num, den) in enumerate(cuts):
        q = F.floor(F.col("_n") * num / den)
        holders.append(
            table.where((F.col("_before") < q) & (q <= F.col("_before") + F.col("_cnt"))).select(
                *strata, F.lit(j).alias("_j"), F.col("_b").alias("_c"), "_before", q.cast("long").alias("_q")
            )
        )
    cut_rows = holders[0]
    for h in holders[1:]:
        cut_rows = cut_rows.unionByName(h)
    rows = cut_rows.limit(MAX_CUT_ROWS + 1).collect()
    if len(rows) > MAX_CUT_ROWS:
        raise ValueError("too many strata for an exact stratified cut; stratify by a low-cardinality column")

    def per_stratum(field: str, j: int, default) -> Column:
        """Value of ``field`` of cut j for the row's stratum (``default`` where the cut holds no row)."""
        expr = F.lit(default)
        for r in rows:
            if r["_j"] != j:
                continue
            match = F.lit(True)
            for s in strata:
                match = match & F.col(s).eqNullSafe(F.lit(r[s]))
            expr = F.when(match, F.lit(r[field])).otherwise(expr)
        return expr

    # A cut with quota 0 holds no row: every row lies past it (bucket -1).
    holder = [per_stratum("_c", j, -1) for j in range(len(cuts))]
    before = [per_stratum("_before", j, 0) for j in range(len(cuts))]
    quota = [per_stratum("_q", j, 0) for j in range(len(cuts))]
    at_cut = F.lit(False)
    for c in holder:
        at_cut = at_cut | (F.col("_b") == c)

    def segment(rank: Column | None) -> Column:
        total = F.lit(0)
        for j in range(len(cuts)):
            past = F.col("_b") > holder[j]
            if rank is not None:
                past = past | ((F.col("_b") == holder[j]) & (before[j] + rank > quota[j]))
            total = total + F.when(past, 1).otherwise(0)
        return total

    name_of = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("_seg") + 1)
    whole = x.where(~at_cut).withColumn("_seg", segment(None))
    in_bucket = Window.partitionBy(*strata, "_b").orderBy("_u", key)
    ranked = x.where(at_cut).withColumn("_seg", segment(F.row_number().over(in_bucket)))
    return whole.unionByName(ranked).withColumn(out, name_of).drop("_u", "_b", "_seg")


def stratified_holdout(clean: DataFrame, seed: int = 42, label: str = LABEL, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """90/10 train/test split within each class: exactly floor(9n/10) train rows per class."""
    return ranked_cut(clean, [(9, 10)], ["train", "test"], strata=[label], seed=seed, purpose="holdout", buckets=buckets)


def three_way(clean: DataFrame, seed: int = 42, label: str = LABEL, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """80/16/4 train/dev/test split within each class, with exact sizes."""
    return ranked_cut(
        clean, [(8, 10), (96, 100)], ["train", "dev", "test"], strata=[label], seed=seed, purpose="three_way", buckets=buckets
    )


def kfold(df: DataFrame, k: int = 3, seed: int = 42, key: str = KEY) -> DataFrame:
    """Fold 0..k-1 for every row; fold sizes differ by at most one."""
    names = [str(i) for i in range(k)]
    out = ranked_cut(df, [(j, k) for j in range(1, k)], names, key=key, seed=seed, purpose="kfold", out="fold")
    return out.withColumn("fold", F.col("fold").cast("int"))


def random_holdout(df: DataFrame, test_fraction: float = 0.1, seed: int = 42, key: str = KEY) -> DataFrame:
    """Each row independently goes to test with probability ``test_fraction``."""
    u = uniform(seed, "random_holdout", key)
    return df.withColumn("split", F.when(u < test_fraction, "test").otherwise("train"))


def fit_validation_cut(df: DataFrame, fit_fraction: float = 0.9, seed: int = 42, key: str = KEY) -> DataFrame:
    """A seeded cut of training rows into a fitting part and a validation part (column ``part``)."""
    u = uniform(seed, "validation", key)
    return df.withColumn("part", F.when(u < fit_fraction, "fit").otherwise("validation"))


def site_holdout(clean: DataFrame, seed: int = 42, buckets: int = 1024) -> DataFrame:
    """Whole survey sites as 'train' or 'test' (columns ``site``, ``split``), at most a tenth of the rows as test.

    Sites are taken in the order of a seeded draw as long as they fit, and then again from those
    that are small enough for what is left, until no other site fits. A running sum in two steps,
    over the sites of a bucket and over the buckets, keeps the sites of all buckets spread out.
    """
    work_dir(clean.sparkSession)
    rows = clean.withColumn("site", F.upper(F.trim("site_code")))
    sites = rows.groupBy("site").agg(F.count(F.lit(1)).alias("_n")).withColumn("_u", uniform(seed, "site_holdout", "site"))
    sites = sites.select("site", "_n", "_u", F.floor(F.col("_u") * buckets).alias("_b"), F.lit(False).alias("_test")).checkpoint()
    total = F.sum("_n").alias("n")
    left = (sites.agg(total).first()["n"] or 0) // 10
    while not (fitting := sites.where(~F.col("_test") & (F.col("_n") <= left))).isEmpty():
        before = F.sum("n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
        per_bucket = fitting.groupBy("_b").agg(total).select("_b", F.coalesce(before, F.lit(0)).alias("_before"))
        within = F.sum("_n").over(Window.partitionBy("_b").orderBy("_u", "site").rowsBetween(Window.unboundedPreceding, 0))
        taken = fitting.withColumn("_sum", within).join(per_bucket, "_b").where(F.col("_sum") + F.col("_before") <= left).select("site", F.lit(True).alias("_taken"))
        left -= taken.join(sites, "site").agg(total).first()["n"]
        sites = sites.join(taken, "site", "left").withColumn("_test", F.col("_test") | F.col("_taken").isNotNull()).drop("_taken").checkpoint()
    return rows.join(sites.select("site", F.when(F.col("_test"), "test").otherwise("train").alias("split")), "site")
