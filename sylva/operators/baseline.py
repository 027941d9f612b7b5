"""The prior baseline: guess a class at random in proportion to the training shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva.functions.draws import uniform
from sylva.schema import KEY


def class_shares(train: DataFrame, label: str = "label") -> list[tuple[float, int]]:
    """(class, count) of the training rows, in class order: a class-sized result."""
    rows = train.groupBy(F.col(label).cast("double").alias("c")).count().orderBy("c").collect()
    return [(float(r["c"]), int(r["count"])) for r in rows]


def prior_predictions(test: DataFrame, shares: list[tuple[float, int]], seed: int = 42, key: str = KEY, out: str = "prediction") -> DataFrame:
    """Each test row independently gets class c with probability n_c / n.

    The draw is a seeded hash of the row key, so it does not depend on
    partitioning. Cumulative counts become one CASE expression (one branch per
    class), evaluated in generated code; the last class takes the remainder.
    """
    shares = [(c, n) for c, n in shares if n > 0]
    if not shares:
        return test.withColumn(out, F.lit(None).cast("double"))
    total = float(sum(n for _, n in shares))
    scaled = uniform(seed, "baseline", key) * F.lit(total)
    expr = F.lit(shares[-1][0])
    cum = 0
    bounds = []
    for c, n in shares:
        cum += n
        bounds.append((c, cum))
    for c, upper in reversed(bounds[:-1]):
        expr = F.when(scaled < F.lit(float(upper)), F.lit(c)).otherwise(expr)
    return test.withColumn(out, expr.cast("double"))


def prior_baseline_report(test_predicted: DataFrame, shares: list[tuple[float, int]], out: str = "prediction") -> DataFrame:
    """label, prior and n_predicted for every class with a positive share."""
    spark = test_predicted.sparkSession
    total = float(sum(n for _, n in shares))
    priors = spark.createDataFrame([(c, n / total) for c, n in shares if n > 0], "label double, prior double")
    counts = test_predicted.groupBy(F.col(out).alias("label")).agg(F.count(F.lit(1)).alias("n_predicted"))
    return priors.join(counts, "label", "left").select(
        "label", "prior", F.coalesce("n_predicted", F.lit(0)).cast("bigint").alias("n_predicted")
    )
