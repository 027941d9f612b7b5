"""How far the values of new rows have moved from those of the training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sylva.schema import MEASUREMENTS, SOIL, SOIL_FLAGS, WILDERNESS, WILDERNESS_FLAGS


def drift_report(clean: DataFrame, parcels: DataFrame, bins: int = 40) -> DataFrame:
    """Per feature and bin, the share of ``clean`` and of ``parcels``, and the feature's total shift.

    Measurements are cut at the quantiles of ``clean``, so its rows spread evenly over the bins; the
    bin of a value follows from the number of clean rows below it. Codes are their own bins. The
    shift is half the sum of the differences of the shares: 0 for equal ones, 1 for disjoint ones.
    Without parcels, their shares and the shift are null.
    """
    codes = {WILDERNESS: len(WILDERNESS_FLAGS), SOIL: len(SOIL_FLAGS)}
    pair = lambda c: F.struct(F.lit(c).alias("feature"), F.col(c).cast("long").alias("value"))
    values = lambda df, n: df.select(F.explode(F.array(*map(pair, [*MEASUREMENTS, *codes]))).alias("p")).groupBy("p.feature", "p.value").agg(F.count(F.lit(1)).alias(n))
    # one row per distinct value, so the running sum covers a measurement's range and not its rows
    both = values(clean, "n").join(values(parcels, "m"), ["feature", "value"], "full").na.fill(0, ["n", "m"])
    of_feature = Window.partitionBy("feature")
    below = F.coalesce(F.sum("n").over(of_feature.orderBy("value").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    place = F.coalesce(F.least(F.floor(F.try_divide(bins * below, F.sum("n").over(of_feature))), F.lit(bins - 1)), F.lit(0))
    binned = both.withColumn("bin", F.when(F.col("feature").isin(*codes), F.col("value")).otherwise(place).cast("int"))
    every = clean.sparkSession.createDataFrame([(f, i) for f in [*MEASUREMENTS, *codes] for i in range(codes.get(f, bins))], "feature string, bin int")
    counts = every.join(binned.groupBy("feature", "bin").agg(F.sum("n").alias("n"), F.sum("m").alias("m")), ["feature", "bin"], "left").na.fill(0, ["n", "m"])
    share = lambda c: F.try_divide(F.col(c), F.sum(c).over(of_feature))
    shares = counts.select("feature", "bin", share("n").alias("sample_share"), share("m").alias("feed_share"))
    return shares.withColumn("shift", F.sum(F.abs(F.col("sample_share") - F.col("feed_share"))).over(of_feature) / 2)
