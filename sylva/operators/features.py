"""Feature preparation: one-hot packing and decoding, vectors, categorical codes, bins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.functions.onehot import first_one, flag_from_code, pack
from sylva.schema import (
    COLLAPSED_FEATURES,
    FLAG_GROUPS,
    KEY,
    LABEL,
    MEASUREMENTS,
    ONEHOT_FEATURES,
    SOIL,
    SOIL_FLAGS,
    WILDERNESS,
    WILDERNESS_FLAGS,
)


def onehot_decode(samples: DataFrame) -> DataFrame:
    """Each raw row's wilderness and soil flag groups as 0-based codes (first 1 wins, none is null)."""
    return samples.select(
        KEY,
        "surveyed_at",
        first_one(WILDERNESS_FLAGS).alias(WILDERNESS),
        first_one(SOIL_FLAGS).alias(SOIL),
    )


def onehot_pack(samples: DataFrame) -> DataFrame:
    """Each flag family packed into one array column; the separate flags are dropped."""
    return samples.select(
        KEY,
        "surveyed_at",
        *MEASUREMENTS,
        pack(WILDERNESS_FLAGS).alias("wilderness_flags"),
        pack(SOIL_FLAGS).alias("soil_flags"),
        F.col(LABEL).cast("double").alias(LABEL),
    )


def feature_value(columns: list[str], name: str) -> Column:
    """Value of feature ``name`` as a double, from whichever encoding the table carries.

    A table with collapsed codes yields flags rebuilt from the code; a table with
    raw flags yields the code of the first 1 (null when the group has none).
    """
    if name in columns:
        return F.col(name).cast("double")
    for group, flags in FLAG_GROUPS.items():
        if name in flags and group in columns:
            return flag_from_code(F.col(group), flags.index(name))
        if name == group and all(f in columns for f in flags):
            return first_one(flags).cast("double")
    raise ValueError(f"feature {name!r} cannot be derived from columns {columns}")


def feature_array(df: DataFrame, names: list[str] = ONEHOT_FEATURES) -> Column:
    """The features ``names``, in order, as one array<double>."""
    return F.array(*[feature_value(df.columns, n) for n in names])


def feature_vectors(clean: DataFrame) -> DataFrame:
    """sample_id, the 54 one-hot features in table order as array<double>, and the label."""
    return clean.select(KEY, feature_array(clean).alias("features"), F.col(LABEL).cast("double").alias("label"))


def categorical_columns(clean: DataFrame, limit: int = 40, features: list[str] = COLLAPSED_FEATURES) -> DataFrame:
    """Distinct-value count of each collapsed feature and whether it is categorical (<= limit).

    Exact distinct counts in one aggregation; each count_distinct is planned as
    an expand + two-level aggregate, so values are never gathered in one task.
    """
    wide = clean.agg(*[F.countDistinct(c).alias(c) for c in features])
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("bigint").alias("n_distinct")) for c in features])
    return wide.select(F.inline(rows)).withColumn("is_categorical", F.col("n_distinct") <= limit)


def category_index_maps(clean: DataFrame, limit: int = 40, features: list[str] = COLLAPSED_FEATURES) -> DataFrame:
    """Category code of every value of each categorical feature.

    0 gets code 0 when it occurs; the other values follow in ascending order.
    This is the ordering Spark ML's VectorIndexer uses. Values are unpivoted and
    de-duplicated with a map-side-combined aggregation; only features with at
    most ``limit`` values are kept, so the ranking window sees tiny partitions.
    """
    from pyspark.sql import Window

    pairs = clean.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features])).alias("p")
    ).select("p.feature", "p.value").where(F.col("value").isNotNull())
    distinct = pairs.distinct()
    sized = distinct.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("feature"))).where(F.col("_n") <= limit)
    order = Window.partitionBy("feature").orderBy(F.when(F.col("value") == 0.0, 0).otherwise(1), "value")
    return sized.select("feature", "value", (F.row_number().over(order) - 1).cast("int").alias("code"))


def quantile_cuts(clean: DataFrame, bins: int = 40, features: list[str] = MEASUREMENTS, relative_error: float = 0.001) -> DataFrame:
    """Approximate quantile cut points k/bins (k = 1..bins-1) of each measurement.

    ``percentile_approx`` keeps a bounded sketch per feature and merges sketches
    across partitions, so the cost does not grow with the number of rows per task.
    """
    accuracy = int(1.0 / relative_error)
    probs = [k / bins for k in range(1, bins)]
    wide = clean.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(c) for c in features])
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("cuts")) for c in features])
    return wide.select(F.inline(rows)).select(
        "feature", F.posexplode("cuts").alias("k", "cut")
    ).select("feature", (F.col("k") + 1).cast("int").alias("k"), F.col("cut").cast("double").alias("cut"))


def unseen_categories(clean: DataFrame, feed: DataFrame) -> DataFrame:
    """Feed rows whose wilderness or soil code never occurs among the clean samples.

    The seen codes form a table of at most 4 + 40 rows, so the anti join broadcasts it.
    """
    seen = clean.select(
        F.explode(F.array(
            F.struct(F.lit(WILDERNESS).alias("feature"), F.col(WILDERNESS).alias("code")),
            F.struct(F.lit(SOIL).alias("feature"), F.col(SOIL).alias("code")),
        )).alias("p")
    ).select("p.feature", "p.code").distinct()
    coded = feed.select(
        "feed_id",
        "received_at",
        F.explode(F.array(
            F.struct(F.lit(WILDERNESS).alias("feature"), first_one(WILDERNESS_FLAGS).alias("code")),
            F.struct(F.lit(SOIL).alias("feature"), first_one(SOIL_FLAGS).alias("code")),
        )).alias("p"),
    ).select("feed_id", "received_at", "p.feature", "p.code").where(F.col("code").isNotNull())
    return coded.join(F.broadcast(seen), ["feature", "code"], "left_anti").select("feed_id", "received_at", "feature", "code")
