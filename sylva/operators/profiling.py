"""Table shape, per-column summaries, class lists and class shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sylva.schema import LABEL, MEASUREMENTS, SOIL_FLAGS, WILDERNESS_FLAGS


def table_shape(df: DataFrame) -> DataFrame:
    """Row count and column count of a table, as one row."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def column_summary(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, sample stddev, min and max of each column, one row per column.

    Each row is unpivoted into (column, value) pairs inside the scan and the
    pairs are aggregated by column name: one pass, partial aggregation on the
    map side, and at most one small row per column and partition is shuffled.
    """
    columns = columns or [c for c in MEASUREMENTS + WILDERNESS_FLAGS + SOIL_FLAGS + [LABEL] if c in df.columns]
    pairs = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("int").alias("v")) for c in columns]))
    )
    return pairs.groupBy("column_name").agg(
        F.count("v").alias("n"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min_value"),
        F.max("v").alias("max_value"),
    )


def class_labels(clean: DataFrame, label: str = LABEL) -> DataFrame:
    """The distinct classes present, as doubles."""
    return clean.select(F.col(label).cast("double").alias("label")).distinct()


def class_priors(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Count and share of each class present.

    The per-class counts are a class-sized table; the total is taken over that
    small table with a window, so the big input is aggregated only once.
    """
    counts = df.groupBy(F.col(label).cast("double").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("label", "n", (F.col("n") / total).alias("fraction"))


def preview(df: DataFrame, order_by: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows by ``order_by``: a top-k, planned as TakeOrderedAndProject."""
    return df.orderBy(order_by).limit(n)

