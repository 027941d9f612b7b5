"""Classification metrics over (label, prediction) pairs.

Every count-based metric comes from one global aggregation over the scored
rows: for each declared class c, the rows labelled c, predicted c and both,
and for each (label, prediction) pair of declared classes its row count. Spark
combines these sums on the map side, so only one small row per partition is
shuffled whatever the data size; per-class tables, the confusion matrix and
the summary figures are expressions over that single row. Classes are a
declared list: a class that never occurs still gets its row, with zeros, and
a zero denominator gives 0 instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.schema import CLASSES


def _k(c: float) -> str:
    return str(int(c)) if float(c).is_integer() else str(c).replace(".", "_").replace("-", "m")


def class_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction", classes: list[float] = CLASSES) -> DataFrame:
    """One row: n_rows, n_correct, and per class and class pair the counts behind every metric."""
    y, p = f"CAST(`{label}` AS DOUBLE)", f"CAST(`{prediction}` AS DOUBLE)"
    # Written as SQL text: one parse per aggregate instead of many small calls.
    aggs = ["count(1) AS n_rows", f"count_if({y} = {p}) AS n_correct"]
    for c in classes:
        aggs += [f"count_if({y} = {float(c)}) AS n_{_k(c)}", f"count_if({p} = {float(c)}) AS q_{_k(c)}"]
        aggs += [f"count_if({y} = {float(c)} AND {p} = {float(d)}) AS m_{_k(c)}_{_k(d)}" for d in classes]
    return scored.agg(*[F.expr(a) for a in aggs])


def _class_struct(c: float) -> Column:
    n, q, tp = f"n_{_k(c)}", f"q_{_k(c)}", f"m_{_k(c)}_{_k(c)}"

    def ratio(num: str, den: str) -> str:
        return f"CASE WHEN {den} = 0 THEN 0.0D ELSE CAST({num} AS DOUBLE) / ({den}) END"

    return F.expr(
        f"named_struct('label', {float(c)}D, 'n_true', {n}, 'n_predicted', {q}, 'true_positives', {tp}, "
        f"'precision', {ratio(tp, q)}, 'recall', {ratio(tp, n)}, 'f1', {ratio(f'2 * {tp}', f'{n} + {q}')})"
    )


def per_class(scored: DataFrame, label: str = "label", prediction: str = "prediction", classes: list[float] = CLASSES) -> DataFrame:
    """n_true, n_predicted, true_positives, precision, recall and f1 of every declared class."""
    counts = class_counts(scored, label, prediction, classes)
    return counts.select(F.inline(F.array(*[_class_struct(c) for c in classes])))


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction", classes: list[float] = CLASSES) -> DataFrame:
    """Rows for every (label, prediction) pair of declared classes, zeros included."""
    counts = class_counts(scored, label, prediction, classes)
    cells = [
        F.struct(F.lit(float(c)).alias("label"), F.lit(float(d)).alias("prediction"), F.col(f"m_{_k(c)}_{_k(d)}").alias("n_rows"))
        for c in classes
        for d in classes
    ]
    return counts.select(F.inline(F.array(*cells)))


def confusion_pivot(scored: DataFrame, label: str = "label", prediction: str = "prediction", classes: list[float] = CLASSES) -> DataFrame:
    """One row per true class and one count column per predicted class, ordered by label."""
    counts = class_counts(scored, label, prediction, classes)
    rows = [
        F.struct(F.lit(float(c)).alias("label"), *[F.col(f"m_{_k(c)}_{_k(d)}").alias(_k(d)) for d in classes])
        for c in classes
    ]
    return counts.select(F.inline(F.array(*rows))).orderBy("label")


def summary(scored: DataFrame, label: str = "label", prediction: str = "prediction", classes: list[float] = CLASSES) -> DataFrame:
    """One row: n_rows, n_correct, accuracy, hamming_loss, f1_weighted (support-weighted),
    f1_macro, avg_precision and avg_recall (plain means over the declared classes)."""
    k = float(len(classes))
    counts = class_counts(scored, label, prediction, classes)
    per = counts.select("n_rows", "n_correct", F.array(*[_class_struct(c) for c in classes]).alias("_c"))
    support = F.aggregate("_c", F.lit(0).cast("bigint"), lambda acc, x: acc + x["n_true"])
    weighted = F.aggregate("_c", F.lit(0.0), lambda acc, x: acc + x["n_true"] * x["f1"])

    def mean_of(field: str) -> Column:
        return F.aggregate("_c", F.lit(0.0), lambda acc, x: acc + x[field]) / k

    accuracy = F.when(F.col("n_rows") > 0, F.col("n_correct") / F.col("n_rows"))
    return per.select(
        F.col("n_rows").cast("bigint"),
        F.col("n_correct").cast("bigint"),
        accuracy.alias("accuracy"),
        (F.lit(1.0) - accuracy).alias("hamming_loss"),
        F.when(support > 0, weighted / support).alias("f1_weighted"),
        mean_of("f1").alias("f1_macro"),
        mean_of("precision").alias("avg_precision"),
        mean_of("recall").alias("avg_recall"),
    )


def f1_macro_of_counts(counts: DataFrame, by: str, classes: list[float] = CLASSES) -> DataFrame:
    """``n_rows`` and ``f1_macro`` for each value of ``by``, from rows (by, label, prediction, n)."""
    total = lambda rows: F.sum(F.when(rows, F.col("n")).otherwise(0))
    y, p = F.col("label"), F.col("prediction")
    f1 = []
    for c in classes:
        either = total(y == c) + total(p == c)
        f1.append(F.when(either == 0, 0.0).otherwise((2 * total((y == c) & (p == c))).cast("double") / F.greatest(either, F.lit(1))))
    return counts.groupBy(by).agg(F.sum("n").alias("n_rows"), (sum(f1, F.lit(0.0)) / float(len(classes))).alias("f1_macro"))


def true_positive_rate(scored: DataFrame, label_value: float, label: str = "label", prediction: str = "prediction", classes: list[float] = CLASSES) -> DataFrame:
    """Recall of one chosen class; the class must be one of the declared classes."""
    if label_value is None or float(label_value) not in classes:
        raise ValueError(f"label must be one of {classes}, got {label_value!r}")
    pc = per_class(scored, label, prediction, classes).where(F.col("label") == float(label_value))
    return pc.select("label", "n_true", "true_positives", F.col("recall").alias("tpr"))


def log_loss(scored: DataFrame, label: str = "label", probability: str = "probability", eps: float = 1e-15) -> DataFrame:
    """Mean of -ln(p) where p is the probability slot of the true class, clipped at ``eps``."""
    p = F.element_at(F.col(probability), F.col(label).cast("int") + 1)
    loss = -F.log(F.greatest(F.coalesce(p, F.lit(0.0)), F.lit(eps)))
    return scored.agg(F.count(F.lit(1)).alias("n_rows"), F.avg(loss).alias("log_loss"))


def evaluate(scored: DataFrame, label: str = "label", prediction: str = "prediction", classes: list[float] = CLASSES) -> dict:
    """Overall metrics as a Python dict (one small row reaches the driver)."""
    return summary(scored, label, prediction, classes).collect()[0].asDict()
