"""Growing decision trees with Spark ML and reading them back as node tables.

Spark ML's ``DecisionTreeClassifier`` grows the tree level by level: each level
is one pass over the cached training rows that aggregates class counts per
(node, feature, bin), so the work is spread over the cluster and only the split
statistics reach the driver. A fitted tree is written with Spark ML's own
persistence to the shared working folder and its node table read back, which
gives every later step (scoring, rules, importances, pruning) one form of tree.

The statistics of a deep tree's many small nodes would take very many such passes.
Deeper trees are therefore grown by ``sylva.operators.best_splits``, which chooses the same splits.
"""

from __future__ import annotations

import math
import os
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark import StorageLevel

from sylva.operators.best_splits import grow_best_tree
from sylva.operators.features import feature_value
from sylva.operators.trees import Tree, tree_from_nodes
from sylva.schema import NUM_CLASS_SLOTS
from sylva.session import work_dir

# Spark ML grows trees up to this depth.
SHALLOW = 5

# Training rows that one task holds as feature vectors.
TASK_ROWS = 250_000

LABEL_META = {"ml_attr": {"type": "nominal", "num_vals": NUM_CLASS_SLOTS, "name": "label"}}


def categorical_codes(maps: DataFrame) -> dict[str, dict[float, int]]:
    """Category maps (feature, value, code) as small per-feature dicts (at most 40 values each)."""
    out: dict[str, dict[float, int]] = {}
    for r in maps.collect():
        out.setdefault(r["feature"], {})[float(r["value"])] = int(r["code"])
    return out


def known_categories(df: DataFrame, categorical: dict[str, dict[float, int]] | None) -> Column:
    """True for rows whose categorical values all have a code (rows a fitted tree can score)."""
    ok = F.lit(True)
    for name, mapping in (categorical or {}).items():
        ok = ok & feature_value(df.columns, name).isin(sorted(mapping))
    return ok


def to_feature_values(tree: Tree, categorical: dict[str, dict[float, int]] | None) -> Tree:
    """Rewrite categorical splits from category codes to the feature's own values."""
    if not categorical:
        return tree
    for node in tree.nodes.values():
        if node.is_categorical:
            inverse = {code: value for value, code in categorical[tree.feature_of(node)].items()}
            node.values = sorted(inverse[int(c)] for c in node.values)
    return tree


def to_category_codes(tree: Tree, categorical: dict[str, dict[float, int]]) -> Tree:
    """Rewrite categorical splits from the feature's own values to category codes."""
    for node in tree.nodes.values():
        if node.is_categorical:
            codes = categorical[tree.feature_of(node)]
            node.values = sorted(float(codes[value]) for value in node.values)
    return tree


def spread(rows: DataFrame, seed: int = 42) -> DataFrame:
    """``rows`` in partitions of about ``TASK_ROWS`` rows, if they are too many for one such partition per core.

    Short rows lie close together in files, so a task that reads one split of a file can get millions
    of them, which take many times that space as feature vectors.
    """
    n = math.ceil(rows.count() / TASK_ROWS)
    return rows.repartition(n, F.rand(seed)) if n > rows.sparkSession.sparkContext.defaultParallelism else rows


def feature_columns(
    df: DataFrame,
    features: list[str],
    label: str | None = "label",
    categorical: dict[str, dict[float, int]] | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Rows with each feature as a double column, a ``label`` and kept columns.

    Categorical features are replaced by their codes and tagged as nominal, so
    a tree splits them by category subsets. Rows holding a value that has no
    code are dropped (they could not be scored by the fitted tree).
    """
    categorical = categorical or {}
    cols = []
    known = F.lit(True)
    for name in features:
        v = feature_value(df.columns, name)
        if name in categorical:
            mapping = categorical[name]
            code = F.lit(None).cast("double")
            for value, c in sorted(mapping.items(), reverse=True):
                code = F.when(v == F.lit(value), F.lit(float(c))).otherwise(code)
            meta = {"ml_attr": {"type": "nominal", "num_vals": max(mapping.values()) + 1, "name": name}}
            cols.append(code.alias(name, metadata=meta))
            known = known & code.isNotNull()
        else:
            cols.append(v.alias(name))
    extra = [F.col(c) for c in (keep or []) if c not in features]
    if label is not None:
        extra.append(F.col(label).cast("double").alias("label", metadata=LABEL_META))
    return df.where(known).select(*extra, *cols)


def assembler(features: list[str]) -> VectorAssembler:
    """Packs the feature columns, in order, into one vector; a null feature is an error."""
    return VectorAssembler(inputCols=features, outputCol="features", handleInvalid="error")


def training_frame(
    df: DataFrame,
    features: list[str],
    label: str | None = "label",
    categorical: dict[str, dict[float, int]] | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Rows ready for Spark ML: a ``features`` vector, a ``label`` and kept columns."""
    x = feature_columns(df, features, label, categorical, keep)
    return assembler(features).transform(x).select(*[c for c in x.columns if c not in features], "features")


def tree_estimator(
    *,
    max_depth: int,
    max_bins: int = 32,
    impurity: str = "gini",
    min_info_gain: float = 0.0,
    seed: int = 42,
) -> DecisionTreeClassifier:
    """Spark ML's decision tree with the settings this library tunes."""
    return DecisionTreeClassifier(
        featuresCol="features",
        labelCol="label",
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity=impurity,
        minInfoGain=min_info_gain,
        seed=seed,
        cacheNodeIds=max_depth > 10,
        checkpointInterval=10,
        maxMemoryInMB=512,
    )


def fit_pipeline(frame: DataFrame, features: list[str], **settings) -> PipelineModel:
    """Fit the assembler and the tree as one Spark ML pipeline on feature columns."""
    return Pipeline(stages=[assembler(features), tree_estimator(**settings)]).fit(frame)


def save_spark_tree(spark: SparkSession, model, path: str | None = None) -> str:
    """Write a fitted Spark ML tree under the working folder; return the folder."""
    path = path or os.path.join(work_dir(spark), "trees", uuid.uuid4().hex)
    model.write().save(path)
    return path


def spark_tree_nodes(spark: SparkSession, model) -> DataFrame:
    """The node table of a fitted Spark ML tree, read from its persisted form."""
    return spark.read.parquet(os.path.join(save_spark_tree(spark, model), "data"))


def fit_tree(
    rows: DataFrame,
    features: list[str],
    *,
    label: str = "label",
    categorical: dict[str, dict[float, int]] | None = None,
    max_depth: int = 5,
    max_bins: int = 32,
    impurity: str = "gini",
    min_info_gain: float = 0.0,
    seed: int = 42,
) -> Tree:
    """Grow a tree on ``rows`` and return it as a node-table :class:`Tree`.

    Categorical splits of the returned tree list feature values (not Spark
    ML's internal codes), so it scores raw rows like any stored tree.
    """
    spark = rows.sparkSession
    work_dir(spark)  # deep fits checkpoint their node ids there
    if max_depth > SHALLOW:
        known = rows.where(known_categories(rows, categorical))
        tree = grow_best_tree(
            known, features, label=label, categorical=categorical, max_depth=max_depth, max_bins=max_bins, criterion=impurity, min_info_gain=min_info_gain, seed=seed
        )
        return to_feature_values(tree, categorical)
    frame = feature_columns(spread(rows, seed), features, label, categorical).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit_pipeline(
            frame, features, max_depth=max_depth, max_bins=max_bins, impurity=impurity, min_info_gain=min_info_gain, seed=seed
        )
        return to_feature_values(tree_from_nodes(spark_tree_nodes(spark, model.stages[-1]), features), categorical)
    finally:
        frame.unpersist()
