"""Training, tuning and evaluation jobs.

All jobs start from the written clean sample table and a repeatable split.
Spark ML grows the trees; searches derive nested settings from a few deep
fits (see ``sylva.operators.tuning``); every score is computed on Spark from
a grouped count of (label, prediction) pairs.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from itertools import accumulate, product

from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.functions.routing import predict
from sylva.operators import baseline, features as feats, metrics, registry, splitting, trees, tuning
from sylva.operators.random_splits import grow_random_tree
from sylva.operators.training import categorical_codes, fit_tree, known_categories, spread, to_category_codes, training_frame
from sylva.plans.common import clean_samples_table, finished_table, finished_tables, site_split_table, stratified_split_table, three_way_split_table
from sylva.plans.registry import current_model_stages, find_run, production_model_lookup, promote_model_version, read_log
from sylva.plans.stored_trees import save_tree
from sylva.schema import COLLAPSED_FEATURES, KEY, ONEHOT_FEATURES, SOIL, WILDERNESS
from sylva.session import new_output_dir, work_dir
from sylva.sources.tables import FEED, NODES, RUNS, STAGE_CHANGES, read_table

CATEGORICAL = [WILDERNESS, SOIL]


def _part(df: DataFrame, name: str) -> DataFrame:
    return df.where(F.col("split") == name)


def _category_maps(rows: DataFrame, limit: int = 40) -> dict[str, dict[float, int]]:
    """Codes of the categorical collapsed features, fitted on ``rows`` (at most 40 values each)."""
    maps = feats.category_index_maps(rows.select(*CATEGORICAL), limit, CATEGORICAL)
    return categorical_codes(maps)


def score(rows: DataFrame, tree: trees.Tree, categorical: dict | None = None) -> DataFrame:
    """``rows`` (with ``label``) scored by ``tree``.

    Rows holding a category the tree never saw are dropped, as Spark ML's
    indexer does with ``handleInvalid='skip'``.
    """
    return predict(rows.where(known_categories(rows, categorical)), tree)


def _summary_row(scored: DataFrame) -> dict:
    return metrics.evaluate(scored.where(F.col("prediction").isNotNull()))


# ------------------------------------------------------------------ single fits


def tree_fit(spark: SparkSession, tables_dir: str, max_depth: int = 2, seed: int = 42) -> DataFrame:
    """A shallow gini tree on the 54 one-hot features of the training split."""
    train = _part(stratified_split_table(spark, tables_dir, seed), "train")
    tree = fit_tree(train, ONEHOT_FEATURES, max_depth=max_depth, max_bins=32, impurity="gini", seed=seed)
    return trees.tree_with_names(spark, tree)


def categorical_tree_fit(spark: SparkSession, tables_dir: str, max_depth: int = 5, seed: int = 42) -> DataFrame:
    """A tree on the twelve collapsed features, wilderness and soil split by subsets of their category codes."""
    clean = clean_samples_table(spark, tables_dir)
    train = _part(stratified_split_table(spark, tables_dir, seed), "train")
    codes = _category_maps(clean)
    tree = fit_tree(train, COLLAPSED_FEATURES, categorical=codes, max_depth=max_depth, max_bins=40, impurity="gini", seed=seed)
    return trees.tree_with_names(spark, to_category_codes(tree, codes))


def random_split_tree(spark: SparkSession, tables_dir: str, max_depth: int = 8, criterion: str = "gini", seed: int = 42) -> DataFrame:
    """A tree with randomly drawn thresholds (best draw per node) on the training split."""
    train = _part(stratified_split_table(spark, tables_dir, seed), "train")
    frame = training_frame(train, ONEHOT_FEATURES, "label").select("label", vector_to_array("features").alias("_x"))
    frame = frame.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tree = grow_random_tree(frame, ONEHOT_FEATURES, max_depth=max_depth, criterion=criterion, seed=seed)
    finally:
        frame.unpersist()
    return trees.tree_with_names(spark, tree)


# ------------------------------------------------------------------ baseline and holdout


def prior_baseline(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Random class per test row in proportion to the training class shares."""
    split = stratified_split_table(spark, tables_dir, seed)
    shares = baseline.class_shares(_part(split, "train"))
    guessed = baseline.prior_predictions(_part(split, "test"), shares, seed)
    return baseline.prior_baseline_report(guessed, shares)


def holdout_tree_evaluation(spark: SparkSession, tables_dir: str, seed: int = 42, max_depth: int = 2, output_dir: str | None = None) -> DataFrame:
    """Does a shallow tree beat guessing? Fit on train, score test, compare with the baseline.

    Keeps the split, the scored test rows, the confusion matrix and the
    per-class precision and recall under ``output_dir`` for later reading.
    """
    out = output_dir or new_output_dir(spark, "holdout")
    split = stratified_split_table(spark, tables_dir, seed)
    split.select(KEY, "label", "split").write.mode("errorifexists").parquet(os.path.join(out, "split"))
    train, test = _part(split, "train"), _part(split, "test")
    tree = fit_tree(train, ONEHOT_FEATURES, max_depth=max_depth, max_bins=32, impurity="gini", seed=seed)
    predict(test, tree).select(KEY, "label", "prediction", "probability").write.mode("errorifexists").parquet(os.path.join(out, "scored_test"))
    scored = spark.read.parquet(os.path.join(out, "scored_test"))
    metrics.confusion_pivot(scored).write.mode("errorifexists").parquet(os.path.join(out, "confusion"))
    metrics.per_class(scored).write.mode("errorifexists").parquet(os.path.join(out, "per_class"))
    guessed = baseline.prior_predictions(test, baseline.class_shares(train), seed)
    tree_m = metrics.evaluate(scored)
    base_m = metrics.evaluate(guessed)
    n_test, tree_f1, base_f1 = tree_m["n_rows"], tree_m["f1_weighted"], base_m["f1_weighted"]
    return spark.createDataFrame([("tree", n_test, tree_f1), ("baseline", n_test, base_f1)], "model string, n_test bigint, f1_weighted double")


def unseen_site_evaluation(spark: SparkSession, tables_dir: str, seed: int = 42, max_depth: int = 20) -> DataFrame:
    """Test F1 of one tree setting on unseen survey sites, and on the usual split by class."""
    sites = site_split_table(spark, tables_dir, seed)
    by_class = stratified_split_table(spark, tables_dir, seed).withColumn("site", F.upper(F.trim("site_code")))
    rows = []
    for name, split in (("site", sites), ("class", by_class)):
        tree = fit_tree(_part(split, "train"), ONEHOT_FEATURES, max_depth=max_depth, max_bins=40, seed=seed)
        m = metrics.evaluate(predict(_part(split, "test"), tree))
        shared = split.groupBy("site").agg(F.min("split").alias("a"), F.max("split").alias("b")).where("a <> b").count()
        rows.append((name, m["n_rows"], shared, m["f1_weighted"], m["f1_macro"]))
    return spark.createDataFrame(rows, "split string, n_test bigint, n_shared_sites bigint, f1_weighted double, f1_macro double")


def forest_evaluation(
    spark: SparkSession, tables_dir: str, n_trees: int = 20, max_depth: int = 10, seed: int = 42, output_dir: str | None = None
) -> DataFrame:
    """Test F1 of a random forest, of a single tree and of the prior baseline.

    Writes the fitted forest and its feature importances under ``output_dir``.
    """
    out = output_dir or new_output_dir(spark, "forest")
    split = stratified_split_table(spark, tables_dir, seed)
    train, test = _part(split, "train"), _part(split, "test")
    forest = RandomForestClassifier(numTrees=n_trees, maxDepth=max_depth, maxBins=40, seed=seed).fit(training_frame(spread(train, seed), ONEHOT_FEATURES))
    forest.write().save(os.path.join(out, "forest"))
    shares = [(name, float(x)) for name, x in zip(ONEHOT_FEATURES, forest.featureImportances.toArray(), strict=True)]
    spark.createDataFrame(shares, "feature string, importance double").coalesce(1).write.mode("errorifexists").parquet(os.path.join(out, "feature_importances"))
    tree = fit_tree(train, ONEHOT_FEATURES, max_depth=max_depth, max_bins=40, seed=seed)
    scored = {
        "forest": forest.transform(training_frame(test, ONEHOT_FEATURES)),
        "tree": predict(test, tree),
        "baseline": baseline.prior_predictions(test, baseline.class_shares(train), seed),
    }
    found = [(name, metrics.evaluate(df)) for name, df in scored.items()]
    return spark.createDataFrame([(name, m["n_rows"], m["f1_weighted"], m["f1_macro"]) for name, m in found], "model string, n_test bigint, f1_weighted double, f1_macro double")


def depth_overfitting_curve(spark: SparkSession, tables_dir: str, max_depth: int = 20, seed: int = 42) -> DataFrame:
    """Train and dev scores of a tree at every depth, all cut from one deep fit."""
    split = three_way_split_table(spark, tables_dir, seed)
    deep = fit_tree(_part(split, "train"), ONEHOT_FEATURES, max_depth=max_depth, max_bins=40, seed=seed)
    counts = [tuning.node_label_counts(_part(split, part), deep) for part in ("train", "dev")]
    rows = []
    for depth in range(1, max_depth + 1):
        cut = trees.truncate(deep, depth)
        on_train, on_dev = (tuning.score_derived(c, deep, cut) for c in counts)
        rows.append((depth, len(cut.leaves()), on_train["accuracy"], on_dev["accuracy"], on_train["f1_macro"], on_dev["f1_macro"]))
    best = max(rows, key=lambda r: (r[5], -r[0]))
    schema = "max_depth int, n_leaves bigint, train_accuracy double, dev_accuracy double, train_f1 double, dev_f1 double, is_best boolean"
    return spark.createDataFrame([(*r, r is best) for r in rows], schema)


# ------------------------------------------------------------------ grid search


def _grid_inputs(spark, tables_dir, seed):
    split = stratified_split_table(spark, tables_dir, seed)
    train = splitting.fit_validation_cut(_part(split, "train"), 0.9, seed)
    return split, train


GRID_TABLE_SCHEMA = "trial_id int, max_depth int, max_bins int, impurity string, min_info_gain double, score double"


def _grid_trials(spark: SparkSession, tables_dir: str, seed: int, parallelism: int, categorical_job: bool) -> list[tuning.Trial]:
    """The 16 validation scores of the grid, written once per split version, seed and encoding.

    The grid's result is a table; the tuned-tree jobs, the refit and the
    encoding comparison read it instead of fitting the grid again.
    """
    split, train = _grid_inputs(spark, tables_dir, seed)
    source = ",".join(sorted(split.inputFiles()))
    key = hashlib.sha1(f"{source}|{seed}|{categorical_job}".encode()).hexdigest()[:20]
    version = os.path.join(work_dir(spark), "grid_trials", key)
    done = finished_table(spark, version)
    if done is None:
        fit_rows, val_rows = _part_fit(train), _part_val(train)
        features = COLLAPSED_FEATURES if categorical_job else ONEHOT_FEATURES
        cats = _category_maps(fit_rows) if categorical_job else None
        trials = tuning.grid_search(fit_rows, val_rows, features, categorical=cats, seed=seed, parallelism=parallelism)
        rows = [
            (t.trial_id, t.params["max_depth"], t.params["max_bins"], t.params["impurity"], float(t.params["min_info_gain"]), t.score)
            for t in trials
        ]
        done = os.path.join(version, uuid.uuid4().hex)
        spark.createDataFrame(rows, GRID_TABLE_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(done)
    out = []
    for r in spark.read.parquet(done).orderBy("trial_id").collect():
        params = {"max_depth": r["max_depth"], "max_bins": r["max_bins"], "impurity": r["impurity"], "min_info_gain": r["min_info_gain"]}
        out.append(tuning.Trial(r["trial_id"], params, r["score"]))
    return out


def grid_search_trials(spark: SparkSession, tables_dir: str, seed: int = 42, parallelism: int = 4) -> DataFrame:
    """Validation weighted F1 of each of the 16 grid settings (90/10 cut of the training split)."""
    return _trials_frame(spark, _grid_trials(spark, tables_dir, seed, parallelism, categorical_job=False))


def _part_fit(df):
    return df.where(F.col("part") == "fit")


def _part_val(df):
    return df.where(F.col("part") == "validation")


def _trials_frame(spark, trials: list[tuning.Trial]) -> DataFrame:
    best = tuning.best_trial(trials).trial_id
    rows = [
        (t.trial_id, t.params["max_depth"], t.params["max_bins"], t.params["impurity"], float(t.params["min_info_gain"]), t.score, t.trial_id == best)
        for t in trials
    ]
    return spark.createDataFrame(
        rows, "trial_id int, max_depth int, max_bins int, impurity string, min_info_gain double, validation_f1 double, is_best boolean"
    )


def _refit_and_test(spark, train, test, features, setting, categorical=None, seed=42):
    tree = fit_tree(
        train, features, categorical=categorical, max_depth=setting["max_depth"], max_bins=setting["max_bins"],
        impurity=setting["impurity"], min_info_gain=setting["min_info_gain"], seed=seed,
    )
    scored = score(test, tree, categorical)
    return tree, scored


def _tuned(spark, tables_dir, features, categorical_job: bool, seed: int, parallelism: int, output_dir: str | None):
    split = stratified_split_table(spark, tables_dir, seed)
    trials = _grid_trials(spark, tables_dir, seed, parallelism, categorical_job)
    best = tuning.best_trial(trials)
    train_all, test = _part(split, "train"), _part(split, "test")
    refit_cats = _category_maps(train_all) if categorical_job else None
    tree, scored = _refit_and_test(spark, train_all, test, features, best.params, refit_cats, seed)
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    n_test_all = test.count()
    m = _summary_row(scored)
    scored.unpersist()
    name = "categorical" if categorical_job else "onehot"
    out = output_dir or new_output_dir(spark, f"grid_{name}")
    save_tree(spark, tree, os.path.join(out, "best_model"))
    _trials_frame(spark, trials).write.mode("errorifexists").parquet(os.path.join(out, "trials"))
    return best, m, n_test_all, trials


def grid_tuned_tree(spark: SparkSession, tables_dir: str, seed: int = 42, parallelism: int = 4, output_dir: str | None = None) -> DataFrame:
    """Tune the 54-feature tree over the grid, refit the best on all train rows, score test."""
    best, m, _, _ = _tuned(spark, tables_dir, ONEHOT_FEATURES, False, seed, parallelism, output_dir)
    p = best.params
    return spark.createDataFrame(
        [(p["max_depth"], p["max_bins"], p["impurity"], float(p["min_info_gain"]), m["n_rows"], m["f1_weighted"])],
        "max_depth int, max_bins int, impurity string, min_info_gain double, n_test bigint, test_f1_weighted double",
    )


def categorical_grid_tuned_tree(spark: SparkSession, tables_dir: str, seed: int = 42, parallelism: int = 4, output_dir: str | None = None) -> DataFrame:
    """Tune the 12-feature tree (wilderness and soil categorical) over the grid, refit, score test."""
    best, m, n_test_all, _ = _tuned(spark, tables_dir, COLLAPSED_FEATURES, True, seed, parallelism, output_dir)
    p = best.params
    return spark.createDataFrame(
        [(p["max_depth"], p["max_bins"], p["impurity"], float(p["min_info_gain"]), m["n_rows"], n_test_all - m["n_rows"], m["f1_weighted"])],
        "max_depth int, max_bins int, impurity string, min_info_gain double, n_test bigint, n_skipped bigint, test_f1_weighted double",
    )


def encoding_comparison(spark: SparkSession, tables_dir: str, seed: int = 42, parallelism: int = 4) -> DataFrame:
    """Test F1 of the tuned one-hot tree against the tuned categorical tree on one split."""
    _, m1, _, _ = _tuned(spark, tables_dir, ONEHOT_FEATURES, False, seed, parallelism, None)
    _, m2, _, _ = _tuned(spark, tables_dir, COLLAPSED_FEATURES, True, seed, parallelism, None)
    rows = [
        ("onehot", len(ONEHOT_FEATURES), m1["n_rows"], m1["f1_weighted"]),
        ("categorical", len(COLLAPSED_FEATURES), m2["n_rows"], m2["f1_weighted"]),
        ("difference", None, None, m2["f1_weighted"] - m1["f1_weighted"]),
    ]
    return spark.createDataFrame(rows, "encoding string, n_features int, n_test bigint, test_f1_weighted double")


def cross_validate(spark: SparkSession, tables_dir: str, k: int = 3, seed: int = 42, parallelism: int = 4) -> DataFrame:
    """Mean k-fold weighted F1 of each grid setting on the training split; refit the best."""
    # Folds are ranked over all clean samples and then restricted to the training
    # split; ranking the split table directly avoids joining two large tables.
    train = _part(splitting.kfold(stratified_split_table(spark, tables_dir, seed), k=k, seed=seed), "train")
    results = tuning.cross_validate(train, ONEHOT_FEATURES, k, seed=seed, parallelism=parallelism)
    best = max(results, key=lambda r: (r["mean_f1"], -r["trial_id"]))
    tree = fit_tree(train, ONEHOT_FEATURES, max_depth=best["max_depth"], max_bins=best["max_bins"], impurity=best["impurity"], min_info_gain=best["min_info_gain"], seed=seed)
    save_tree(spark, tree, os.path.join(new_output_dir(spark, "cross_validate"), "best_model"))
    rows = [(r["max_depth"], r["max_bins"], r["impurity"], float(r["min_info_gain"]), r["mean_f1"], r is best) for r in results]
    return spark.createDataFrame(rows, "max_depth int, max_bins int, impurity string, min_info_gain double, mean_f1 double, is_best boolean")


def refit_best(spark: SparkSession, tables_dir: str, include_dev: bool = True, seed: int = 42, budget: int = 1000, parallelism: int = 4) -> DataFrame:
    """Refit a search's winner and score it on test.

    With ``include_dev`` the grid search's winner is refitted on all training
    rows of the 90/10 split; otherwise the adaptive search's winner is
    refitted on the train part of the 80/16/4 split only.
    """
    if include_dev:
        split = stratified_split_table(spark, tables_dir, seed)
        trials = _grid_trials(spark, tables_dir, seed, parallelism, categorical_job=False)
        fit_rows, test = _part(split, "train"), _part(split, "test")
        _, scored = _refit_and_test(spark, fit_rows, test, ONEHOT_FEATURES, tuning.best_trial(trials).params, None, seed)
    else:
        split = three_way_split_table(spark, tables_dir, seed)
        trials = _adaptive_trials(spark, split, budget, seed, parallelism)
        best = max(trials, key=lambda t: (t["f1_macro"], -t["trial_id"]))
        fit_rows, test = _part(split, "train"), _part(split, "test")
        scored = predict(test, _fit_setting(fit_rows, best, seed))
    m = _summary_row(scored)
    return spark.createDataFrame(
        [(fit_rows.count(), test.count(), m["f1_weighted"], m["f1_macro"])], "n_fit bigint, n_test bigint, f1_weighted double, f1_macro double"
    )


# ------------------------------------------------------------------ adaptive search


def _fit_setting(train: DataFrame, s: dict, seed: int) -> trees.Tree:
    """Fit one adaptive-space setting directly (no derivation)."""
    full = tuning.grow_full(train, ONEHOT_FEATURES, s["splitter"], s["criterion"], seed, s["max_depth"])
    return trees.prune_weighted(full, s["min_impurity_decrease"])


def evaluate_trial(
    spark: SparkSession,
    tables_dir: str,
    max_depth: int = 10,
    splitter: str = "best",
    min_impurity_decrease: float = 0.0,
    criterion: str = "gini",
    seed: int = 42,
) -> DataFrame:
    """One search trial: fit a setting on train, score macro F1 on dev."""
    split = three_way_split_table(spark, tables_dir, seed)
    s = {"max_depth": max_depth, "splitter": splitter, "min_impurity_decrease": min_impurity_decrease, "criterion": criterion}
    tree = _fit_setting(_part(split, "train"), s, seed)
    m = _summary_row(predict(_part(split, "dev"), tree))
    return spark.createDataFrame(
        [(max_depth, splitter, float(min_impurity_decrease), criterion, m["n_rows"], m["f1_macro"], -m["f1_macro"])],
        "max_depth int, splitter string, min_impurity_decrease double, criterion string, n_dev bigint, f1_macro double, loss double",
    )


def metric_choice_search(
    spark: SparkSession,
    tables_dir: str,
    max_depths: tuple[int, ...] = (1, 20),
    criteria: tuple[str, ...] = ("gini", "entropy"),
    min_samples_splits: tuple[int, ...] = (2, 100),
    tpr_label: float = 1.0,
    seed: int = 42,
    parallelism: int = 4,
) -> DataFrame:
    """Every tree setting scored on dev by every metric, and the setting that each metric would choose.

    One tree per criterion is fitted and scored; the settings are cuts of it. A node with fewer than
    ``min_samples_split`` train rows is never split. Losses are best when low, ties go to the earlier setting.
    """
    split = three_way_split_table(spark, tables_dir, seed)
    train, dev = _part(split, "train"), _part(split, "dev")

    def fit(criterion: str) -> tuple[trees.Tree, list]:
        tree = tuning.grow_full(train, ONEHOT_FEATURES, "best", criterion, seed, max(max_depths))
        return tree, tuning.node_label_counts(dev, tree)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        fitted = dict(zip(criteria, pool.map(fit, criteria), strict=True))
    rows = []
    for depth, criterion, least in product(max_depths, criteria, min_samples_splits):
        full, counts = fitted[criterion]
        cut = trees.prune_weighted(trees.truncate(full, depth), min_samples_split=least)
        rows += [(depth, criterion, least, name, x) for name, x in tuning.all_metrics(counts, full, cut, tpr_label).items()]
    best: dict[str, tuple] = {}
    for row in rows:
        sign = -1 if row[3] in ("hamming_loss", "log_loss") else 1
        if row[3] not in best or sign * row[4] > sign * best[row[3]][4]:
            best[row[3]] = row
    schema = "max_depth int, criterion string, min_samples_split int, metric string, score double, is_best boolean"
    return spark.createDataFrame([(*row, row is best[row[3]]) for row in rows], schema)


TRIAL_TABLE_SCHEMA = "max_depth int, splitter string, min_impurity_decrease double, criterion string, n_dev bigint, f1_macro double"


def _logged(spark: SparkSession, log: str) -> list:
    rounds = finished_tables(spark, log)
    return spark.read.parquet(*rounds).collect() if rounds else []


def _adaptive_trials(spark: SparkSession, split: DataFrame, budget: int, seed: int, parallelism: int) -> list[dict]:
    """The first ``budget`` trials of the adaptive search on ``split``.

    Every round's scores are appended to a table for this split version and seed. A search that was
    stopped, or is given a larger budget, takes them from there and fits only what is new.
    """
    source = ",".join(sorted(split.inputFiles()))
    log = os.path.join(work_dir(spark), "adaptive_trials", hashlib.sha1(f"{source}|{seed}".encode()).hexdigest()[:20])
    known = {tuning.encode(t): t for t in (r.asDict() for r in _logged(spark, log))}
    whole_space = budget >= len(tuning.space_settings())
    dev = _part(split, "dev").persist(StorageLevel.MEMORY_AND_DISK)
    scorer = tuning.SettingScorer(_part(split, "train"), dev, ONEHOT_FEATURES, seed=seed, parallelism=parallelism, whole_space=whole_space)
    names = ("max_depth", "splitter", "min_impurity_decrease", "criterion")

    def score(proposed: list[tuple]) -> dict[tuple, float]:
        new = scorer([dict(zip(names, x, strict=True)) for x in proposed if x not in known])
        if new:
            rows = [(*tuning.encode(t), t["n_dev"], float(t["f1_macro"])) for t in new]
            spark.createDataFrame(rows, TRIAL_TABLE_SCHEMA).coalesce(1).write.parquet(os.path.join(log, uuid.uuid4().hex))
            known.update((tuning.encode(t), t) for t in new)
        return {x: known[x]["f1_macro"] for x in proposed}

    try:
        tried = tuning.adaptive_search(score, budget, seed)
    finally:
        dev.unpersist()
    return [{**known[x], "trial_id": i} for i, x in enumerate(tried)]


def adaptive_search(spark: SparkSession, tables_dir: str, budget: int = 1000, seed: int = 42, parallelism: int = 4) -> DataFrame:
    """Trials of an adaptive (TPE) search over the 880-setting space, by dev macro F1."""
    split = three_way_split_table(spark, tables_dir, seed)
    trials = _adaptive_trials(spark, split, budget, seed, parallelism)
    return _adaptive_frame(spark, trials)


def adaptive_search_budget_curve(spark: SparkSession, tables_dir: str, seed: int = 42, parallelism: int = 4) -> DataFrame:
    """Best dev macro F1 after each trial of one adaptive search over the whole space."""
    trials = _adaptive_trials(spark, three_way_split_table(spark, tables_dir, seed), 1000, seed, parallelism)
    best = list(accumulate((t["f1_macro"] for t in trials), max))
    rows = [(t["trial_id"], t["f1_macro"], so_far, best[-1] - so_far) for t, so_far in zip(trials, best, strict=True)]
    return spark.createDataFrame(rows, "trial_id int, f1_macro double, best_so_far double, gain_left double")


def _adaptive_frame(spark, trials):
    best = max(trials, key=lambda t: (t["f1_macro"], -t["trial_id"]))["trial_id"]
    rows = [
        (t["trial_id"], t["max_depth"], t["splitter"], float(t["min_impurity_decrease"]), t["criterion"], t["f1_macro"], -t["f1_macro"], t["trial_id"] == best)
        for t in trials
    ]
    return spark.createDataFrame(
        rows,
        "trial_id int, max_depth int, splitter string, min_impurity_decrease double, criterion string, f1_macro double, loss double, is_best boolean",
    )


def adaptive_tuned_tree(
    spark: SparkSession,
    tables_dir: str,
    run_name: str = "adaptive_tree",
    experiment: str = "cover-type-hpo",
    model_name: str = "cover_tree_onehot",
    budget: int = 1000,
    seed: int = 42,
    parallelism: int = 4,
    registry_dir: str | None = None,
) -> DataFrame:
    """Adaptive search, refit of the winner on train, test macro F1, and the run's records.

    Appends every trial to ``<registry>/tuning_trials``, the run to
    ``<registry>/tuning_runs``, stores the tree under ``<registry>/runs/<run_id>/model``
    and its nodes in ``<registry>/model_nodes``, and registers the next version (stage None)
    in ``<registry>/stage_changes``. Lookup and serving jobs given the registry find all of it.
    """
    started = datetime.now(timezone.utc).replace(tzinfo=None)
    reg = registry_dir or os.path.join(work_dir(spark), "registry")
    split = three_way_split_table(spark, tables_dir, seed)
    trials = _adaptive_trials(spark, split, budget, seed, parallelism)
    best = max(trials, key=lambda t: (t["f1_macro"], -t["trial_id"]))
    tree = _fit_setting(_part(split, "train"), best, seed)
    m = _summary_row(predict(_part(split, "test"), tree))
    run_id = registry.new_run_id()
    model_uri = f"runs:/{run_id}/model"
    tree.model_uri = model_uri
    save_tree(spark, tree, os.path.join(reg, "runs", run_id, "model"))
    registry.append(trees.tree_to_dataframe(spark, tree).withColumn("model_uri", F.lit(model_uri)), os.path.join(reg, NODES))
    params = {"max_depth": str(best["max_depth"]), "splitter": best["splitter"],
              "min_impurity_decrease": str(best["min_impurity_decrease"]), "criterion": best["criterion"]}
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    trial_rows = [
        (run_id, t["trial_id"], {"max_depth": str(t["max_depth"]), "splitter": t["splitter"],
         "min_impurity_decrease": str(t["min_impurity_decrease"]), "criterion": t["criterion"]},
         "f1_macro", float(t["f1_macro"]), "ok", now)
        for t in trials
    ]
    registry.append(spark.createDataFrame(trial_rows, registry.TRIAL_SCHEMA), os.path.join(reg, "tuning_trials"))
    record = registry.run_record(
        spark, run_id=run_id, experiment=experiment, run_name=run_name, params=params,
        metrics={"f1_score": best["f1_macro"], "f1_score_in_evaluation": m["f1_macro"]},
        model_uri=model_uri, feature_names=ONEHOT_FEATURES, started_at=started,
    )
    registry.append(record, os.path.join(reg, "tuning_runs"))
    _register_version(spark, tables_dir, reg, model_name, run_id, now)
    return record.select("run_id", "run_name", "params", F.col("metrics")["f1_score"].alias("f1_score"),
                         F.col("metrics")["f1_score_in_evaluation"].alias("f1_score_in_evaluation"), "model_uri")


def _register_version(spark: SparkSession, tables_dir: str, reg: str, model_name: str, run_id: str, at: datetime) -> None:
    """Append the next version of ``model_name``, in stage None, to the registry's stage log."""
    of_model = F.when(F.col("model_name") == model_name, F.col("version"))
    done = False
    while not done:
        top = read_log(spark, tables_dir, STAGE_CHANGES, reg).agg(F.max("change_id").alias("change"), F.max(of_model).alias("version")).first()
        row = ((top["change"] or 0) + 1, model_name, (top["version"] or 0) + 1, run_id, "None", at, "svc_trainer")
        done = registry.append_changes(spark.createDataFrame([row], registry.STAGE_CHANGE_SCHEMA), os.path.join(reg, STAGE_CHANGES))


def tune_promote_serve(
    spark: SparkSession,
    tables_dir: str,
    experiment: str = "cover-type-hpo",
    run_name: str = "best_ABCMeta",
    model_name: str = "cover_tree_onehot",
    registry_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Tune, log and register a tree, promote it, and score the feed with what a new session finds.

    The predictions are written to ``output_dir``, each with the model version and run behind it.
    """
    reg = registry_dir or os.path.join(work_dir(spark), "registry")
    out = output_dir or new_output_dir(spark, "served_feed")
    run_id = adaptive_tuned_tree(spark, tables_dir, run_name, experiment, model_name, registry_dir=reg).first()["run_id"]
    version = current_model_stages(spark, tables_dir, reg).where(F.col("run_id") == run_id).first()["version"]
    promote_model_version(spark, tables_dir, [(model_name, version)], os.path.join(reg, STAGE_CHANGES))

    later = spark.newSession()
    found = find_run(later, tables_dir, experiment, run_name, reg).first()
    live = production_model_lookup(later, tables_dir, reg).where(F.col("model_name") == model_name).first()
    if found["run_id"] != live["run_id"]:
        raise RuntimeError(f"run {live['run_id']} is in production, but {found['run_id']} is the newest {run_name}")
    tree = trees.load_stored_model(*(read_log(later, tables_dir, name, reg) for name in (RUNS, NODES)), live["model_uri"])
    behind = [F.lit(live[name]).alias(name) for name in ("model_name", "version", "run_id")]
    scored = predict(read_table(later, tables_dir, FEED), tree).select("feed_id", "received_at", *behind, "prediction")
    scored.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
