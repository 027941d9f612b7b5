"""Every training, tuning and model-selection job on the small tables: sizes, laws and written outputs."""

import math
import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from sylva.functions.routing import predict
from sylva.operators import registry, trees
from sylva.operators.training import fit_tree
from sylva.plans import registry as plans_registry
from sylva.plans import samples, serving, stored_trees, training
from sylva.plans.common import clean_samples_table, finished_tables, stratified_split_table, three_way_split_table
from sylva.schema import MEASUREMENTS, ONEHOT_FEATURES
from sylva.sources.tables import read_table
from sylva.streaming import feed_scoring


@pytest.fixture(scope="module")
def n_test(spark, small):
    """Test rows of the split by class: what floor(9n/10) leaves of each class."""
    return sum(n - 9 * n // 10 for n in (r["count"] for r in clean_samples_table(spark, small).groupBy("Cover_Type").count().collect()))


def test_quantile_bins_hold_their_share(spark, small):
    clean = clean_samples_table(spark, small)
    values = {m: sorted(r[m] for r in clean.select(m).collect()) for m in MEASUREMENTS}
    rows = samples.feature_quantile_bins(spark, small).collect()
    assert len(rows) == 39 * len(MEASUREMENTS)
    for r in rows:
        found, n = values[r.feature], len(values[r.feature])
        assert sum(v < r.cut for v in found) - 0.01 * n - 1 <= r.k * n / 40 <= sum(v <= r.cut for v in found) + 0.01 * n + 1


@pytest.mark.parametrize("job", [training.tree_fit, training.categorical_tree_fit, training.random_split_tree])
def test_grown_trees_add_up(spark, small, job):
    nodes = {r.id: r for r in job(spark, small).collect()}
    n_train = stratified_split_table(spark, small).where("split = 'train'").count()
    assert nodes[0].rawCount == n_train and 1 < len(nodes)
    for n in nodes.values():
        assert n.rawCount == sum(n.impurityStats)
        if n.leftChild >= 0:
            assert n.rawCount == nodes[n.leftChild].rawCount + nodes[n.rightChild].rawCount
            assert (n.threshold is None) != (n.categories is None)


def test_no_tree_is_too_large_to_fit_and_score(spark, small, monkeypatch):
    split = stratified_split_table(spark, small)
    fit = lambda: fit_tree(split.where("split = 'train'"), ONEHOT_FEATURES, max_depth=6)
    scored = lambda tree: sorted(map(tuple, predict(split, tree).select("sample_id", "prediction", "leaf_index").collect()))
    want = scored(fit())
    monkeypatch.setattr(trees, "MAX_NODES", 10)
    large = fit()
    assert len(large.nodes) > 10 and scored(large) == want


def test_baseline_shares_and_draws(spark, small, n_test):
    rows = training.prior_baseline(spark, small).collect()
    assert sum(r.prior for r in rows) == pytest.approx(1) and sum(r.n_predicted for r in rows) == n_test


def test_stored_tree_and_baseline_scores(spark, small, n_test):
    rows = {r.model: r for r in stored_trees.model_vs_baseline(spark, small).collect()}
    test = stratified_split_table(spark, small).where("split = 'test'")
    pairs = [(r.label, r.prediction) for r in predict(test, stored_trees.stored_tree(spark, small)).collect() if r.prediction is not None]
    f1 = lambda c: 2 * sum(y == p == c for y, p in pairs) / max(sum((y == c) + (p == c) for y, p in pairs), 1)
    assert rows["tree"].n_rows == len(pairs) and rows["tree"].f1_weighted == pytest.approx(sum(f1(y) for y, _ in pairs) / len(pairs))
    # guessing by shares gets the sum of their squares right, give or take chance
    assert rows["baseline"].n_rows == n_test
    assert rows["baseline"].f1_weighted == pytest.approx(sum(r.prior**2 for r in training.prior_baseline(spark, small).collect()), abs=0.1)


def test_models_beat_the_baseline_on_the_same_rows(spark, small, n_test, tmp_path):
    rows = {r.model: r for r in training.forest_evaluation(spark, small, n_trees=5, output_dir=str(tmp_path / "out")).collect()}
    assert {r.n_test for r in rows.values()} == {n_test} and set(rows) == {"forest", "tree", "baseline"}
    assert min(rows["forest"].f1_weighted, rows["tree"].f1_weighted) > rows["baseline"].f1_weighted
    assert spark.read.parquet(str(tmp_path / "out" / "feature_importances")).agg(F.sum("importance")).first()[0] == pytest.approx(1)


def test_grid_and_what_is_built_on_it(spark, small, n_test, tmp_path):
    trials = training.grid_search_trials(spark, small).collect()
    assert len({(t.max_depth, t.max_bins, t.impurity, t.min_info_gain) for t in trials}) == 16 == len(trials)
    best = [t for t in trials if t.is_best]
    assert len(best) == 1 and best[0].validation_f1 == max(t.validation_f1 for t in trials)

    tuned = training.grid_tuned_tree(spark, small, output_dir=str(tmp_path / "grid")).first()
    assert tuned[:4] == best[0][1:5] and tuned.n_test == n_test
    model = stored_trees.load_tree(spark, str(tmp_path / "grid" / "best_model"))
    assert model.max_depth <= tuned.max_depth
    categorical = training.categorical_grid_tuned_tree(spark, small).first()
    assert categorical.n_test + categorical.n_skipped == n_test
    compared = {r.encoding: r for r in training.encoding_comparison(spark, small).collect()}
    assert compared["difference"].test_f1_weighted == pytest.approx(compared["categorical"].test_f1_weighted - compared["onehot"].test_f1_weighted)
    refit = training.refit_best(spark, small).first()
    assert refit.n_test == n_test and refit.f1_weighted == pytest.approx(tuned.test_f1_weighted)


def test_cross_validation_marks_one_best_setting(spark, small):
    rows = training.cross_validate(spark, small).collect()
    assert len(rows) == 16 and [r.mean_f1 for r in rows if r.is_best] == [max(r.mean_f1 for r in rows)]


def test_one_trial_and_the_depth_curve(spark, small):
    n_dev = three_way_split_table(spark, small).where("split = 'dev'").count()
    trial = training.evaluate_trial(spark, small, max_depth=4).first()
    assert trial.n_dev == n_dev and trial.loss == -trial.f1_macro and 0 < trial.f1_macro <= 1
    curve = sorted(training.depth_overfitting_curve(spark, small).collect(), key=lambda r: r.max_depth)
    assert [r.max_depth for r in curve] == list(range(1, 21))
    for a, b in zip(curve, curve[1:]):
        assert a.n_leaves <= b.n_leaves and a.train_accuracy <= b.train_accuracy + 1e-12 and a.n_leaves <= 2**a.max_depth
    assert [r.dev_f1 for r in curve if r.is_best] == [max(r.dev_f1 for r in curve)]


def test_unseen_sites(spark, small, n_test):
    rows = {r.split: r for r in training.unseen_site_evaluation(spark, small).collect()}
    assert rows["site"].n_shared_sites == 0 < rows["class"].n_shared_sites and rows["class"].n_test == n_test
    assert rows["site"].n_test == samples.site_holdout_split(spark, small).where("split = 'test'").count()


def test_adaptive_search_tries_every_setting_once(spark, small):
    trials = sorted(training.adaptive_search(spark, small).collect(), key=lambda t: t.trial_id)
    assert len({t[1:5] for t in trials}) == 880 == len(trials)
    assert sum(t.is_best for t in trials) == 1
    curve = sorted(training.adaptive_search_budget_curve(spark, small).collect(), key=lambda r: r.trial_id)
    for i, r in enumerate(curve):
        assert r.f1_macro == trials[i].f1_macro and r.best_so_far == max(t.f1_macro for t in trials[: i + 1])
    assert curve[-1].gain_left == 0


def test_a_small_search_fits_little_and_a_larger_one_continues(spark, small, monkeypatch):
    fits = []
    grow = training.tuning.grow_full
    monkeypatch.setattr(training.tuning, "grow_full", lambda *x: fits.append(x[-1]) or grow(*x))
    first = training.adaptive_search(spark, small, budget=20, seed=7).orderBy("trial_id").collect()
    assert len(first) == 20 and len(fits) <= 4 and set(fits) == {5}
    fits.clear()
    more = training.adaptive_search(spark, small, budget=30, seed=7).orderBy("trial_id").collect()
    assert [t[:6] for t in more[:20]] == [t[:6] for t in first] and len(more) == 30
    fits.clear()
    assert training.adaptive_search(spark, small, budget=30, seed=7).count() == 30 and not fits
    # a score that was derived from a deeper tree is that of the setting fitted by itself
    t = next(t for t in more if t.splitter == "best")
    alone = training.evaluate_trial(spark, small, t.max_depth, t.splitter, t.min_impurity_decrease, t.criterion, seed=7).first()
    assert alone.f1_macro == pytest.approx(t.f1_macro)


def test_metrics_choose_among_settings(spark, small):
    rows = training.metric_choice_search(spark, small, max_depths=(1, 6)).collect()
    assert len(rows) == 48
    by = {(r.max_depth, r.criterion, r.min_samples_split, r.metric): r.score for r in rows}
    split = three_way_split_table(spark, small)
    for depth, criterion in ((1, "gini"), (6, "entropy")):
        tree = training.tuning.grow_full(split.where("split = 'train'"), ONEHOT_FEATURES, "best", criterion, 42, depth)
        scored = predict(split.where("split = 'dev'"), trees.prune_weighted(tree, min_samples_split=100)).select("label", "prediction", "probability").collect()
        n = len(scored)
        right = sum(r.label == r.prediction for r in scored)
        ones = [r for r in scored if r.label == 1]
        f1 = {c: 2 * sum(r.label == r.prediction == c for r in scored) / max(1, sum((r.label == c) + (r.prediction == c) for r in scored)) for c in range(1, 8)}
        want = {
            "accuracy": right / n,
            "hamming_loss": 1 - right / n,
            "tpr_by_label": sum(r.prediction == 1 for r in ones) / len(ones),
            "f1_macro": sum(f1.values()) / 7,
            "f1_weighted": sum(f1[int(r.label)] for r in scored) / n,
            "log_loss": -sum(math.log(max(r.probability[int(r.label)], 1e-15)) for r in scored) / n,
        }
        assert {m: by[depth, criterion, 100, m] for m in want} == pytest.approx(want)
    for metric in {r.metric for r in rows}:
        best = [r for r in rows if r.metric == metric and r.is_best]
        pick = min if "loss" in metric else max
        assert len(best) == 1 and best[0] == next(r for r in rows if r.metric == metric and r.score == pick(x.score for x in rows if x.metric == metric))


def test_a_repeated_promotion_changes_nothing(spark, small):
    first = plans_registry.promote_model_version(spark, small).collect()
    again = plans_registry.promote_model_version(spark, small).collect()
    assert {(r.model_name, r.version): r.new_stage for r in first} == {(r.model_name, r.version): r.new_stage for r in again}
    assert not any(r.changed for r in again)


def test_promotions_at_once_take_turns(spark, small, tmp_path):
    log = str(tmp_path / "log")
    name = "cover_tree_onehot"
    versions = [r.version for r in plans_registry.current_model_stages(spark, small).where(F.col("model_name") == name).collect()][:4]
    with ThreadPoolExecutor(len(versions)) as pool:
        list(pool.map(lambda v: plans_registry.promote_model_version(spark, small, [(name, v)], log), versions))
    added = spark.read.parquet(*finished_tables(spark, log))
    ids = [r.change_id for r in added.collect()]
    assert len(versions) > 1 and len(set(ids)) == len(ids)
    stages = registry.current_stages(read_table(spark, small, "stage_changes").unionByName(added))
    assert stages.where((F.col("model_name") == name) & (F.col("stage") == "Production")).count() == 1
    # rows planned before others were committed are refused
    assert not registry.append_changes(added.where(F.col("change_id") == min(ids)), log)


def test_a_trained_model_is_found_promoted_and_served(spark, small, tmp_path, monkeypatch):
    # the search has a test of its own; here two settings stand in for its trials
    setting = {"splitter": "best", "min_impurity_decrease": 0.0, "criterion": "gini", "n_dev": 1}
    trials = [{"trial_id": i, "max_depth": 3 + i, "f1_macro": 0.2 + i / 10, **setting} for i in range(2)]
    monkeypatch.setattr(training, "_adaptive_trials", lambda *_: trials)
    registry = str(tmp_path / "registry")
    runs = [training.adaptive_tuned_tree(spark, small, registry_dir=registry).first() for _ in range(2)]
    assert runs[0].run_id != runs[1].run_id and runs[0].f1_score == 0.2 + 1 / 10
    assert spark.read.parquet(os.path.join(registry, "tuning_trials")).count() == 2 * len(trials)
    given = max(r.version for r in plans_registry.current_model_stages(spark, small).where("model_name = 'cover_tree_onehot'").collect())
    versions = spark.read.parquet(*finished_tables(spark, os.path.join(registry, "stage_changes"))).collect()
    assert {r.run_id: r.version for r in versions} == {runs[0].run_id: given + 1, runs[1].run_id: given + 2}

    served = training.tune_promote_serve(spark, small, registry_dir=registry).collect()
    assert {r.version for r in served} == {given + 3} and len({r.run_id for r in served}) == 1
    stages = plans_registry.current_model_stages(spark, small, registry).where("model_name = 'cover_tree_onehot' and stage = 'Production'").collect()
    assert [(r.version, r.run_id) for r in stages] == [(given + 3, served[0].run_id)]
    # the promoted tree is what the other serving jobs use as well
    want = sorted((r.feed_id, r.received_at, r.prediction or 0) for r in served)
    for job in (serving.serve_named_run, feed_scoring.stream_score_feed):
        assert sorted((r.feed_id, r.received_at, r.prediction or 0) for r in job(spark, small, registry_dir=registry).collect()) == want


def test_batch_and_stream_score_the_feed_alike(spark, small):
    columns = ["feed_id", "received_at", "prediction"]
    uri = feed_scoring.production_tree(spark, small).model_uri
    batch = serving.score_feed_batch(spark, small, uri).select(*columns).collect()
    assert sorted(map(str, batch)) == sorted(map(str, feed_scoring.stream_score_feed(spark, small).select(*columns).collect()))
