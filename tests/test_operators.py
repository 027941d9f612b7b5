"""Invariants of the building blocks, on small rows built here (odd rows included)."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from sylva.functions.routing import predict, route
from sylva.operators import baseline, cleaning, features, metrics, registry, splitting, trees, tuning
from sylva.operators.trees import Node, Tree
from sylva.schema import MEASUREMENT_RANGES, SOIL_FLAGS, SURVEY_COLUMNS, WILDERNESS_FLAGS


def pairs_df(spark, pairs):
    return spark.createDataFrame([(float(p), float(l)) for p, l in pairs], "prediction double, label double")


def test_metrics_small_example(spark):
    scored = pairs_df(spark, [(1, 1), (1, 1), (1, 2), (3, 2)])
    m = metrics.summary(scored, classes=[1.0, 2.0, 3.0]).collect()[0]
    assert m["n_rows"] == 4
    assert m["accuracy"] == pytest.approx(0.5)
    assert m["f1_weighted"] == pytest.approx(0.4)
    assert m["f1_macro"] == pytest.approx(0.266667, abs=1e-6)
    seven = metrics.summary(scored).collect()[0]
    assert seven["f1_macro"] == pytest.approx(0.8 / 7)


def test_confusion_keeps_every_row_and_pair(spark):
    scored = pairs_df(spark, [(1, 1), (2, 7), (7, 7)])
    conf = metrics.confusion_counts(scored)
    assert conf.count() == 49
    assert conf.agg(F.sum("n_rows")).collect()[0][0] == 3
    pivot = metrics.confusion_pivot(scored).collect()
    assert [r["label"] for r in pivot] == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0]
    assert pivot[6]["2"] == 1 and pivot[6]["7"] == 1


def test_zero_denominators_give_zero(spark):
    pc = {r["label"]: r for r in metrics.per_class(pairs_df(spark, [(1, 2)])).collect()}
    assert pc[1.0]["precision"] == 0.0 and pc[2.0]["recall"] == 0.0 and pc[5.0]["f1"] == 0.0


def test_tpr_requires_a_declared_class(spark):
    scored = pairs_df(spark, [(1, 1)])
    with pytest.raises(ValueError):
        metrics.true_positive_rate(scored, 0.0)
    assert metrics.true_positive_rate(scored, 1.0).collect()[0]["tpr"] == 1.0


def test_first_one_decoding(spark):
    rows = [(0, 0, 1, 0), (0, 1, 1, 0), (0, 0, 0, 0)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} int" for c in WILDERNESS_FLAGS))
    from sylva.functions.onehot import exactly_one_hot, first_one

    out = df.select(first_one(WILDERNESS_FLAGS).alias("w"), exactly_one_hot(WILDERNESS_FLAGS).alias("ok")).collect()
    assert [r["w"] for r in out] == [2, 1, None]
    assert [r["ok"] for r in out] == [True, False, False]


def test_category_codes_zero_first(spark):
    df = spark.createDataFrame([(-2,), (0,), (3,), (5,), (5,)], "soil int")
    maps = {r["value"]: r["code"] for r in features.category_index_maps(df, 40, ["soil"]).collect()}
    assert maps == {-2.0: 1, 0.0: 0, 3.0: 2, 5.0: 3}


def test_categorical_limit(spark):
    forty = spark.createDataFrame([(i, i) for i in range(40)] + [(40, 0)], "a int, b int")
    cols = {r["feature"]: r["is_categorical"] for r in features.categorical_columns(forty, 40, ["a", "b"]).collect()}
    assert cols == {"a": False, "b": True}


def labelled_rows(spark, counts):
    rows, sid = [], 0
    for label, n in counts.items():
        for _ in range(n):
            sid += 1
            rows.append((sid, float(label)))
    return spark.createDataFrame(rows, "sample_id bigint, Cover_Type double")


def test_stratified_split_exact_and_stable(spark):
    df = labelled_rows(spark, {1: 1, 2: 10, 3: 37, 4: 1003})
    a = splitting.stratified_holdout(df)
    got = {(r["Cover_Type"], r["split"]): r["count"] for r in a.groupBy("Cover_Type", "split").count().collect()}
    assert got.get((1.0, "train"), 0) == 0 and got[(1.0, "test")] == 1
    assert got[(2.0, "train")] == 9 and got[(3.0, "train")] == 33 and got[(4.0, "train")] == 902
    b = splitting.stratified_holdout(df.repartition(7), buckets=64)
    assert sorted(a.select("sample_id", "split").collect()) == sorted(b.select("sample_id", "split").collect())


def test_three_way_and_kfold_sizes(spark):
    df = labelled_rows(spark, {1: 250, 2: 3})
    tw = {(r["Cover_Type"], r["split"]): r["count"] for r in splitting.three_way(df).groupBy("Cover_Type", "split").count().collect()}
    assert tw[(1.0, "train")] == 200 and tw[(1.0, "dev")] == 40 and tw[(1.0, "test")] == 10
    assert tw[(2.0, "train")] == 2 and (2.0, "dev") not in tw and tw[(2.0, "test")] == 1
    sizes = [r["count"] for r in splitting.kfold(df, 4).groupBy("fold").count().collect()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 1 and sum(sizes) == 253


def small_tree():
    # root: x <= 5 goes left; left: categorical c in {1, 2} goes left
    nodes = {
        0: Node(0, 1.0, 0.5, [0, 6, 4, 0, 0, 0, 0, 0], 10, 0.2, 1, 4, 0, [5.0], -1),
        1: Node(1, 1.0, 0.3, [0, 5, 1, 0, 0, 0, 0, 0], 6, 0.1, 2, 3, 1, [1.0, 2.0], 3),
        2: Node(2, 1.0, 0.0, [0, 4, 0, 0, 0, 0, 0, 0], 4, -1.0, -1, -1, -1, [], -1),
        3: Node(3, 1.0, 0.5, [0, 1, 1, 0, 0, 0, 0, 0], 2, -1.0, -1, -1, -1, [], -1),
        4: Node(4, 2.0, 0.4, [0, 1, 3, 0, 0, 0, 0, 0], 4, -1.0, -1, -1, -1, [], -1),
    }
    return Tree(nodes, ["x", "c"])


def test_routing_with_nulls_and_categories(spark):
    df = spark.createDataFrame([(1, 3.0, 2.0), (2, 3.0, 0.0), (3, 9.0, None), (4, None, 1.0), (5, 4.0, None)], "id int, x double, c double")
    out = {r["id"]: r for r in predict(df, small_tree()).collect()}
    assert out[1]["leaf_node"] == 2 and out[1]["leaf_index"] == 0.0 and out[1]["prediction"] == 1.0
    assert out[2]["leaf_node"] == 3 and out[2]["leaf_index"] == 1.0
    assert out[3]["leaf_node"] == 4 and out[3]["probability"] == [0, 0.25, 0.75, 0, 0, 0, 0, 0]
    assert out[4]["prediction"] is None and out[5]["prediction"] is None
    paths = {r["id"]: r["_t_path"] for r in route(df, small_tree(), keep_path=True).collect()}
    assert paths[1] == [0, 1, 2] and paths[4] == [0] and paths[5] == [0, 1]


def test_prune_and_truncate():
    t = small_tree()
    assert sorted(trees.prune_weighted(t, 0.07).nodes) == [0, 1, 4]
    assert sorted(trees.prune_weighted(t, 0.2).nodes) == [0, 1, 4]
    assert sorted(trees.prune_weighted(t, 0.21).nodes) == [0]
    assert sorted(trees.prune_weighted(t, 0.0, min_samples_split=7).nodes) == [0, 1, 4]
    # cut at depth 1 leaves node 1 and node 4, which predict different classes
    assert sorted(trees.truncate(t, 1).nodes) == [0, 1, 4]
    # the two leaves under node 1 both predict class 1 and merge
    assert sorted(trees.truncate(t, 5).nodes) == [0, 1, 4]


def test_feature_importances_sum_to_one(spark):
    imp = {r["feature"]: (r["importance"], r["rank"]) for r in trees.feature_importances(spark, small_tree()).collect()}
    assert sum(v for v, _ in imp.values()) == pytest.approx(1.0)
    assert imp["x"][1] == 1
    leaf_only = Tree({0: Node(0, 1.0, 0.0, [0, 3, 0, 0, 0, 0, 0, 0], 3, -1.0, -1, -1, -1, [], -1)}, ["b", "a"])
    ranks = [(r["feature"], r["importance"], r["rank"]) for r in trees.feature_importances(spark, leaf_only).collect()]
    assert ranks == [("b", 0.0, 1), ("a", 0.0, 2)]


def test_search_report_ties_and_copies(spark):
    ts = dt.datetime(2024, 1, 1)
    # made-up trials: a tie on the best score, a logged copy and failures
    rows = [
        ("r", 0, {"a": "1"}, "f1_macro", 0.5, "ok", ts),
        ("r", 1, {"a": "2"}, "f1_macro", 0.7, "ok", ts),
        ("r", 1, {"a": "2"}, "f1_macro", 0.7, "ok", ts),
        ("r", 2, {"a": "3"}, "f1_macro", 0.7, "ok", ts),
        ("r", 3, {"a": "4"}, "f1_macro", None, "fail", ts),
        ("s", 0, {"a": "5"}, "f1_macro", None, "fail", ts),
    ]
    df = spark.createDataFrame(rows, registry.TRIAL_SCHEMA)
    rep = {r["run_id"]: r for r in registry.search_report(df).collect()}
    assert rep["r"]["n_trials"] == 4 and rep["r"]["n_failed"] == 1 and rep["r"]["best_trial_id"] == 1
    assert rep["s"]["best_trial_id"] is None and rep["s"]["n_failed"] == 1
    prog = {r["trial_id"]: r["best_so_far"] for r in registry.search_progress(df).where("run_id = 'r'").collect()}
    assert prog == {0: 0.5, 1: 0.7, 2: 0.7, 3: 0.7}
    # blocks of two trials cross block boundaries and must give the same answer
    small_blocks = sorted(map(tuple, registry.search_progress(df, block=2).collect()))
    assert small_blocks == sorted(map(tuple, registry.search_progress(df).collect()))


def test_promotion_archives_the_old_production(spark):
    ts = dt.datetime(2024, 1, 1)
    # a made-up stage log: version 1 in production (logged in upper case), version 2 new
    log = spark.createDataFrame(
        [(1, "m", 1, "a", "None", ts, "u"), (2, "m", 1, "a", "PRODUCTION", ts, "u"), (3, "m", 2, "b", "None", ts, "u")],
        registry.STAGE_CHANGE_SCHEMA,
    )
    plan = {r["version"]: r for r in registry.promotion_plan(log).collect()}
    assert plan[1]["old_stage"] == "Production" and plan[1]["new_stage"] == "Archived"
    assert plan[2]["new_stage"] == "Production"
    new = registry.promotion_changes(log, registry.promotion_plan(log)).orderBy("change_id").collect()
    assert [(r["change_id"], r["version"], r["stage"]) for r in new] == [(4, 1, "Archived"), (5, 2, "Production")]
    again = registry.promotion_plan(log.unionByName(registry.promotion_changes(log, registry.promotion_plan(log))))
    assert not any(r["changed"] for r in again.collect())


def test_prior_baseline_draws(spark):
    test = labelled_rows(spark, {1: 3000})
    shares = [(1.0, 700), (2.0, 300)]
    out = baseline.prior_predictions(test, shares)
    counts = {r["prediction"]: r["count"] for r in out.groupBy("prediction").count().collect()}
    assert set(counts) == {1.0, 2.0} and sum(counts.values()) == 3000
    assert abs(counts[1.0] - 2100) < 5 * math.sqrt(3000 * 0.21) + 1
    again = baseline.prior_predictions(test.repartition(5), shares)
    assert sorted(out.collect()) == sorted(again.collect())


def test_clean_samples_rules(spark, small):
    from sylva.sources.tables import read_table

    raw = read_table(spark, small, "cover_samples")
    clean = cleaning.clean_samples(raw)
    assert clean.count() == clean.select("sample_id").distinct().count()
    bad = clean.where(F.col("wilderness").isNull() | F.col("soil").isNull() | ~F.col("Cover_Type").between(1, 7))
    assert bad.count() == 0
    # a corrected sample keeps only its latest row
    one = raw.limit(1).collect()[0].asDict()
    later = dict(one, surveyed_at=one["surveyed_at"] + dt.timedelta(days=1), Elevation=2000)
    both = spark.createDataFrame([one, one, later], raw.schema)
    kept = cleaning.clean_samples(both).collect()
    assert len(kept) == 1 and kept[0]["Elevation"] == 2000
    conflict = dict(later, Elevation=2100)
    assert cleaning.clean_samples(spark.createDataFrame([one, later, conflict], raw.schema)).count() == 0


def test_clean_samples_shuffle_short_rows_and_keep_all_values(spark):
    fields = ["sample_id bigint", "site_code string", "surveyed_at timestamp", *(f"{c} int" for c in SURVEY_COLUMNS)]
    at = dt.datetime(2024, 1, 1)
    rows, want = [], []
    for i in range(41):
        ends = [r[i % 2] if i < 40 else r[1] + 1 for r in MEASUREMENT_RANGES.values()]  # the last row is out of range
        flags = [int(j == i % 4) for j in range(4)] + [int(j == i % 40) for j in range(40)]
        rows.append((i, None if i == 3 else f"s{i}", at, *ends, *flags, i % 7 + 1))
        want.append((i, rows[-1][1], at, *ends, i % 4, i % 40, i % 7 + 1.0))
    clean = cleaning.clean_samples(spark.createDataFrame(rows, ", ".join(fields)))
    assert sorted(map(tuple, clean.collect())) == want[:40]
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(clean._jdf.queryExecution(), "simple")
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("Soil_Type" in line for line in shuffles)


def test_adaptive_search_scores_only_what_it_tries():
    space = {tuning.encode(s) for s in tuning.space_settings()}
    truth = lambda x: x[0] / 20 - 3 * x[2] - (x[1] == "random") / 5 + (x[3] == "gini") / 50
    scored = []

    def score(settings):
        scored.extend(settings)
        return {x: truth(x) for x in settings}

    tried = tuning.adaptive_search(score, 1000)
    assert set(tried) == space and len(scored) == 880
    scored.clear()
    assert list(tuning.adaptive_search(score, 70)) == scored == list(tried)[:70]
    assert max(truth(x) for x in scored) >= sorted(map(truth, space))[-5]  # finds one of the five best of 880


def test_clean_samples_take_one_shuffle(spark):
    row = {name: lo for name, (lo, _) in MEASUREMENT_RANGES.items()} | dict.fromkeys(WILDERNESS_FLAGS + SOIL_FLAGS, 0)
    row |= {"Wilderness_Area_2": 1, "Soil_Type_40": 1, "Cover_Type": 7, "site_code": "ST-1"}
    old, new = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    rows = [
        {"sample_id": 1, "surveyed_at": old, "Slope": 5}, {"sample_id": 1, "surveyed_at": new}, {"sample_id": 1, "surveyed_at": new},
        {"sample_id": 2, "surveyed_at": new}, {"sample_id": 2, "surveyed_at": new, "site_code": "ST-2"},
        {"sample_id": 3, "surveyed_at": old}, {"sample_id": 3, "surveyed_at": new, "Slope": None},
        {"sample_id": 4, "surveyed_at": new}, {"sample_id": 4, "surveyed_at": new, "Soil_Type_1": 1},
        {"sample_id": 5, "surveyed_at": old, "Slope": None}, {"sample_id": 5, "surveyed_at": new, "Slope": 90},
    ]
    ints = ", ".join(f"{name} int" for name in SURVEY_COLUMNS)
    clean = cleaning.clean_samples(spark.createDataFrame([row | r for r in rows], f"sample_id bigint, site_code string, surveyed_at timestamp, {ints}"))
    found = clean.orderBy("sample_id").collect()
    assert [(r.sample_id, r.surveyed_at, r.site_code, r.Slope, r.wilderness, r.soil, r.Cover_Type) for r in found] == [
        (1, new, "ST-1", 0, 1, 39, 7.0), (5, new, "ST-1", 90, 1, 39, 7.0)
    ]
    assert clean._jdf.queryExecution().sparkPlan().toString().count("Join") == 0
    assert clean._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange ") == 1
