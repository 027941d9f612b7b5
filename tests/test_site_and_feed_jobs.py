"""Site splits, drift and retraining sets against plain Python over the same rows."""

import os
from bisect import bisect_left
from collections import Counter

import pytest

from sylva.functions import many_trees
from sylva.functions.routing import predict
from sylva.operators import cleaning, drift, splitting, trees
from sylva.plans import samples, stored_trees
from sylva.plans.common import clean_samples_table
from sylva.schema import MEASUREMENTS, ONEHOT_FEATURES
from sylva.sources.tables import read_table


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_sites_stay_whole_and_fill_the_test_share(spark, tables):
    rows = samples.site_holdout_split(spark, tables).collect()
    clean = {r.sample_id: r.site_code.strip(" ").upper() for r in clean_samples_table(spark, tables).collect()}
    assert {r.sample_id: r.site for r in rows} == clean and len(rows) == len(clean)
    split_of = {}
    for r in rows:
        assert split_of.setdefault(r.site, r.split) == r.split
    size = Counter(r.site for r in rows)
    in_test = sum(n for site, n in size.items() if split_of[site] == "test")
    assert 10 * in_test <= len(rows)
    assert all(10 * (in_test + n) > len(rows) for site, n in size.items() if split_of[site] == "train")


def test_site_split_ignores_partitioning_and_takes_an_empty_table(spark, small):
    clean = clean_samples_table(spark, small)
    runs = [sorted(map(tuple, splitting.site_holdout(df).select("sample_id", "split").collect())) for df in (clean, clean.repartition(7, "Slope"))]
    assert runs[0] == runs[1]
    assert splitting.site_holdout(clean.limit(0)).collect() == []


def first_parcels(spark, tables):
    """Each parcel's first message, with the checks of measurements and flags written out."""
    first = {}
    for r in read_table(spark, tables, "parcel_feed").collect():
        if r.feed_id not in first or r.received_at < first[r.feed_id].received_at:
            first[r.feed_id] = r
    ranges = cleaning.MEASUREMENT_RANGES
    flags = lambda r, kind: [r[f] for f in ONEHOT_FEATURES if f.startswith(kind)]
    ok = lambda r: all(r[m] is not None and lo <= r[m] <= hi for m, (lo, hi) in ranges.items()) and all(sorted(flags(r, k))[-2:] == [0, 1] for k in ("Wild", "Soil"))
    return {i: (r, flags(r, "Wild").index(1), flags(r, "Soil").index(1)) for i, r in first.items() if ok(r)}


def test_drift_report(spark, tables):
    clean, parcels = clean_samples_table(spark, tables).collect(), first_parcels(spark, tables)
    got = {(r.feature, r.bin): r for r in samples.drift_report(spark, tables).collect()}
    assert len(got) == 444
    for m in MEASUREMENTS:
        values = sorted(r[m] for r in clean)
        cuts = [values[-(-k * len(values) // 40) - 1] for k in range(1, 40)]
        shares = [Counter(bisect_left(cuts, x) for x in column) for column in (values, [r[m] for r, _, _ in parcels.values()])]
        want = [[share[b] / n for b in range(40)] for share, n in zip(shares, (len(values), len(parcels)), strict=True)]
        assert [got[m, b].sample_share for b in range(40)] == pytest.approx(want[0])
        assert [got[m, b].feed_share for b in range(40)] == pytest.approx(want[1])
        assert got[m, 0]["shift"] == pytest.approx(sum(abs(a - b) for a, b in zip(*want, strict=True)) / 2)
    soils = Counter(soil for _, _, soil in parcels.values())
    assert [got["soil", b].feed_share for b in range(40)] == pytest.approx([soils[b] / len(parcels) for b in range(40)])


def test_drift_without_parcels_or_samples(spark, small):
    clean, parcels = clean_samples_table(spark, small), cleaning.clean_parcels(read_table(spark, small, "parcel_feed"))
    rows = drift.drift_report(clean, parcels.limit(0)).collect()
    assert len(rows) == 444 and all(r.feed_share is None and r["shift"] is None and r.sample_share is not None for r in rows)
    assert len(drift.drift_report(clean.limit(0), parcels).collect()) == 444


def test_retraining_set(spark, tables):
    latest = {}
    for r in sorted(read_table(spark, tables, "parcel_labels").collect(), key=lambda r: (r.labelled_at, r.label_id)):
        if r.Cover_Type in range(1, 8):
            latest[r.feed_id] = float(r.Cover_Type)
    want = {i: (r.site_code, r.observed_at, r.Elevation, wild, soil, latest[i]) for i, (r, wild, soil) in first_parcels(spark, tables).items() if i in latest}
    rows = samples.retraining_set_build(spark, tables).collect()
    assert {r.id: (r.site_code, r.measured_at, r.Elevation, r.wilderness, r.soil, r.Cover_Type) for r in rows if r.source == "feed"} == want
    assert sum(r.source == "survey" for r in rows) == clean_samples_table(spark, tables).count() == len(rows) - len(want)
    assert all(x is not None for r in rows for x in r)


def test_leaderboard_ranks_each_models_versions(spark, tables, monkeypatch):
    passes = []
    count = stored_trees.prediction_counts
    monkeypatch.setattr(stored_trees, "prediction_counts", lambda *x: passes.append(x) or count(*x))
    rows = stored_trees.registry_leaderboard(spark, tables).collect()
    assert len(passes) == 1  # however many versions there are
    assert len(rows) == read_table(spark, tables, "stage_changes").select("model_name", "version").distinct().count()
    uri_of = {r.run_id: r.model_uri for r in read_table(spark, tables, "tuning_runs").collect()}
    for r in rows:
        if r.f1_macro is None:
            assert r.standing is None and r.n_scored == 0
        else:
            assert r.f1_macro == pytest.approx(stored_trees.f1_macro(spark, tables, uri_of[r.run_id]).first().f1_macro)
    for name in {r.model_name for r in rows}:
        ranked = sorted((r for r in rows if r.model_name == name and r.standing), key=lambda r: r.standing)
        assert [r.standing for r in ranked] == list(range(1, len(ranked) + 1))
        assert ranked == sorted(ranked, key=lambda r: (-round(r.f1_macro, 9), -r.version))


def test_many_trees_count_what_each_predicts(spark):
    leaf = lambda i, c: trees.Node(i, c, 0.0, [], 1, -1.0, -1, -1, -1, [], -1)
    split = lambda i, left, right, f, values, n: trees.Node(i, 1.0, 0.0, [], 1, 0.1, left, right, f, values, n)
    named = {
        "number": trees.Tree({0: split(0, 1, 2, 0, [5.0], -1), 1: leaf(1, 1.0), 2: split(2, 3, 4, 1, [0.0, 2.0], 3), 3: leaf(3, 2.0), 4: leaf(4, 3.0)}, ["a", "b"]),
        "leaf": trees.Tree({0: leaf(0, 4.0)}, ["a"]),
    }
    rows = spark.createDataFrame([(1.0, 5, 1), (2.0, 6, 2), (2.0, 6, 1), (3.0, None, 1), (3.0, 7, None), (1.0, 1, None)], "label double, a int, b int")
    want = {(name, r.label, r.prediction, r["count"]) for name, tree in named.items() for r in predict(rows, tree).where("prediction is not null").groupBy("label", "prediction").count().collect()}
    assert {tuple(r) for r in many_trees.prediction_counts(rows, named).collect()} == want and len(want) == 6
