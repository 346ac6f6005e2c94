"""Scoring paths agree with each other and with a brute-force walk; bundles round-trip."""

from __future__ import annotations

import numpy as np
import pytest

from conftest import data_dir
from flowsift.functions.trees import compile_bundle, predict_numpy
from flowsift.operators import scoring
from flowsift.plans import evaluation
from flowsift.schema import FEATURES
from flowsift.sources import bundle as bundles
from flowsift.sources import tables


def brute_force(model, x):
    """Walk every tree node by node in plain Python."""
    preds = []
    for row in x:
        z = (row - model.means) / model.scales
        margins = np.zeros(model.n_classes)
        for t, root in enumerate(model.tree_root):
            n = root
            while model.feature[n] >= 0:
                v = z[model.feature[n]]
                left = model.default_left[n] if not np.isfinite(v) else v < model.threshold[n]
                n = model.left[n] if left else model.right[n]
            margins[model.tree_class[t]] += model.leaf[n]
        preds.append(model.class_ids[int(np.argmax(margins))])
    return preds


@pytest.fixture(scope="module")
def setup(spark):
    d = data_dir("sf0.01")
    model = compile_bundle(bundles.bundle_from_tables(spark, d))
    inbox = tables.flow_inbox(spark, d)
    return d, model, inbox


def test_arrow_matches_brute_force(spark, setup):
    _, model, inbox = setup
    rows = inbox.select("entry_id", *FEATURES).orderBy("entry_id").collect()
    x = np.array([[np.nan if r[f] is None else r[f] for f in FEATURES] for r in rows], dtype=float)
    got = {r["entry_id"]: r["class_id"] for r in scoring.predict_class(inbox.select("entry_id", *FEATURES), model, "arrow").collect()}
    expected = brute_force(model, x)
    assert [got[r["entry_id"]] for r in rows] == expected
    assert list(predict_numpy(model, x)) == expected


def test_expression_path_matches_arrow(spark, setup):
    _, model, inbox = setup
    small = bundles.Bundle(
        labels=bundles.bundle_from_tables(spark, setup[0]).labels,
        scaler=bundles.bundle_from_tables(spark, setup[0]).scaler,
        trees=bundles.bundle_from_tables(spark, setup[0]).trees.where("tree_round < 1"),
    )
    m = compile_bundle(small)
    df = inbox.select("entry_id", *FEATURES)
    a = {r[0]: r[1] for r in scoring.predict_class(df, m, "expression").select("entry_id", "class_id").collect()}
    b = {r[0]: r[1] for r in scoring.predict_class(df, m, "arrow").select("entry_id", "class_id").collect()}
    assert a == b


def test_bad_rows_are_scored(spark, setup):
    _, model, _ = setup
    df = spark.createDataFrame(
        [(1,) + tuple([None] * 19), (2,) + tuple([float("nan")] * 19), (3,) + tuple([float("inf")] * 19)],
        "id long, " + ", ".join(f"{f} double" for f in FEATURES),
    )
    out = scoring.score_flows(df, model, keys=["id"]).collect()
    assert len(out) == 3 and all(r["prediction"] in model.labels for r in out)
    assert scoring.score_flows(df.limit(0), model, keys=["id"]).count() == 0


def test_bundle_round_trip(spark, setup, tmp_path):
    d, model, inbox = setup
    root = str(tmp_path / "bundles")
    v1 = bundles.save_bundle(bundles.bundle_from_tables(spark, d, 1), root)
    v2 = bundles.save_bundle(bundles.bundle_from_tables(spark, d, 2), root)
    assert (v1, v2) == (1, 2)
    assert bundles.list_versions(spark, root) == [1, 2]
    latest = compile_bundle(bundles.load_bundle(spark, root))
    df = inbox.select("entry_id", *FEATURES)
    a = {r[0]: r[1] for r in scoring.predict_class(df, latest).select("entry_id", "class_id").collect()}
    b = {r[0]: r[1] for r in scoring.predict_class(df, model).select("entry_id", "class_id").collect()}
    assert a == b
    old = compile_bundle(bundles.load_bundle(spark, root, 1))
    assert old.n_nodes == compile_bundle(bundles.bundle_from_tables(spark, d, 1)).n_nodes


def test_scoring_drift(spark):
    """Each bundle's shares of an hour sum to 1, and over all hours they give its class counts."""
    d = data_dir("sf0.001")
    rows = evaluation.scoring_drift(spark, d).collect()
    lines = {r["hour"]: r["n_lines"] for r in rows}
    pairs = evaluation.compare_bundle_versions(spark, d).collect()
    assert sum(lines.values()) == sum(r["n"] for r in pairs)
    for share, name in (("current_share", "new_prediction"), ("previous_share", "old_prediction")):
        for hour in lines:
            assert abs(sum(r[share] for r in rows if r["hour"] == hour) - 1) < 1e-9
        for label in {r["label"] for r in rows}:
            want = sum(r["n"] for r in pairs if r[name] == label)
            assert abs(sum(r[share] * r["n_lines"] for r in rows if r["label"] == label) - want) < 1e-6


def test_holdout_with_an_unseen_label_fails(spark, tmp_path):
    import pytest

    from flowsift.schema import FEATURES
    from flowsift.sources.flowfiles import write_holdout

    columns = ", ".join(f"{f} double" for f in FEATURES) + ", label string"
    write_holdout(spark.createDataFrame([(*[1.0] * 19, "BENIGN"), (*[1.0] * 19, "novel")], columns), str(tmp_path / "h"))
    with pytest.raises(ValueError, match="novel"):
        evaluation.evaluate_holdout_folder(spark, str(tmp_path / "h"), evaluation.current_model(spark, data_dir("sf0.001")))


def test_feature_drift(spark):
    """Against the largest gap of the two empirical distributions, computed with NumPy."""
    from flowsift.plans.flows import clean_flows

    d = data_dir("sf0.001")
    clean = clean_flows(spark, d, ["record_id", *FEATURES]).toPandas()
    inbox = tables.flow_inbox(spark, d).select(*FEATURES).toPandas()
    rows = {r["feature"]: r for r in evaluation.feature_drift(spark, d).collect()}
    assert sorted(r["feature_idx"] for r in rows.values()) == list(range(19))
    for name in FEATURES:
        a, b = np.sort(clean[name].to_numpy(float)), inbox[name].to_numpy(float)
        here = np.sort(b[np.isfinite(b)])
        at = np.concatenate([a, here])
        gap = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(here, at, "right") / len(here)).max()
        assert abs(rows[name]["drift"] - gap) < 1e-9
        assert rows[name]["n_missing"] == len(b) - len(here)


def test_retraining_runs_share_one_bundle_store(spark):
    from flowsift.plans.training import bundle_store

    bundle = bundles.bundle_from_tables(spark, data_dir("sf0.001"))
    first = bundles.save_bundle(bundle, bundle_store(spark))
    assert bundles.save_bundle(bundle, bundle_store(spark)) == first + 1
