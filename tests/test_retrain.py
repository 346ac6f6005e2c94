"""Full retraining on the smallest data folder: the laws the trained bundle must satisfy."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from flowsift.functions.trees import compile_bundle
from flowsift.operators import scoring
from flowsift.plans import training
from flowsift.session import new_run_dir
from flowsift.sources import bundle as bundles


@pytest.fixture(scope="module")
def retrained(spark):
    run = new_run_dir(spark, "retrain-test")
    out = training.retrain(spark, data_dir("sf0.001"), run, store=f"{run}/bundles")
    return run, out


def test_loss_curve(spark, retrained):
    run, out = retrained
    meta = json.loads(spark.read.text(f"{run}/bundles/version={out['version']}/metadata").first()[0])
    losses = meta["losses"]
    k = out["model"].n_classes
    assert len(losses) == 100
    assert all(math.isfinite(v) and v > 0 for v in losses)
    assert losses[0] < math.log(k) and losses[9] < losses[0] and losses[99] < losses[9]


def test_trees_shape(spark, retrained):
    _, out = retrained
    model = out["model"]
    assert model.tree_root.size == 100 * model.n_classes
    assert model.max_depth <= 6


def test_validation_report(spark, retrained):
    run, out = retrained
    report = spark.read.parquet(f"{run}/validation_report").collect()
    splits = spark.read.parquet(f"{run}/splits")
    val = {r["label"]: r["count"] for r in splits.where("split = 'validation'").groupBy("label").count().collect()}
    for r in report:
        assert r["support"] == val.get(r["label"], 0)
        assert 0 <= r["precision"] <= 1 and 0 <= r["recall"] <= 1 and 0 <= r["f1"] <= 1
    total = sum(r["support"] for r in report)
    weighted_f1 = sum(r["f1"] * r["support"] for r in report) / total
    benign = val.get("BENIGN", 0) / total
    # F1 of always predicting BENIGN: only the BENIGN class scores, with precision = its share.
    benign_only = (2 * benign / (1 + benign)) * benign
    assert weighted_f1 > benign_only


def test_saved_bundle_reproduces_predictions(spark, retrained):
    run, out = retrained
    stored = spark.read.parquet(f"{run}/validation_predictions")
    reloaded = compile_bundle(bundles.load_bundle(spark, f"{run}/bundles"))
    rows = spark.read.parquet(f"{run}/clean").join(stored.select("record_id"), "record_id")
    again = scoring.predict_labels(rows, reloaded, keys=["record_id"]).withColumnRenamed("prediction", "again")
    joined = stored.join(again, "record_id")
    assert joined.count() == stored.count()
    assert joined.where(F.col("prediction") != F.col("again")).count() == 0


def test_holdout_sizes(spark, retrained):
    run, _ = retrained
    splits = spark.read.parquet(f"{run}/splits")
    counts = {(r["label"], r["split"]): r["count"] for r in splits.groupBy("label", "split").count().collect()}
    labels = {lab for lab, _ in counts}
    for lab in labels:
        n = sum(v for (l2, _), v in counts.items() if l2 == lab)
        assert counts.get((lab, "holdout"), 0) == (n // 5 if n >= 5 else 0)
