"""Explained detections against a plain tree walk, and the change from one bundle to the next."""

from __future__ import annotations

import math
from datetime import datetime

from conftest import data_dir
from flowsift.operators.scoring import explain_attacks, predict_labels
from flowsift.plans import evaluation, streams
from flowsift.schema import BENIGN, FEATURES
from flowsift.sources import bundle as bundles
from flowsift.sources import tables


def test_explanations_equal_a_plain_walk(spark):
    folder = data_dir("sf0.001")
    parts = bundles.bundle_from_tables(spark, folder)
    labels = {r["class_id"]: r["label"] for r in parts.labels.collect()}
    scaler = {r["feature_idx"]: r for r in parts.scaler.collect()}
    trees: dict[tuple, dict] = {}
    for r in parts.trees.collect():
        trees.setdefault((r["tree_round"], r["class_id"]), {})[r["node_id"]] = r

    def margins(z: list[float]) -> dict[str, float]:
        out = dict.fromkeys(labels.values(), 0.0)
        for (_, class_id), nodes in trees.items():
            node = nodes[0]
            while node["leaf"] is None:
                value = z[node["feature_idx"]]
                left = value < node["threshold"] if math.isfinite(value) else node["default_left"]
                node = nodes[node["left_id"] if left else node["right_id"]]
            out[labels[class_id]] += node["leaf"]
        return out

    flows = tables.flow_records(spark, folder).where("label <> 'BENIGN' or flow_duration is null").limit(150).collect()
    want = set()
    for flow in {r["record_id"]: r for r in flows}.values():
        z = [(math.nan if flow[f] is None else flow[f] - scaler[i]["mean"]) / scaler[i]["scale"] for i, f in enumerate(FEATURES)]
        found = margins(z)
        best = max(found, key=found.get)
        if best != BENIGN:
            lead = lambda m: m[best] - m[BENIGN]
            weights = [round(lead(found) - lead(margins([*z[:i], 0.0, *z[i + 1 :]])), 6) for i in range(len(z))]
            top = sorted((i for i, w in enumerate(weights) if w > 0), key=lambda i: (-weights[i], i))[:3]
            want |= {(flow["record_id"], best, k + 1, FEATURES[i], round(weights[i], 5)) for k, i in enumerate(top)}
    table = spark.createDataFrame(flows, tables.flow_records(spark, folder).schema)
    got = explain_attacks(table, evaluation.current_model(spark, folder)).collect()
    assert want and len(got) == len(want)
    assert {(*tuple(r)[:4], round(r["weight"], 5)) for r in got} == want


def test_each_line_is_scored_by_the_bundle_of_its_time(spark):
    folder, noon = data_dir("sf0.001"), datetime(2026, 3, 5, 12)
    inbox = tables.flow_inbox(spark, folder)
    want = set()
    for bundle_id in (1, 2):
        scored = predict_labels(inbox, evaluation.current_model(spark, folder, bundle_id), ["entry_id", "landed_at"]).collect()
        want |= {(r["entry_id"], bundle_id, r["prediction"]) for r in scored if (r["landed_at"] < noon) == (bundle_id == 1)}
    got = [tuple(r) for r in streams.switch_bundle(spark, folder, noon, 1, 2).collect()]
    assert len(got) == len(want) == inbox.count() and set(got) == want
    # Nothing has landed before the first day: the old bundle has no lines, the new one all.
    late = streams.switch_bundle(spark, folder, datetime(2026, 1, 1), 1, 2)
    assert {r[0] for r in late.select("bundle_id").distinct().collect()} == {2} and late.count() == inbox.count()
