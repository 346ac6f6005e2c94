"""Exact stratified samples, splits, heads and positions."""

from __future__ import annotations

import pytest


def labelled(spark, sizes: dict[str, int], offset: int = 0):
    rows, rid = [], offset
    for label, n in sizes.items():
        for _ in range(n):
            rows.append((rid, label))
            rid += 1
    return spark.createDataFrame(rows, "record_id long, label string")


def test_holdout_leakage_counts(spark):
    from conftest import data_dir
    from flowsift.plans import flows

    d = data_dir("sf0.01")
    rows = {r["label"]: r for r in flows.holdout_leakage(spark, d).collect()}
    pool = {r["label"]: r["n_rows"] for r in flows.training_class_counts(spark, d).collect()}
    assert {k: v["pool_rows"] for k, v in rows.items()} == pool
    assert all(0 <= v["leaked_rows"] <= v["pool_rows"] for v in rows.values())


def test_shuffle_replay_batch_is_a_renumbered_permutation(spark):
    from conftest import data_dir
    from flowsift.plans import flows

    d = data_dir("sf0.001")
    batch = sorted(tuple(r) for r in flows.replay_batch(spark, d).collect())
    shuffled = flows.shuffle_replay_batch(spark, d).collect()
    assert sorted(r["seq"] for r in shuffled) == list(range(1, len(batch) + 1))
    assert sorted(tuple(r)[1:] for r in shuffled) == batch


def test_holdout_leakage_brute_force(spark):
    from conftest import data_dir
    from flowsift.plans import flows
    from flowsift.schema import FEATURES

    d = data_dir("sf0.01")
    clean = {r["record_id"]: tuple(r[c] for c in (*FEATURES, "label")) for r in flows.clean_flows(spark, d, ["record_id", *FEATURES, "label"]).collect()}
    held = {r["record_id"] for r in flows.stratified_holdout(spark, d).collect()}
    keys = {clean[i] for i in held}
    expected: dict[str, list[int]] = {}
    for rid, key in clean.items():
        if rid in held:
            continue
        tally = expected.setdefault(key[-1], [0, 0])
        tally[0] += 1
        tally[1] += key in keys
    got = {r["label"]: [r["pool_rows"], r["leaked_rows"]] for r in flows.holdout_leakage(spark, d).collect()}
    assert got == expected
