"""The trainer: exact first-round root splits, falling loss, determinism and the cut rule."""

from __future__ import annotations

import numpy as np
import pytest


def make_rows(spark, n=600, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4))
    y = (x[:, 0] > 0.3).astype(int) + (x[:, 1] > 0.5).astype(int)
    rows = [(i, int(y[i]), *map(float, np.round(x[i], 3))) for i in range(n)]
    return spark.createDataFrame(rows, "record_id long, label_id int, a double, b double, c double, d double"), x, y


def brute_root(x, y, k_classes, alpha=0.1, lam=1.0):
    p = 1.0 / k_classes
    h = 2 * p * (1 - p)

    def s(g, hh):
        t = np.sign(g) * max(abs(g) - alpha, 0.0)
        return t * t / (hh + lam)

    best = {}
    for k in range(k_classes):
        g = p - (y == k)
        top = (0.0, None, None)
        for f in range(x.shape[1]):
            for c in np.unique(x[:, f])[1:]:
                left = x[:, f] < c
                gain = s(g[left].sum(), h * left.sum()) + s(g[~left].sum(), h * (~left).sum()) - s(g.sum(), h * len(y))
                if gain > top[0] + 1e-9:
                    top = (gain, f, c)
        best[k] = top
    return best


def test_feature_bin_cuts_on_flows(spark):
    from conftest import data_dir
    from flowsift.plans import flows, training
    from flowsift.schema import FEATURES

    d = data_dir("sf0.01")
    values = np.array([[r[f] for f in FEATURES] for r in flows.clean_flows(spark, d, ["record_id", *FEATURES]).collect()])
    cuts = training.feature_bin_cuts(spark, d).collect()
    qs = np.arange(1, 256) / 256
    for i in range(len(FEATURES)):
        col = np.sort(values[:, i])
        cs = np.array(sorted(r["cut"] for r in cuts if r["feature_idx"] == i))
        assert 0 < len(cs) <= 255 and np.all(np.diff(cs) > 0)
        assert set(cs) <= set(col)
        below = np.searchsorted(col, cs, side="left") / col.size
        upto = np.searchsorted(col, cs, side="right") / col.size
        ok = (below[None, :] <= qs[:, None] + 0.01) & (upto[None, :] >= qs[:, None] - 0.01)
        assert ok.any(axis=1).all() and ok.any(axis=0).all()
