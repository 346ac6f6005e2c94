"""Nearest known points against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from conftest import data_dir
from flowsift.operators import neighbours
from flowsift.operators.neighbours import nearest_points
from flowsift.plans import evaluation


def check(found: dict, asked: np.ndarray, known: np.ndarray) -> None:
    for i, x in enumerate(asked):
        apart = np.sqrt(((known - x) ** 2).sum(axis=1))
        distance, nearest = found[i]
        assert apart.min() * (1 - 1e-9) <= distance <= apart.min() * 1.1
        assert distance == pytest.approx(apart[nearest], rel=1e-9)


@pytest.mark.parametrize(("cell", "part"), [(20, 8192), (200, 30), (10_000, 8192)])
def test_nearest_points(spark, cell, part):
    """Made-up clusters of very different widths, a constant dimension, repeats, known points and far ones."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 5)) * 50
    width = 10.0 ** rng.integers(-3, 2, size=12)
    which = rng.integers(0, 12, size=1500)
    known = centres[which] + rng.normal(size=(1500, 5)) * width[which, None]
    known[:, 3] = 7.0
    known[500:900] = known[0]
    asked = np.vstack([known[:20], known[100:200] + rng.normal(size=(100, 5)), rng.normal(size=(30, 5)) * 1e4, known[:5] * -0.0])
    tables = [spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(t)], "id bigint, x array<double>") for t in (asked, known)]
    found = {r["id"]: (r["distance"], r["nearest"]) for r in nearest_points(*tables, cell=cell, part=part).collect()}
    assert len(found) == len(asked) and all(found[i][0] == 0 for i in range(20))
    check(found, asked, known)
    if cell == 20:
        alone = nearest_points(tables[0], tables[1].limit(0)).collect()
        assert len(alone) == len(asked) and {tuple(r)[1:] for r in alone} == {(None, None)}
        assert nearest_points(tables[0].limit(0), tables[1]).count() == 0


def test_points_are_held_against_few_boxes(monkeypatch):
    """Made-up points in 4,096 small cells: the nearest box is found among a small share of all boxes."""
    rng = np.random.default_rng(2)
    known = rng.random((3, 1 << 16))
    axes, values = neighbours.median_cuts(known, 12)
    node, rows = np.zeros(known.shape[1], np.int64), np.arange(known.shape[1])
    for _ in range(12):
        node = 2 * node + 1 + (known[axes[node], rows] >= values[node])
    cells = np.unique(node)
    low, high = (np.stack([f(known[:, node == c], axis=1) for c in cells], axis=1) for f in (np.min, np.max))
    boxes, asked, seen = neighbours._Boxes(cells, low, high, 12), rng.random((3, 100)), []
    members = boxes.members
    monkeypatch.setattr(boxes, "members", lambda *a: seen.append(members(*a)) or seen[-1])
    found = boxes.nearest(asked, neighbours._box_distances(asked, *boxes.around))
    assert (found == neighbours._box_distances(asked, low, high).argmin(axis=1)).all()
    assert sum(len(row) for row, _, _ in seen) < 100 * len(cells) / 8


def test_unfamiliar_flows(spark):
    folder = data_dir("sf0.001")
    lines, flows = (t.toPandas() for t in evaluation.flow_points(spark, folder))
    rows = evaluation.unfamiliar_flows(spark, folder).collect()
    place = {record: i for i, record in enumerate(flows["id"])}
    found = {r["entry_id"]: (r["distance"], place[r["record_id"]]) for r in rows}
    assert len(rows) == len(found) == len(lines)
    check({i: found[e] for i, e in enumerate(lines["id"])}, np.stack(lines["x"]), np.stack(flows["x"]))
