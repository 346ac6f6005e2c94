"""The nearest known point of every asked point, at most 10% farther away than the true nearest one.

Known points are dealt to cells by a tree of median cuts, whose shape comes from a bounded sample; each
cell's bounding box then covers all of its points. An asked point is first compared with the cell whose
box is nearest. After that it visits only cells whose box could hold a point that is clearly nearer. Boxes
are looked up in two steps, groups of cells first, so a point isn't held against every cell. Cells with many
points, or many askers, are searched in parts, so every task's share stays bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.session import saved

SAMPLE = 1 << 17  # known points that shape the tree
MAX_DEPTH = 14  # at most 16,384 cells, whose boxes every task holds
CELL = 512  # known points per cell that the tree aims at
PART = 8192  # points of one cell, and askers, that are compared at once
SLACK = 1.09  # a cell is passed over if it can't improve the distance by more than this factor


def _matrix(column: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """Points as columns: one row per dimension."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.ascontiguousarray(column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims).T)


def median_cuts(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Dimension and value at which each inner node of a complete binary tree cuts; node i leads to 2i + 1 and 2i + 2."""
    axes, values = np.zeros((1 << depth) - 1, np.int64), np.full((1 << depth) - 1, np.inf)
    held = {0: sample}
    for node in range(len(axes)):
        points = held.pop(node, sample[:, :0])
        spread = np.ptp(points, axis=1) if points.shape[1] > 1 else np.zeros(1)
        if spread.max() > 0:
            spread = np.where(spread > 0, points.std(axis=1), -1)
            along = points[int(spread.argmax())]
            middle = np.median(along)
            axes[node], values[node] = spread.argmax(), along[along > (middle if middle < along.max() else along.min())].min()
            right = along >= values[node]
            held[2 * node + 1], held[2 * node + 2] = points[:, ~right], points[:, right]
    return axes, values


def _with_cells(known: DataFrame, axes: np.ndarray, values: np.ndarray, dims: int, depth: int) -> DataFrame:
    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), dims)
            node, rows = np.zeros(x.shape[1], np.int64), np.arange(x.shape[1])
            for _ in range(depth):
                node = 2 * node + 1 + (x[axes[node], rows] >= values[node])
            yield batch.append_column("cell", pa.array(node))

    return known.mapInArrow(deal, "id bigint, x array<double>, cell bigint")


def _box_distances(x: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Distance of every point (rows of the result) to every box."""
    total = np.zeros((x.shape[1], low.shape[1]))
    for own, least, most in zip(x, low, high, strict=True):
        total += np.maximum(np.maximum(least - own[:, None], own[:, None] - most), 0) ** 2
    return np.sqrt(total)


class _Boxes:
    """Bounding boxes of the cells, in groups that share a node half-way up the tree."""

    def __init__(self, cells: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int):
        self.cells, self.low, self.high = cells, low, high
        self.first = np.unique(cells + 1 >> depth // 2, return_index=True)[1]
        self.size = np.diff(self.first, append=len(cells))
        self.around = np.minimum.reduceat(low, self.first, axis=1), np.maximum.reduceat(high, self.first, axis=1)

    def members(self, x: np.ndarray, row: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(point, box, distance) for every box of the paired points and groups."""
        size = self.size[group]
        box = np.arange(size.sum()) + np.repeat(self.first[group] - np.cumsum(size) + size, size)
        row, total = np.repeat(row, size), np.zeros(len(box))
        for own, least, most in zip(x, self.low, self.high, strict=True):
            own = own[row]
            total += np.maximum(np.maximum(least[box] - own, own - most[box]), 0) ** 2
        return row, box, np.sqrt(total)

    def nearest(self, x: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """The nearest box of every point, given its distances to the groups."""
        near = groups.argmin(axis=1)
        size = self.size[near]
        within = np.minimum.reduceat(self.members(x, np.arange(len(near)), near)[2], np.cumsum(size) - size)
        row, box, apart = self.members(x, *np.nonzero(groups <= within[:, None]))
        order = np.lexsort((box, apart, row))
        return box[order][np.unique(row[order], return_index=True)[1]]


def _visits(asked: DataFrame, boxes: _Boxes) -> DataFrame:
    """(id, x, cell): the nearest cell of every point without a distance yet, else all others that may improve it."""
    dims = len(boxes.low)

    def visit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                x = _matrix(part.column("x"), dims)
                groups = _box_distances(x, *boxes.around)
                home = boxes.nearest(x, groups)
                reached = part.column("distance").to_numpy(zero_copy_only=False)
                row, box, apart = boxes.members(x, *np.nonzero(groups * SLACK < reached[:, None]))
                more = (apart * SLACK < reached[row]) & (box != home[row])
                new = np.flatnonzero(np.isnan(reached))
                row, box = np.concatenate([new, row[more]]), np.concatenate([home[new], box[more]])
                taken = part.select(["id", "x"]).take(pa.array(row))
                yield taken.append_column("cell", pa.array(boxes.cells[box]))

    return asked.select("id", "x", "distance").mapInArrow(visit, "id bigint, x array<double>, cell bigint")


def _nearest_of(mine: np.ndarray, theirs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and distance of the nearest of ``theirs`` for each of ``mine``.

    A matrix product finds those that rounding could make the nearest; only these are compared exactly.
    """
    centre = theirs.mean(axis=1, keepdims=True)
    a, b = mine - centre, theirs - centre
    long, lengths = (a * a).sum(axis=0), (b * b).sum(axis=0)
    total = lengths - 2 * (a.T @ b)
    close = total.min(axis=1) + 1e-12 * (long + lengths.max())
    row, other = np.nonzero(total <= close[:, None])
    exact = np.zeros(len(row))
    for own, known in zip(mine, theirs, strict=True):
        exact += (own[row] - known[other]) ** 2
    order = np.lexsort((other, exact, row))
    first = order[np.unique(row[order], return_index=True)[1]]
    return other[first], np.sqrt(exact[first])


def _compare(dims: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def compare(asked: pa.Table, known: pa.Table) -> pa.Table:
        best, distance = np.zeros(asked.num_rows, np.int64), np.zeros(asked.num_rows)
        if not known.num_rows or not asked.num_rows:
            asked = asked.slice(0, 0)
            best, distance = best[:0], distance[:0]
        else:
            mine, theirs = _matrix(asked["x"], dims), _matrix(known["x"], dims)
            for at in range(0, asked.num_rows, 256):
                block = slice(at, at + 256)
                best[block], distance[block] = _nearest_of(mine[:, block], theirs)
        nearest = known["id"].take(pa.array(best))
        return pa.table({"id": asked["id"], "distance": pa.array(distance), "nearest": nearest})

    return compare


def _searched(visits: DataFrame, known: DataFrame, dims: int, part: int) -> DataFrame:
    """(id, distance, nearest): the best of all cells that a point visits."""
    def parts(rows: DataFrame, name: str) -> DataFrame:  # one row per cell
        return rows.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / part).cast("int").alias(name))

    counts = saved(parts(visits, "asking").join(parts(known, "holding"), "cell"), "cell-parts")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:  # each part of one side meets all parts of the other
        mine = F.pmod(F.xxhash64("id"), F.col(own)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        return rows.join(F.broadcast(counts), "cell").select("cell", "id", "x", mine.alias(f"{own}_part"), every.alias(f"{other}_part"))

    key = ["cell", "asking_part", "holding_part"]
    sides = dealt(visits, "asking", "holding").groupBy(*key), dealt(known, "holding", "asking").groupBy(*key)
    found = sides[0].cogroup(sides[1]).applyInArrow(_compare(dims), "id bigint, distance double, nearest bigint")
    least = F.min(F.struct("distance", "nearest")).alias("least")
    return found.groupBy("id").agg(least).select("id", "least.*")


def nearest_points(asked: DataFrame, known: DataFrame, cell: int = CELL, part: int = PART) -> DataFrame:
    """(id, distance, nearest) for every row of ``asked`` (id, x), with ``nearest`` the id of a row of ``known`` (id, x).

    ``x`` holds finite doubles, equally many in all rows. A point that is known itself has distance 0. Equal
    points get equal answers. Without known points both columns are null.
    """
    known = saved(known.groupBy("x").agg(F.min("id").alias("id")).select("id", "x"), "known-points")
    n = known.count()
    if not n:
        return asked.select("id", F.lit(None).cast("double").alias("distance"), F.lit(None).cast("bigint").alias("nearest"))
    same = known.select("x", F.col("id").alias("nearest"))
    points = asked.select("x").distinct().join(same, "x", "left")
    points = saved(points.withColumn("id", F.monotonically_increasing_id()), "asked-points")

    sample = known.where(F.pmod(F.xxhash64("x"), F.lit(n)) < SAMPLE).select("x").toArrow()["x"]
    dims = len(known.first()["x"])
    depth = min(MAX_DEPTH, max(0, (n - 1) // cell).bit_length())
    known = saved(_with_cells(known, *median_cuts(_matrix(sample, dims), depth), dims, depth), "known-cells")
    ends = [f(F.col("x")[d]).alias(f"{name}{d}") for name, f in (("low", F.min), ("high", F.max)) for d in range(dims)]
    boxes = known.groupBy("cell").agg(*ends).orderBy("cell").collect()  # at most 2 ** MAX_DEPTH rows
    cells, ends = np.array([b["cell"] for b in boxes]), np.array([b[1:] for b in boxes], float).T
    boxes = _Boxes(cells, ends[:dims], ends[dims:], depth)

    new = points.where("nearest is null").select("id", "x")
    first = saved(_visits(new.withColumn("distance", F.lit(None).cast("double")), boxes), "first-visits")
    reached = saved(_searched(first, known, dims, part), "first-distances")
    more = saved(_visits(new.join(reached, "id"), boxes), "more-visits")
    found = reached.union(_searched(more, known, dims, part)).groupBy("id").agg(F.min(F.struct("distance", "nearest")).alias("least"))
    answers = points.join(found, "id", "left").select(
        "x", F.coalesce("least.distance", F.lit(0.0)).alias("distance"), F.coalesce("nearest", "least.nearest").alias("nearest")
    )
    return asked.join(saved(answers, "nearest-points"), "x").select("id", "distance", "nearest")
