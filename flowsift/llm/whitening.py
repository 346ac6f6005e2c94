"""Whitening of embeddings along their leading principal components.

The sums behind the covariance are whole numbers, added up exactly in Spark tasks, so the result does not
depend on partitioning or order and centring loses no digits. The leading eigenvectors come from contour
integration (the FEAST method): solves with complex shifted covariances, summed along a contour around an
interval, project onto the eigenvectors whose eigenvalues lie in it. Rayleigh-Ritz then extracts them, and
inertia counts of the shifted matrix tell how many there must be. Only matrices of the embedding's
dimension reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.llm.common import shipped, slices
from flowsift.session import saved

SCALE = 256  # entries become whole numbers of 1/256
COMPONENTS = 4
NODES = 16  # quadrature nodes on the upper half of the contour
WORD = 1 << 64


@dataclass(frozen=True)
class Whitening:
    """Fitted on ``n`` distinct vectors with the given sums per dimension; one row of ``components`` each."""

    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float


def whole_vectors(rows: DataFrame, id_col: str, vector: str) -> DataFrame:
    """(id, x): vectors in whole numbers of 1/256, rounded down.

    Rows whose vector is null, empty or holds a null, NaN or infinite entry are left out, and so are
    vectors that differ in length from the most common length (the shorter one on ties).
    """
    entries = F.transform(F.col(vector), lambda c: c.cast("double"))
    usable = F.forall(entries, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))  # NaN is above infinity
    x = F.transform(entries, lambda c: F.floor(c * SCALE))
    whole = rows.where(F.col(vector).isNotNull() & usable).select(F.col(id_col).alias("id"), x.alias("x"))
    sizes = whole.groupBy(F.size("x").alias("size")).count().where("size > 0")
    common = sizes.orderBy(F.desc("count"), "size").first()
    return whole.where(F.size("x") == (common["size"] if common else 0))


def _matrix(column: pa.ListArray, dims: int) -> np.ndarray:
    """Rows of whole numbers; Python integers where products could leave 64 bits."""
    x = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
    return x if not x.size or max(abs(int(x.min())), int(x.max())) < 1 << 25 else x.astype(object)


def _sums(vectors: DataFrame, dims: int) -> list[list[int]]:
    """Exact sums of products over all vectors, each preceded by a 1: count, sums and products in one."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims + 1, dims + 1), object)
        for batch in slices(batches, 4096):
            x = _matrix(batch.column(0), dims)
            x = np.hstack([np.ones((len(x), 1), x.dtype), x])
            total += (x.T @ x).astype(object)
        cells = [(i, j, int(total[i, j])) for i in range(dims + 1) for j in range(i, dims + 1) if total[i, j]]
        parts = zip(*[(i, j, v // WORD, v % WORD) for i, j, v in cells]) if cells else ([], [], [], [])
        types = (pa.int32(), pa.int32(), pa.decimal128(38), pa.decimal128(38))
        arrays = [pa.array(list(p), t) for p, t in zip(parts, types, strict=True)]
        yield pa.RecordBatch.from_arrays(arrays, ["i", "j", "high", "low"])

    cells = vectors.mapInArrow(add, "i int, j int, high decimal(38,0), low decimal(38,0)").groupBy("i", "j")
    total = [[0] * (dims + 1) for _ in range(dims + 1)]
    for i, j, high, low in cells.agg(F.sum("high"), F.sum("low")).collect():  # one row per pair of dimensions
        total[i][j] = total[j][i] = int(high) * WORD + int(low)
    return total


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the same eigenvalues (Householder)."""
    rest = matrix.copy()
    for k in range(len(rest) - 2):
        mirror = rest[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        if length := np.linalg.norm(mirror):
            mirror /= length
            rest[k + 1 :, k:] -= 2 * np.outer(mirror, mirror @ rest[k + 1 :, k:])
            rest[k:, k + 1 :] -= 2 * np.outer(rest[k:, k + 1 :] @ mirror, mirror)
    return np.diag(rest), np.diag(rest, 1) ** 2


def count_above(bands: tuple[np.ndarray, np.ndarray], shift: float) -> int:
    """Inertia: how many eigenvalues of a tridiagonal matrix are above ``shift``, by the signs of its pivots."""
    diagonal, squares = (band.tolist() for band in bands)
    count, pivot = 0, 1.0
    for entry, square in zip(diagonal, [0.0, *squares], strict=True):
        pivot = entry - shift - square / pivot or -1e-300
        count += pivot > 0
    return count


def leading_interval(matrix: np.ndarray, wanted: int) -> tuple[float, float, int]:
    """An interval around the ``wanted`` largest eigenvalues and any that equal the last, and their number.

    Its lower end lies half-way to the next eigenvalue.
    """
    bands = tridiagonal(matrix)
    bound = float(np.abs(matrix).sum(axis=1).max())
    same = 1e-9 * bound  # eigenvalues closer than this are taken together

    def eigenvalue(place: int) -> float:
        low, high = -1.1 * bound, 1.1 * bound
        while high - low > same / 16:
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(bands, middle) >= place else (low, middle)
        return low

    held, last = wanted, eigenvalue(wanted)
    while held < len(matrix) and last - (following := eigenvalue(held + 1)) <= same:
        held, last = held + 1, following
    largest = eigenvalue(1)
    low = last - 0.1 * bound if held == len(matrix) else (last + following) / 2
    return low, largest + 0.1 * (largest - low), held


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as rows."""
    size = len(matrix)
    wanted = min(wanted, size)
    low, high, held = leading_interval(matrix, wanted)
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(0.5j * np.pi * (nodes + 1))
    basis = np.random.default_rng(0).standard_normal((size, min(size, 2 * held + 4)))
    norm = np.abs(matrix).sum(axis=1).max()
    for _ in range(200):
        projected = sum(
            w * (t * np.linalg.solve((centre + radius * t) * np.eye(size) - matrix, basis)).real
            for t, w in zip(turns, weights, strict=True)
        )
        basis, _ = np.linalg.qr(projected)
        values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ rotation
        inside = np.flatnonzero(values > low)[::-1]
        error = np.abs(matrix @ basis[:, inside] - basis[:, inside] * values[inside]).max(initial=0.0)
        if len(inside) == held and error <= 1e-14 * norm * np.sqrt(size):
            return values[inside][:wanted], basis[:, inside][:, :wanted].T
    raise ArithmeticError(f"{held} eigenvalues lie above {low}, but their eigenvectors did not converge")


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit on the distinct vectors ``x`` of whole numbers, each taken once.

    Directions without variance can't be scaled, so there may be fewer components than asked for, and
    none for an empty table or a single vector.
    """
    first = vectors.select(F.size("x").alias("size")).first()
    dims = first["size"] if first else 0
    total = _sums(vectors.select("x"), dims) if dims else [[0]]
    n, sums = total[0][0], total[0][1:]
    # n * sum(x x') - sum(x) sum(x)' equals n times the sum of centred products, in exact whole numbers.
    covariance = np.array(
        [[(n * total[i + 1][j + 1] - sums[i] * sums[j]) / n**2 for j in range(dims)] for i in range(dims)], float
    ).reshape(dims, dims)
    trace = float(np.trace(covariance))
    if not trace:
        return Whitening(n, sums, np.zeros((0, dims)), np.zeros(0), 0.0)
    values, rows = leading_eigenpairs(covariance, components)
    real = values > 1e-12 * trace
    return Whitening(n, sums, rows[real], values[real], trace)


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """(id, deviation, whitened): every vector's coordinates along the components, scaled to variance 1.

    ``deviation`` is the exact sum over dimensions of (n * x - sum)^2, null beyond 38 digits.
    """
    shared = shipped(vectors, model)
    dims = len(model.sums)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared()
        to_white = m.components.T / np.sqrt(m.eigenvalues)
        for batch in slices(batches, 4096):
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
            largest = max((abs(int(v)) for v in (x.min(initial=0), x.max(initial=0))))
            small = m.n * largest + max(map(abs, m.sums), default=0) < (1 << 31) // max(dims, 1)
            apart = x * m.n - np.array(m.sums) if small else x.astype(object) * m.n - np.array(m.sums, object)
            squares = [int(v) for v in (apart * apart).sum(axis=1)]
            white = (apart / m.n).astype(float) @ to_white
            arrays = [
                batch.column(0),
                pa.array([v if v < 10**38 else None for v in squares], pa.decimal128(38)),
                pa.array(list(white), pa.list_(pa.float64())),
            ]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "deviation", "whitened"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.select("id", "x").mapInArrow(project, f"id {kind}, deviation decimal(38,0), whitened array<double>")


def identity_error(vectors: DataFrame, model: Whitening) -> float | None:
    """How far the covariance of the whitened distinct vectors is from the identity; null without components."""
    size = len(model.eigenvalues)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    if not pairs:
        return None
    white = whiten(vectors.select(F.lit(0).alias("id"), "x"), model)
    row = white.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(row, pairs, strict=True))


def whitened_embeddings(
    rows: DataFrame, id_col: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS
) -> tuple[DataFrame, Whitening, float | None]:
    """Whiten all usable vectors of a table; returns them, the fitted model and its identity error."""
    vectors = saved(whole_vectors(rows, id_col, vector), "vectors")
    distinct = saved(vectors.select("x").distinct(), "distinct-vectors")
    model = fit_whitening(distinct, components)
    return whiten(vectors, model), model, identity_error(distinct, model)
