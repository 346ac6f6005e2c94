"""Tree-ensemble evaluation: as NumPy over Arrow batches, or as Spark expressions where a caller asks.

A bundle is loaded once on the driver, like any fitted model, after checking that its node count is
bounded. ``mapInArrow`` tasks get the node arrays by one broadcast and walk all trees level by level over
whole batches. An ensemble of up to a few hundred nodes can also be compiled into nested ``CASE WHEN``
expressions; larger ones (a trained ensemble of 100 rounds x 12 classes has up to 152,400 nodes) would
overwhelm the code generator.

Semantics: z = (x - mean) / scale; a null, NaN or infinite z is missing and follows the node's
default branch; otherwise z < threshold goes left. A class margin is the sum of its trees' leaves,
and the predicted class is the largest margin, the lowest class id winning ties.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsift.functions.values import finite_or_null
from flowsift.schema import FEATURES
from flowsift.sources.bundle import Bundle

MAX_MODEL_NODES = 1_000_000  # bound on a bundle's node table: about 60 MB of broadcast node arrays


@dataclass
class CompiledModel:
    """A bundle held on the driver as flat NumPy arrays, trees ordered by (round, class)."""

    class_ids: list[int]
    labels: list[str]
    features: list[str]
    means: np.ndarray
    scales: np.ndarray
    tree_class: np.ndarray  # per tree: position of its class in class_ids
    tree_root: np.ndarray  # per tree: global index of node 0
    feature: np.ndarray  # per node: feature position, -1 for a leaf
    threshold: np.ndarray
    left: np.ndarray  # global index
    right: np.ndarray
    default_left: np.ndarray
    leaf: np.ndarray  # leaf value, 0 for a split
    version: int | None = None
    max_depth: int = 0
    _trees: list[tuple[int, dict]] = field(default_factory=list, repr=False)

    @property
    def n_nodes(self) -> int:
        return int(self.feature.shape[0])

    @property
    def n_classes(self) -> int:
        return len(self.class_ids)


def compile_bundle(bundle: Bundle, features: Sequence[str] = FEATURES) -> CompiledModel:
    """Collect a bundle to the driver after checking its size, and index its trees."""
    n_nodes = bundle.trees.count()
    if n_nodes > MAX_MODEL_NODES:
        raise ValueError(f"bundle has {n_nodes} tree nodes, above the {MAX_MODEL_NODES} limit")
    labels = sorted((int(r.class_id), r.label) for r in bundle.labels.collect())
    if len(labels) > 100_000:
        raise ValueError("label vocabulary too large")
    class_ids = [c for c, _ in labels]
    scaler = {int(r.feature_idx): (r.feature, float(r.mean), float(r.scale)) for r in bundle.scaler.collect()}
    names = list(features)
    if sorted(scaler) != list(range(len(names))):
        raise ValueError(f"scaler covers feature positions {sorted(scaler)}, expected 0..{len(names) - 1}")
    for i, name in enumerate(names):
        if scaler[i][0] != name:
            raise ValueError(f"scaler feature {i} is {scaler[i][0]!r}, expected {name!r}")
    means = np.array([scaler[i][1] for i in range(len(names))], dtype=np.float64)
    scales = np.array([scaler[i][2] for i in range(len(names))], dtype=np.float64)

    trees: dict[tuple[int, int], dict[int, tuple]] = {}
    for r in bundle.trees.collect():
        trees.setdefault((int(r.tree_round), int(r.class_id)), {})[int(r.node_id)] = (
            r.feature_idx,
            r.threshold,
            r.left_id,
            r.right_id,
            r.default_left,
            r.leaf,
        )
    class_pos = {c: i for i, c in enumerate(class_ids)}
    feat, thr, lft, rgt, dleft, leaf, tree_class, tree_root = [], [], [], [], [], [], [], []
    ordered = []
    max_depth = 0
    for (rnd, cls), nodes in sorted(trees.items()):
        if cls not in class_pos:
            raise ValueError(f"tree ({rnd}, {cls}) belongs to a class missing from the vocabulary")
        if 0 not in nodes:
            raise ValueError(f"tree ({rnd}, {cls}) has no root node 0")
        base = len(feat)
        local = {nid: base + i for i, nid in enumerate(sorted(nodes))}
        # A pointer to a node the tree does not have ends the walk there, adding 0 to the margin.
        dead_end = base + len(nodes)
        for nid in sorted(nodes):
            f_idx, t, li, ri, dl, lv = nodes[nid]
            if lv is not None or f_idx is None:
                feat.append(-1)
                thr.append(0.0)
                lft.append(local[nid])
                rgt.append(local[nid])
                dleft.append(True)
                leaf.append(float(lv) if lv is not None else 0.0)
            else:
                li = li if li in local else None
                ri = ri if ri in local else None
                feat.append(int(f_idx))
                thr.append(float(t) if t is not None else float("nan"))
                lft.append(local[li] if li is not None else dead_end)
                rgt.append(local[ri] if ri is not None else dead_end)
                dleft.append(bool(dl))
                leaf.append(0.0)
        feat.append(-1)
        thr.append(0.0)
        lft.append(dead_end)
        rgt.append(dead_end)
        dleft.append(True)
        leaf.append(0.0)
        tree_class.append(class_pos[cls])
        tree_root.append(local[0])
        ordered.append((class_pos[cls], nodes))
        max_depth = max(max_depth, _depth(nodes, 0))
    return CompiledModel(
        class_ids=class_ids,
        labels=[lab for _, lab in labels],
        features=names,
        means=means,
        scales=scales,
        tree_class=np.array(tree_class, dtype=np.int64),
        tree_root=np.array(tree_root, dtype=np.int64),
        feature=np.array(feat, dtype=np.int64),
        threshold=np.array(thr, dtype=np.float64),
        left=np.array(lft, dtype=np.int64),
        right=np.array(rgt, dtype=np.int64),
        default_left=np.array(dleft, dtype=bool),
        leaf=np.array(leaf, dtype=np.float64),
        version=bundle.version,
        max_depth=max_depth,
        _trees=ordered,
    )


def _depth(nodes: dict, nid: int, seen: int = 0) -> int:
    if nid not in nodes or seen > 64:
        return 0
    f_idx, _, li, ri, _, lv = nodes[nid]
    if lv is not None or f_idx is None:
        return 0
    return 1 + max(_depth(nodes, li, seen + 1), _depth(nodes, ri, seen + 1))


# ---------------------------------------------------------------- Spark expressions


def z_columns(model: CompiledModel, prefix: str = "") -> list[Column]:
    """Standardized features, null where missing; ``try_divide`` keeps a zero scale from failing."""
    return [
        finite_or_null(F.try_divide(F.col(prefix + name) - F.lit(float(m)), F.lit(float(s)))).alias(f"_z{i}")
        for i, (name, m, s) in enumerate(zip(model.features, model.means, model.scales))
    ]


def _tree_expr(nodes: dict, nid: int) -> Column:
    if nid not in nodes:
        return F.lit(0.0)
    f_idx, t, li, ri, dl, lv = nodes[nid]
    if lv is not None or f_idx is None:
        return F.lit(float(lv) if lv is not None else 0.0)
    threshold = F.lit(float(t)) if t is not None else F.lit(None).cast("double")
    go_left = F.coalesce(F.col(f"_z{int(f_idx)}") < threshold, F.lit(bool(dl)))
    return F.when(go_left, _tree_expr(nodes, li)).otherwise(_tree_expr(nodes, ri))


def margin_columns(model: CompiledModel) -> list[Column]:
    """One margin expression per class (vocabulary order) over the ``_z{i}`` columns."""
    per_class: list[list[Column]] = [[] for _ in model.class_ids]
    for cpos, nodes in model._trees:
        per_class[cpos].append(_tree_expr(nodes, 0))
    out = []
    for cpos, trees in enumerate(per_class):
        expr = F.lit(0.0)
        for t in trees:
            expr = expr + t
        out.append(expr.alias(f"_m{cpos}"))
    return out


def argmax_class(model: CompiledModel) -> Column:
    """Class id of the largest ``_m{i}`` margin; the first (lowest id) wins ties."""
    margins = F.array(*[F.col(f"_m{i}") for i in range(model.n_classes)])
    pos = F.array_position(margins, F.array_max(margins))
    ids = F.array(*[F.lit(int(c)) for c in model.class_ids])
    return F.element_at(ids, pos.cast("int"))


def class_label(model: CompiledModel, class_id: Column) -> Column:
    """The vocabulary label of a class id."""
    mapping = F.create_map(*[x for c, lab in zip(model.class_ids, model.labels) for x in (F.lit(int(c)), F.lit(lab))])
    return mapping[class_id]


# ---------------------------------------------------------------- NumPy evaluation


def model_arrays(model: CompiledModel) -> dict[str, np.ndarray]:
    """The arrays a task needs to evaluate the model, as a plain dict (cheap to broadcast)."""
    return {
        "means": model.means,
        "scales": model.scales,
        "tree_class": model.tree_class,
        "tree_root": model.tree_root,
        "feature": model.feature,
        "threshold": model.threshold,
        "left": model.left,
        "right": model.right,
        "default_left": model.default_left,
        "leaf": model.leaf,
        "n_classes": np.int64(model.n_classes),
        "max_depth": np.int64(model.max_depth),
    }


def margins_numpy(model: CompiledModel | dict, x: np.ndarray, chunk_cells: int = 4_000_000) -> np.ndarray:
    """Margins (rows x classes) for raw features ``x`` (rows x features); NaN marks missing."""
    a = model_arrays(model) if isinstance(model, CompiledModel) else model
    n = x.shape[0]
    k = int(a["n_classes"])
    out = np.zeros((n, k), dtype=np.float64)
    roots = a["tree_root"]
    if n == 0 or roots.size == 0:
        return out
    feature, threshold, left, right = a["feature"], a["threshold"], a["left"], a["right"]
    default_left, leaf = a["default_left"], a["leaf"]
    with np.errstate(all="ignore"):
        z = (x - a["means"]) / a["scales"]
    z[~np.isfinite(z)] = np.nan
    n_trees = roots.size
    step = max(1, chunk_cells // n_trees)
    onehot = np.zeros((n_trees, k), dtype=np.float64)
    onehot[np.arange(n_trees), a["tree_class"]] = 1.0
    for lo in range(0, n, step):
        zc = z[lo : lo + step]
        rows = np.arange(zc.shape[0])[:, None]
        cur = np.broadcast_to(roots, (zc.shape[0], n_trees)).copy()
        for _ in range(int(a["max_depth"])):
            f = feature[cur]
            split = f >= 0
            if not split.any():
                break
            val = zc[rows, np.where(split, f, 0)]
            thr = threshold[cur]
            missing = np.isnan(val) | np.isnan(thr)
            with np.errstate(invalid="ignore"):
                go_left = np.where(missing, default_left[cur], val < thr)
            nxt = np.where(go_left, left[cur], right[cur])
            cur = np.where(split, nxt, cur)
        out[lo : lo + step] = leaf[cur] @ onehot
    return out


def predict_numpy(model: CompiledModel, x: np.ndarray) -> np.ndarray:
    """Predicted class ids for raw features ``x``; ties go to the lowest class id."""
    m = margins_numpy(model, x)
    ids = np.asarray(model.class_ids, dtype=np.int32)
    if m.shape[0] == 0:
        return ids[:0]
    return ids[np.argmax(m, axis=1)]
