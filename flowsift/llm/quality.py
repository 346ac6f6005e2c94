"""Quality classifier trained by co-training on two views of a document.

One view is the text's content (words, punctuation runs, shape of the text), the other its metadata
(language, source, length). Each view has its own logistic classifier. Over a few rounds, what one
classifier is confident about among unlabelled documents becomes a label for the other. At the end a
third logistic model, fitted on labelled documents that neither classifier saw, calibrates and
combines the two views; it scores every document, and documents below ``KEEP_FROM`` are rejected.

Fitting uses a bounded sample: at most ``LABELLED`` labelled and ``UNLABELLED`` unlabelled documents,
picked by a hash of their id. Scoring reads every document whole, in one pass without a shuffle.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsift.llm.common import shipped, slices
from flowsift.session import saved

LABELLED = 8_000
UNLABELLED = 4_000
VOCABULARY = 4_000
ROUNDS = 3
CONFIDENT = 0.98
KEEP_FROM = 0.5
TOKENS = re.compile(r"[^\W_]+|[^\w\s]+")


def content_features(text: str) -> set[str]:
    """Distinct words (lower case) and punctuation runs of a text, with coarse shape features."""
    words = TOKENS.findall(text)
    found = set(map(str.lower, words))
    n = max(1, len(text))
    upper = sum(map(str.isupper, words)) / max(1, len(words))
    found.add(f"\tupper {int(10 * upper)}")
    found.add(f"\tvariety {int(10 * len(found) / max(1, len(words)))}")
    found.add(f"\tword length {min(20, n // max(1, len(words)))}")
    found.add(f"\tlength {n.bit_length()}")
    return found


def metadata_features(names: Sequence[str], values: Sequence) -> set[str]:
    """One feature per metadata column and value; numbers count by their order of magnitude."""
    return {
        f"{name} {int(abs(v)).bit_length() if isinstance(v, (int, float)) and v == v and abs(v) < 1e300 else v}"
        for name, v in zip(names, values, strict=True)
    }


class Logistic:
    """Logistic regression on sets of named features, fitted by full-batch Adam steps."""

    def __init__(self, names: Sequence[str]):
        self.at = {name: i for i, name in enumerate(names)}
        self.weights = np.zeros(len(self.at) + 1)

    def _matrix(self, rows: Sequence[Iterable[str]]) -> tuple[np.ndarray, np.ndarray]:
        hits = [[self.at[f] for f in self.at.keys() & r] for r in rows]
        row = np.repeat(np.arange(len(rows)), [len(h) for h in hits])
        return row, np.array([i for h in hits for i in h], np.int64)

    def fit(self, rows: Sequence[Iterable[str]], target: Sequence[float], steps: int = 300, decay: float = 1e-4) -> Logistic:
        row, col = self._matrix(rows)
        y, w = np.asarray(target, float), np.zeros_like(self.weights)
        m, v = np.zeros_like(w), np.zeros_like(w)
        for t in range(1, steps + 1):
            z = np.bincount(row, w[col], len(y)) + w[-1]
            r = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) / max(1, len(y))
            g = np.append(np.bincount(col, r[row], len(w) - 1) + decay * w[:-1], r.sum())
            m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
            w = w - 0.1 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
        self.weights = w
        return self

    def margins(self, rows: Sequence[Iterable[str]]) -> np.ndarray:
        row, col = self._matrix(rows)
        return np.clip(np.bincount(row, self.weights[col], len(rows)) + self.weights[-1], -30, 30)


def _calibrated(margins: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Weights of a small logistic model on columns of margins and a constant (Newton steps)."""
    x = np.column_stack([margins, np.ones(len(target))])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        h = x.T @ (x * (p * (1 - p))[:, None]) + 1e-2 * np.eye(len(w))
        w = w - np.linalg.solve(h, x.T @ (p - target) + 1e-2 * w)
    return w


def _probability(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


class CoTrained:
    """The two view classifiers and the model that combines them."""

    def __init__(self, content: Logistic, metadata: Logistic, mix: np.ndarray):
        self.content, self.metadata, self.mix = content, metadata, mix

    def scores(self, content: Sequence[Iterable[str]], metadata: Sequence[Iterable[str]]) -> np.ndarray:
        """Per document: margin by content, margin by metadata, combined probability of being clean."""
        a, b = self.content.margins(content), self.metadata.margins(metadata)
        return np.column_stack([a, b, _probability(np.column_stack([a, b, np.ones(len(a))]) @ self.mix)])


def co_train(
    content: Sequence[Iterable[str]], metadata: Sequence[Iterable[str]], target: np.ndarray, words: Sequence[str], rounds: int = ROUNDS
) -> CoTrained:
    """Fit on documents whose ``target`` is 1 (clean), 0 (to reject) or NaN (unlabelled).

    Every fourth labelled document is held out for calibration.
    """
    known = np.flatnonzero(~np.isnan(target))
    free = np.flatnonzero(np.isnan(target))
    held, train = known[::4], np.setdiff1d(known, known[::4])
    views = [(content, words), (metadata, sorted(set().union(*metadata)))]
    lent: list[dict[int, float]] = [{}, {}]  # pseudo-labels that each view has been given
    models: list[Logistic] = []
    for turn in range(rounds + 1):
        models = []
        for (rows, names), given in zip(views, lent, strict=True):
            use = [*train, *given]
            models.append(Logistic(names).fit([rows[i] for i in use], [*target[train], *given.values()]))
        if turn == rounds or not len(free):
            break
        for i, (rows, _) in enumerate(views):
            own = models[i].margins([rows[j] for j in held])[:, None]
            w = _calibrated(own, target[held])
            p = _probability(models[i].margins([rows[j] for j in free]) * w[0] + w[1])
            sure = np.flatnonzero((p >= CONFIDENT) | (p <= 1 - CONFIDENT))
            lent[1 - i] = {int(free[j]): float(p[j] > 0.5) for j in sure}
    margins = np.column_stack([m.margins([rows[i] for i in held]) for m, (rows, _) in zip(models, views, strict=True)])
    return CoTrained(*models, _calibrated(margins, target[held]))


def clean_label(quality: str = "quality", toxic: str = "toxic") -> Column:
    """1 for a good and harmless document, 0 for a poor or toxic one, null where that is unknown."""
    q, t = F.col(quality), F.col(toxic)
    return F.when((q == 0) | (t == 1), 0.0).when((q == 1) & (t == 0), 1.0)


def train(docs: DataFrame, labels: DataFrame, id_col: str, text: str, metadata: Sequence[str]) -> CoTrained | None:
    """Fit the classifier on a bounded sample; None where the labels do not hold both classes."""
    order = F.xxhash64(F.col("id"), F.lit("sample"))
    known = labels.select(F.col(id_col).alias("id"), clean_label().alias("target")).where("target is not null")
    known = known.dropDuplicates(["id"]).orderBy(order, "id").limit(LABELLED)
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(text).cast("string").alias("text"), F.struct(*metadata).alias("about")
    ).where("id is not null")
    share = rows.select("id").join(F.broadcast(known), "id", "left_anti").orderBy(order, "id").limit(UNLABELLED)
    sample = known.union(share.select("id", F.lit(None).cast("double")))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [sorted(content_features(t or "")) for t in batch.column(1).to_pylist()]
            about = [sorted(metadata_features(metadata, [r[m] for m in metadata])) for r in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(3), pa.array(found, pa.list_(pa.string())), pa.array(about, pa.list_(pa.string()))],
                ["id", "target", "content", "about"],
            )

    kind = f"id {docs.schema[id_col].dataType.simpleString()}, target double, content array<string>, about array<string>"
    picked = saved(rows.join(F.broadcast(saved(sample, "quality-sample")), "id").mapInArrow(features, kind), "quality-features")
    # The words that tell the classes apart best, by a two-sample z-score of their document shares.
    size = {r["target"]: r["n"] for r in picked.where("target is not null").groupBy("target").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(size) < 2:
        return None
    good, bad = (F.count(F.when(F.col("target") == x, 1)) for x in (1.0, 0.0))
    seen = picked.where("target is not null").select("target", F.explode("content").alias("word")).groupBy("word")
    p, q, both = F.col("good") / size[1.0], F.col("bad") / size[0.0], (F.col("good") + F.col("bad")) / sum(size.values())
    z = F.abs(p - q) / F.sqrt(both * (1.0000001 - both) * (1 / size[1.0] + 1 / size[0.0]))
    top = seen.agg(good.alias("good"), bad.alias("bad")).where("good + bad >= 3").orderBy(z.desc(), "word").limit(VOCABULARY)
    words = [r["word"] for r in top.select("word").collect()]
    chosen = F.broadcast(picked.sparkSession.createDataFrame([(words,)], "words array<string>"))
    small = picked.join(chosen).select("id", "target", F.array_intersect("content", "words").alias("content"), "about")
    # Feature names repeat in thousands of documents; intern() keeps one copy of each.
    got = [
        (r["id"], r["target"], tuple(map(sys.intern, r["content"])), tuple(map(sys.intern, r["about"])))
        for r in small.toLocalIterator()
    ]
    got.sort(key=lambda r: r[0])
    target = np.array([np.nan if r[1] is None else r[1] for r in got])
    if len(set(target[~np.isnan(target)][::4])) < 2:
        return None
    return co_train([r[2] for r in got], [r[3] for r in got], target, words)


def _scorer(columns: Sequence[str], text: str, metadata: Sequence[str]):
    """A function from the model and a batch with ``columns`` to the scores of its rows."""
    positions = {c: i for i, c in enumerate(columns)}

    def score(model: CoTrained, batch: pa.RecordBatch) -> np.ndarray:
        about = zip(*(batch.column(positions[m]).to_pylist() for m in metadata), strict=True)
        vocabulary = model.content.at.keys()
        found = [vocabulary & content_features(t.as_py() or "") for t in batch.column(positions[text])]
        return model.scores(found, [metadata_features(metadata, v) for v in about])

    return score


def score_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text",
    metadata: Sequence[str] = ("lang", "source", "n_chars"),
) -> DataFrame:
    """One row per document: id, both views' margins, the combined score and whether it is kept.

    Null texts count as empty, null metadata is a value of its own. Where the labels do not hold both
    classes there is nothing to learn: every document is kept and the scores are null.
    """
    model = train(docs, labels, id_col, text, metadata)
    if model is None:
        nothing = [F.lit(None).cast("double").alias(c) for c in ("content_margin", "metadata_margin", "score")]
        return docs.select(id_col, *nothing, F.lit(True).alias("kept"))
    rows = docs.select(id_col, text, *metadata)
    score, shared = _scorer(rows.columns, text, metadata), shipped(docs, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared()
        for batch in slices(batches):
            s = score(fitted, batch)
            columns = [batch.column(0), *(pa.array(s[:, i]) for i in range(3)), pa.array(s[:, 2] >= KEEP_FROM)]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "content_margin", "metadata_margin", "score", "kept"])

    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(
        run, f"`{id_col}` {kind}, content_margin double, metadata_margin double, score double, kept boolean"
    )


def drop_poor_documents(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text",
    metadata: Sequence[str] = ("lang", "source", "n_chars"),
) -> DataFrame:
    """The rows of ``docs``, with all their columns, that the classifier keeps."""
    model = train(docs, labels, id_col, text, metadata)
    if model is None:
        return docs
    score, shared = _scorer(docs.columns, text, metadata), shipped(docs, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared()
        for batch in slices(batches):
            yield batch.filter(pa.array(score(fitted, batch)[:, 2] >= KEEP_FROM))

    return docs.mapInArrow(run, docs.schema)
