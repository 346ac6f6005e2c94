"""Benchmark decontamination by latent semantic retrieval.

Documents are read as passages of ``2 * HALF`` words, a new one every ``HALF`` words. Passages and
benchmark items are vectors over the items' informative words, each counted once and weighted by its
document frequency in the whole corpus. A randomised singular value decomposition of the passage matrix, summed
up over the tasks, gives a latent space in which passages are compared with all items by cosine. The
space grows with the benchmark, but its cosines are approximate. An index on each item's rarest words
therefore adds every item of which a text holds, close together, as many of these words as no leak can
do without. Items that the index rules out for a text are not looked at again.

The other pairs, from the index or above ``COSINE``, are checked word by word: the document is
contaminated if the longest common subsequence covers ``COVERED`` of the item, or ``PARAPHRASED`` of it
together with the item's answer.

Three passes read the documents; none shuffles a text. What crosses the network is one number per
word and one row of the projection per word and task. The benchmark is a bounded reference set.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from flowsift.llm.common import shipped

# ASCII punctuation and control characters part words.
PARTS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
HALF = 32
RANK = 128  # dimensions of the latent space for up to 255 items ...
RANK_STEP = 32  # ... and for each doubling of their number
COSINE = 0.3
COVERED = 0.8
PARAPHRASED = 0.6
COMMON = 0.02  # words in more than this share of the documents are left out ...
RAREST = 8  # ... unless they are among an item's rarest
SHARED = 4  # indexed words that a passage must share with an item, if the item has enough different words
MAX_ITEMS = 50_000
MAX_PAIRS = 1 << 21  # pairs of passages and items that are compared at a time


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of a text in UTF-8, without ASCII punctuation."""
    return (text or "").lower().encode().translate(PARTS).split()


def common_subsequence(masks: dict[bytes, int], size: int, words: Sequence[bytes]) -> int:
    """Length of the longest common subsequence of an item, given as bit masks by word, and ``words``."""
    full = (1 << size) - 1
    open_ = full
    for word in words:
        hit = open_ & masks.get(word, 0)
        if hit:
            open_ = ((open_ + hit) | (open_ - hit)) & full
    return size - open_.bit_count()


def bit_masks(words: Sequence[bytes]) -> dict[bytes, int]:
    """For each word the positions it has in ``words``, as bits."""
    masks: dict[bytes, int] = {}
    for i, word in enumerate(words):
        masks[word] = masks.get(word, 0) | 1 << i
    return masks


def telling_words(words: Sequence[bytes], frequency: dict[bytes, int]) -> tuple[list[bytes], int]:
    """An item's rarest words, and how many of them every text has that covers ``PARAPHRASED`` of the item.

    Such a text lacks a limited number of the item's words. Even if it lacks those that the item has
    only once, the rest are there.
    """
    counts = Counter(words)
    lacking = int((1 - PARAPHRASED) * len(words) + 1e-6)
    present = len(counts) - sum(total <= lacking for total in accumulate(sorted(counts.values())))
    spare = max(0, present - SHARED)
    return sorted(counts, key=lambda w: (frequency.get(w, 0), w))[: len(counts) - spare], present - spare


class Retriever:
    """Candidate search and checks for one benchmark; lives in the tasks."""

    def __init__(self, items: Sequence[tuple[object, list[bytes], list[bytes]]]):
        self.items = items
        self.masks = [bit_masks(words) for _, words, _ in items]
        self.lengths = np.array([len(words) for _, words, _ in items], np.int64)
        self.terms: dict[bytes, int] = {w: i for i, w in enumerate(sorted({w for _, words, _ in items for w in words}))}
        self.informative = len(self.terms)  # terms from this number on are only in the index
        self.first = np.zeros(1, np.int64)  # where each term's items start in ``listed``
        self.listed = np.zeros(0, np.int64)
        self.least = np.zeros(0, np.int64)  # indexed words that a passage must share with each item
        self.idf = np.zeros(0)
        self.basis = np.zeros((0, 0), np.float32)
        self.latent = np.zeros((0, 0), np.float32)

    def weigh(self, frequency: dict[bytes, int], documents: int) -> None:
        """Choose the informative words, their weights and the index from corpus-wide document frequencies."""
        keep, index, least = set(), {}, []
        for item, (_, words, _) in enumerate(self.items):
            telling, present = telling_words(words, frequency)
            least.append(present)
            for word in telling:
                index.setdefault(word, []).append(item)
            ranked = sorted(set(words), key=lambda w: (frequency.get(w, 0), w))
            keep |= set(ranked[:RAREST]) | {w for w in ranked if frequency.get(w, 0) <= COMMON * documents}
        self.terms = {w: i for i, w in enumerate(sorted(keep))}
        self.idf = np.array([np.log((1 + documents) / (1 + frequency.get(w, 0))) + 0.1 for w in self.terms], np.float32)
        self.informative = len(self.terms)
        self.terms |= {w: i for i, w in enumerate(sorted(index.keys() - keep), len(keep))}
        lists = [index.get(w, []) for w in self.terms]
        self.first = np.cumsum([0, *map(len, lists)])
        self.listed = np.array([item for items in lists for item in items], np.int64)
        self.least = np.array(least, np.int64)

    def hits(self, texts: Sequence[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All known words in the texts: number of the text, half passage in it, and term."""
        terms = self.terms
        at = [[i for i, word in enumerate(words) if word in terms] for words in texts]
        text = np.repeat(np.arange(len(texts)), [len(a) for a in at])
        half = np.array([i for a in at for i in a], np.int64) // HALF
        return text, half, np.array([terms[words[i]] for words, a in zip(texts, at, strict=True) for i in a], np.int64)

    def halves(self, text: np.ndarray, half: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Half passages that hold informative words: their text, their number in it, and for all
        their different words the term and the half passage (as a row number), in order of both."""
        known = term < self.informative
        text, half, term = text[known], half[known], term[known]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (half[1:] != half[:-1])
        row, term = np.divmod(np.unique((np.cumsum(new) - 1) * self.informative + term), max(1, self.informative))
        return text[new], half[new], term, row

    def indexed(self, text: np.ndarray, half: np.ndarray, term: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Text, half passage and item wherever the first of enough indexed words of the item stands."""
        sizes = self.first[term + 1] - self.first[term]
        text, half, term, sizes = (a[sizes > 0] for a in (text, half, term, sizes))
        starts = np.flatnonzero(np.diff(text, prepend=-1))
        parts = np.add.reduceat(sizes, starts).cumsum() // MAX_PAIRS if len(starts) else starts
        for part in np.split(np.arange(len(text)), starts[1:][np.diff(parts) > 0]):
            count = sizes[part]
            word = np.repeat(part, count)
            item = self.listed[np.arange(len(word)) + np.repeat(self.first[term[part]] - count.cumsum() + count, count)]
            # A word counts once for each half passage. The sort puts an item's words in a text in order.
            order = np.lexsort((term[word], half[word], item, text[word]))
            item, word = item[order], word[order]
            new = np.ones(len(word), bool)
            new[1:] = (item[1:] != item[:-1]) | (np.diff(text[word]) != 0) | (np.diff(half[word]) != 0) | (np.diff(term[word]) != 0)
            item, word = item[new], word[new]
            last = np.arange(len(word)) + self.least[item] - 1
            here = np.flatnonzero(last < len(word))
            last = last[here]
            near = half[word[last]] - half[word[here]] <= 2 * self.lengths[item[here]] // HALF + 3
            here = here[(item[last] == item[here]) & (text[word[last]] == text[word[here]]) & near]
            yield text[word[here]], half[word[here]], item[here]

    def project(self, term: np.ndarray, row: np.ndarray, space: np.ndarray) -> np.ndarray:
        """The weighted word vectors of half passages times ``space``."""
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        return np.add.reduceat(space[term] * self.idf[term, None], starts, axis=0)

    def settle(self, basis: np.ndarray) -> None:
        """Take the latent space and place the items in it."""
        self.basis = basis.astype(np.float32)
        latent = np.zeros((len(self.items), self.basis.shape[1]), np.float32)
        for i, (_, words, _) in enumerate(self.items):
            known = sorted(t for w in set(words) if (t := self.terms.get(w, self.informative)) < self.informative)
            latent[i] = self.idf[known] @ self.basis[known]
        self.latent = latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def similar(self, text: np.ndarray, half: np.ndarray, term: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Text, half passage and item wherever the passage that starts there is near the item in the latent space."""
        text, half, term, row = self.halves(text, half, term)
        if not len(text):
            return
        sums = self.project(term, row, self.basis)
        follows = np.append((text[1:] == text[:-1]) & (half[1:] == half[:-1] + 1), False)
        sums[:-1] += sums[1:] * follows[:-1, None]
        # A word in both halves of a passage counts once, so that no repeated word outweighs an item.
        words = row * self.informative + term
        twice = follows[row] & np.isin(words + self.informative, words, assume_unique=True)
        if twice.any():
            sums[np.unique(row[twice])] -= self.project(term[twice], row[twice], self.basis)
        sums /= np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        step = max(1, MAX_PAIRS // len(self.items))
        for at in range(0, len(sums), step):
            passage, item = np.nonzero(sums[at : at + step] @ self.latent.T >= COSINE)
            yield text[at + passage], half[at + passage], item

    def matches(self, texts: Sequence[list[bytes]]) -> list[dict[int, tuple[float, bool]]]:
        """For each text the items that it contains: item number to (share covered, answer found)."""
        out: list[dict[int, tuple[float, bool]]] = [{} for _ in texts]
        hits = self.hits(texts)
        pairs = list(self.indexed(*hits))
        possible = np.unique(np.concatenate([t * len(self.items) + i for t, _, i in pairs]))
        for near in self.similar(*hits):
            able = np.isin(near[0] * len(self.items) + near[2], possible)
            pairs.append(tuple(a[able] for a in near))
        for doc, half, item in dict.fromkeys(chain.from_iterable(zip(*(a.tolist() for a in p), strict=True) for p in pairs)):
            if item in out[doc] and out[doc][item][0] >= 1:
                continue
            _, words, answer = self.items[item]
            first = half * HALF
            span = texts[doc][max(0, first - len(words)) : first + 2 * HALF + len(words)]
            share = common_subsequence(self.masks[item], len(words), span) / len(words)
            if share >= PARAPHRASED:
                answered = common_subsequence(bit_masks(answer), len(answer), span) == len(answer)
                if share >= COVERED or answered:
                    out[doc][item] = max(out[doc].get(item, (0.0, False)), (share, answered))
        return out


def build_retriever(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                    item_text: str = "text", answer: str | None = None) -> Retriever | None:
    """Fit the latent space on the whole corpus; None without items that hold words.

    An item's answer is the column ``answer`` if given, else its last sentence.
    """
    rows = benchmark.select(item_id, item_text, *([answer] if answer else [])).distinct().limit(MAX_ITEMS + 1).collect()
    if len(rows) > MAX_ITEMS:
        raise ValueError(f"the benchmark has more than {MAX_ITEMS} items; check it in parts")
    items = []
    for r in sorted(rows, key=str):
        if words := words_of(r[1]):
            sentences = [s for part in re.split(r"[.!?]\s", r[1]) if (s := words_of(part))]
            items.append((r[0], words, words_of(r[2]) if answer else sentences[-1]))
    if not items:
        return None
    model = Retriever(items)
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col(text).cast("string").alias("text"))
    wanted = context.broadcast(frozenset(model.terms))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = Counter(), 0
        for batch in batches:
            total += batch.num_rows
            for t in batch.column(0):
                seen.update(wanted.value.intersection(words_of(t.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array([b"", *seen], pa.binary()), pa.array([total, *seen.values()], pa.int64())], ["w", "n"])

    found = {bytes(r["w"]): r["n"] for r in texts.mapInArrow(count, "w binary, n bigint").groupBy("w").agg(F.sum("n").alias("n")).collect()}
    documents = found.pop(b"", 0)
    model.weigh(found, documents)
    rank = min(RANK + RANK_STEP * max(0, len(items).bit_length() - 8), model.informative)
    start = np.random.default_rng(7).standard_normal((model.informative, rank)).astype(np.float32)
    shared = shipped(docs, (model, start))

    def gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted, space = shared()
        total = np.zeros(space.shape)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                _, _, term, row = fitted.halves(*fitted.hits([words_of(t.as_py()) for t in batch.column(0).slice(at, 512)]))
                if len(term):
                    sums = fitted.project(term, row, space)
                    order = np.argsort(term, kind="stable")
                    first = np.flatnonzero(np.diff(term[order], prepend=-1))
                    ids = term[order][first]
                    total[ids] += np.add.reduceat(sums[row[order]], first, axis=0) * fitted.idf[ids, None]
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([v.tobytes() for v in total[used]], pa.binary())], ["t", "v"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for t, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                sums[t] = sums.get(t, 0) + np.frombuffer(v)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array([v.tobytes() for v in sums.values()], pa.binary())], ["t", "v"])

    kind = "t bigint, v binary"
    image = np.zeros(start.shape)
    for r in texts.mapInArrow(gram, kind).repartition("t").mapInArrow(add, kind).collect():
        image[r["t"]] = np.frombuffer(r["v"])
    model.settle(np.linalg.qr(image + 1e-6 * start)[0])
    return model


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", **options) -> DataFrame:
    """One row per document and benchmark item found in it: id, item, share covered, answer found.

    Null and empty texts contain nothing; repeated documents are reported as often as they occur.
    """
    kinds = f"id {docs.schema[id_col].dataType.simpleString()}, item {benchmark.schema[item_id].dataType.simpleString()}"
    schema = f"{kinds}, covered double, answered boolean"
    item_type = to_arrow_type(benchmark.schema[item_id].dataType)
    model = build_retriever(docs, benchmark, text, item_id, **options)
    if model is None:
        return docs.sparkSession.createDataFrame([], schema)
    shared = shipped(docs, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared()
        for batch in batches:
            for part in (batch.slice(at, 512) for at in range(0, batch.num_rows, 512)):
                found = fitted.matches([words_of(t.as_py()) for t in part.column(1)])
                rows = [(i, fitted.items[k][0], *v) for i, hits in enumerate(found) for k, v in hits.items()]
                if rows:
                    at, item, share, answered = zip(*rows, strict=True)
                    columns = [part.column(0).take(pa.array(at)), pa.array(item, item_type), pa.array(share), pa.array(answered)]
                    yield pa.RecordBatch.from_arrays(columns, ["id", "item", "covered", "answered"])

    return docs.select(id_col, F.col(text).cast("string")).mapInArrow(run, schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The rows of ``docs``, with all their columns, that contain no benchmark item."""
    model = build_retriever(docs, benchmark, text, **options)
    if model is None:
        return docs
    shared = shipped(docs, model)
    position = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared()
        for batch in batches:
            for part in (batch.slice(at, 512) for at in range(0, batch.num_rows, 512)):
                found = fitted.matches([words_of(t.as_py()) for t in part.column(position)])
                yield part.filter(pa.array([not hits for hits in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
