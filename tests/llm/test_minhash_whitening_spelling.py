"""Sketch near-duplicates, whitening and spelling variants against brute-force versions, on made-up rows."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsift.llm import minhash_dedup, spelling, whitening

DOCS = "doc_id bigint, text string, value string, a bigint, size int"
WORDS = [a + b for a in "abcdefghij" for b in "klmnopqrst"]


def made_up_texts() -> list[str | None]:
    """Invented word salad with nulls, blanks, copies and a family of variants that drift apart."""
    rng = random.Random(4)
    texts: list[str | None] = [" ".join(rng.choices(WORDS, k=rng.randint(1, 60))) for _ in range(40)]
    texts += [None, "", " \t\n", "one", "ONE", "one two", texts[2], texts[2].upper(), " ".join(rng.choices(WORDS, k=5000))]
    words = rng.choices(WORDS, k=120)
    for _ in range(40):  # each differs from the one before in one word, so the first and last have little in common
        words[rng.randrange(120)] = rng.choice(WORDS)
        texts.append(" ".join(words))
    return texts


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}


@pytest.mark.parametrize(("size", "part"), [(2, 1024), (5, 3)])
def test_sketch_near_duplicates(spark, size, part, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "LIST_PART", part)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(texts)], DOCS).repartition(3)
    sets = [shingles(t, size) for t in texts]
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    got = {r["id"]: (r["n_shingles"], r["component_id"]) for r in minhash_dedup.near_duplicate_groups(docs, shingle=size).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    left = minhash_dedup.drop_near_duplicates(docs, shingle=size)
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == set(root)


def test_near_copies_meet_few_others_and_frequent_words_none(spark):
    """Made-up texts: 150 that share most of their frequent words, and 150 near copies of one text."""
    rng = random.Random(5)
    texts = [" ".join(rng.choices(WORDS[:12], k=60)) for _ in range(150)]
    copied = rng.choices(WORDS, k=300)
    texts += [" ".join(w if rng.random() > 0.015 else rng.choice(WORDS) for w in copied) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = minhash_dedup.sketches(minhash_dedup.shingle_hashes(docs, "doc_id", "text", 2), 80)
    lists = found.select("id", F.explode("bands").alias("value"))
    shared = lists.join(lists.groupBy("value").count().where("count > 1"), "value").select("id").distinct()
    assert shared.where("id < 150").count() < 15 and shared.where("id >= 150").count() == 150
    groups = minhash_dedup.near_duplicate_groups(docs, shingle=2).where("id >= 150")
    assert groups.select("component_id").distinct().count() == 1


def test_loose_copies_of_one_text_are_linked_without_all_their_pairs(spark, monkeypatch):
    """Made-up copies of one text: some are close to it, others changed so much that they are similar to few or none."""
    rng = random.Random(9)
    vocabulary = [a + b for a in WORDS for b in WORDS[:20]]
    copied = rng.choices(vocabulary, k=150)
    rates = [0.18 * i / 300 for i in range(300)]
    texts = [" ".join(w if rng.random() > rate else rng.choice(vocabulary) for w in copied) for rate in rates]
    sets = [shingles(t, 2) for t in texts]
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    compared, save = [], minhash_dedup.saved_and_freed

    def saving(df, name):
        table = save(df, name)
        if name == "minhash-pairs":
            compared.append(table.count())
        return table

    monkeypatch.setattr(minhash_dedup, "saved_and_freed", saving)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["id"]: r["component_id"] for r in minhash_dedup.near_duplicate_groups(docs, shingle=2).collect()}
    assert got == dict(enumerate(root)) and 50 < len(set(root)) < 250
    assert sum(compared) < 10 * len(texts)


def test_sketch_near_duplicates_of_no_documents(spark):
    assert minhash_dedup.near_duplicate_groups(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("kind", ["random", "equal", "one direction", "pairs"])
def test_leading_eigenpairs(kind):
    rng = np.random.default_rng(3)
    for size in (1, 2, 5, 40):
        sample = rng.standard_normal((size, size + 3))
        matrix = {
            "random": sample @ sample.T, "equal": np.eye(size) * 3, "one direction": np.diag(np.r_[np.zeros(size - 1), 2.0]),
            "pairs": np.diag(np.arange(size) // 2 + 1.0),
        }[kind]
        values, rows = whitening.leading_eigenpairs(matrix, 4)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:4], atol=1e-12 * size)
        assert np.allclose(rows @ rows.T, np.eye(len(rows)), atol=1e-12)
        assert np.allclose(matrix @ rows.T, rows.T * values, atol=1e-11 * size)


def test_whitening(spark):
    rng = np.random.default_rng(2)
    vectors = [[float(v) for v in row] for row in rng.standard_normal((80, 6)) * [5, 4, 3, 2, 1, 1]]
    odd = [None, [], [1.0], [1.0] * 5 + [None], [1.0] * 5 + [math.nan], [-math.inf] + [1.0] * 5]
    rows = [(i, v, "x") for i, v in enumerate(vectors + vectors[:9] + odd)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, x string").repartition(3)
    white, model, error = whitening.whitened_embeddings(table)
    x = np.floor(np.array(vectors) * 256)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = {r["id"]: r for r in white.collect()}
    assert sorted(got) == list(range(89)) and model.n == 80 and error < 1e-9
    for i in range(89):
        assert np.allclose(np.abs(got[i]["whitened"]), np.abs(want[i % 80]), atol=1e-9)
        assert int(got[i]["deviation"]) == int(((80 * x[i % 80] - x.sum(axis=0)) ** 2).sum())


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1e300, 1.0], [-1e300, 2.0]]])
def test_whitening_of_few_or_huge_vectors(spark, vectors):
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    white, model, _ = whitening.whitened_embeddings(table)
    assert white.count() == len(vectors) and len(model.components) == (1 if len(vectors) > 1 else 0)


def edits(word: str, letters: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    near = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (near | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


@pytest.mark.parametrize(("part", "chunk"), [(2048, 1 << 15), (3, 20)])
def test_spelling_variants(spark, part, chunk, monkeypatch):
    for name, value in (("PART", part), ("CHUNK", chunk), ("ASKING", 7)):
        monkeypatch.setattr(spelling, name, value)
    rng = random.Random(6)
    made_up = {"".join(rng.choices("abé", k=rng.randint(2, 6))) for _ in range(150)} | {"a", "b", "𝒳ab", "ab" * 40, "ab" * 40 + "a"}
    counts = {w: rng.choice([1, 2, 10, 30, 300, 5000]) for w in made_up}
    near = {w: edits(w, "abé𝒳") & made_up for w in made_up}
    form = {w: min(n, key=lambda x: (-counts[x], x)) for w, n in near.items() if n}
    form = {w: f for w, f in form.items() if counts[f] >= 10 * counts[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    words = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    got = {r["word"]: tuple(r)[1:] for r in spelling.variant_groups(words).collect()}
    assert got == {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert spelling.variant_groups(words.where("n < 0")).count() == 0


def test_vocabulary_of_whole_texts(spark):
    docs = spark.createDataFrame([(1, "Straße, STRASSE x2y Ärger"), (2, None), (3, ""), (4, "straße")], "doc_id int, text string")
    found = spelling.vocabulary(spelling.word_runs(docs), min_length=1, min_count=1)
    assert {tuple(r) for r in found.collect()} == {("straße", 2), ("strasse", 1), ("x", 1), ("y", 1), ("Ärger", 1)}
