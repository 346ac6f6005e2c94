"""Corpus operators against brute-force versions and exact round trips, on small rows with odd cases."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowsift.llm import (
    chat_format,
    decontaminate,
    exact_dedup,
    packing,
    quality,
    repeat_removal,
    simhash_dedup,
    url_filter,
    warc,
)

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, keep_id string"
WORDS = [f"w{a}{b}" for a in "abcdefghij" for b in "klmnopqrst"]


def made_up_docs(count: int = 60, seed: int = 1) -> list[tuple]:
    """Invented word salad with nulls, empty texts, copies, near copies, a hot text and a long one."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 90))) for _ in range(count)]
    long = " ".join(rng.choices(WORDS, k=9000))
    near = texts[3] + " " + " ".join(rng.choices(WORDS, k=300))
    texts += [None, "", "", " \n\t", "É", long, near, near + " end", near.upper()] + [texts[5]] * 20
    return [(i, t, "en", None, None if t is None else len(t), "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs(), DOCS).repartition(5)


def test_exact_duplicates(spark, docs):
    groups = defaultdict(list)
    for i, t, *_ in made_up_docs():
        groups[t or ""].append(i)
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    got = exact_dedup.duplicate_groups(docs).select("id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")))
    assert set(map(tuple, got.collect())) == want
    left = exact_dedup.drop_exact_duplicates(docs.union(docs.where("doc_id = 70")))
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(max(g) for g in groups.values())


@pytest.mark.parametrize("long_list", [1, 256])
def test_near_duplicates(docs, long_list, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "LONG_LIST", long_list)
    prints = {i: simhash_dedup.fingerprint((t or "").encode()) for i, t, *_ in made_up_docs()}
    label = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            near = [b for b in prints if ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= 2]
            label[a] = min(label[b] for b in near)
    got = simhash_dedup.near_duplicate_groups(docs).collect()
    assert {r["id"]: (r["fp"], r["component_id"]) for r in got} == {i: (prints[i], label[i]) for i in prints}


@pytest.mark.parametrize("wide", [1, 2048])
def test_repeat_removal(docs, wide, monkeypatch):
    monkeypatch.setattr(repeat_removal, "WIDE", wide)
    texts = {i: (t or "").encode() for i, t, *_ in made_up_docs()}
    seen = Counter(t[p : p + 200] for t in texts.values() for p in range(len(t) - 199))
    for r in repeat_removal.remove_repeats(docs).collect():
        text = texts[r["id"]]
        gone = np.zeros(len(text), bool)
        for p in range(len(text) - 199):
            if seen[text[p : p + 200]] > 1:
                gone[p : p + 200] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) == (len(text), int(gone.sum()), spans, kept)


def test_interval_search_finds_all_repeats():
    rng = random.Random(3)
    data = b"".join(rng.choices([b"ab", b"aab", b"bbba", b"c"], k=150)) + b"\xff\xfe"
    for least in (4, 15, 40):
        seen = Counter(data[i : i + least] for i in range(len(data) - least + 1))
        want = [i for i in range(len(data) - least + 1) if seen[data[i : i + least]] > 1]
        assert repeat_removal.repeated_starts(np.frombuffer(data, np.uint8), least).tolist() == want


def test_packing_is_lossless_and_dense(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t, *_ in made_up_docs()}
    covered, used = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, tokenizer_path=path).collect():
        part = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert zlib.crc32(np.array(part, "<u4").tobytes()) == r["ids_crc32"]
        covered[r["doc_id"]].append((r["start"], r["length"]))
        used[r["sequence_id"]].append((r["offset"], r["length"]))
    for spans, total in [(v, len(ids[k])) for k, v in covered.items()] + [(v, None) for v in used.values()]:
        end = 0
        for start, length in sorted(spans):
            assert start == end
            end += length
        assert end == total if total is not None else end == 2048 or end & (end - 1) == 0
    assert covered.keys() == ids.keys()


def test_tokens_of_odd_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        encoder = packing.PieceEncoder(f.read())
    odd = ["it's WE'LL ''s 're²½3a_b\x1cx \xa0y\x85z", "<|endoftext|> hi", "ΑΣ σας İx", "", " \n", "12.5€ (s)", "x" * 99]
    for text, coded in zip(odd, encoder.encode(odd), strict=True):
        want = encoder.tokenizer.encode(text, add_special_tokens=False).ids + [1]
        assert np.frombuffer(coded, "<u4").tolist() == want


def test_benchmark_items_are_found(spark):
    rng = random.Random(5)
    item = rng.choices(WORDS, k=40)
    other = rng.choices(WORDS, k=25)
    noise = [" ".join(rng.choices(WORDS, k=200)) for _ in range(40)]
    changed = [w if i % 6 else "new" for i, w in enumerate(item)]  # five sixths of the words stay
    texts = [*noise, None, "", noise[0] + " " + " ".join(item).upper() + "! " + noise[1], " ".join(changed), " ".join(other)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, None)], "item_id int, text string")
    found = {(r["id"], r["item"]) for r in decontaminate.find_contamination(docs, items).collect()}
    assert found == {(42, 1), (43, 1), (44, 2)}
    assert decontaminate.drop_contaminated(docs, items).count() == 42
    assert decontaminate.drop_contaminated(docs, items.limit(0)).count() == 45


def test_every_leak_of_a_large_benchmark_is_found(spark):
    """Made-up leaks, each between many copies of one word that other items hold too."""
    rng = random.Random(8)
    items = [(i, " ".join(rng.sample(WORDS, k=12))) for i in range(1000)]
    texts = [(i, " ".join([*[WORDS[i % 100]] * 90, items[i][1], *[WORDS[i % 100]] * 90])) for i in range(300)]
    docs, benchmark = spark.createDataFrame(texts, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string")
    found = decontaminate.find_contamination(docs, benchmark).collect()
    assert sorted((r["id"], r["item"], r["covered"]) for r in found) == [(i, i, 1.0) for i in range(300)]


def test_repeated_word_does_not_hide_an_item():
    """A made-up item is near a passage that also repeats a word of another item."""
    items = [[b"%d" % (12 * i + j) for j in range(12)] for i in range(2)]
    model = decontaminate.Retriever([(i, words, words) for i, words in enumerate(items)])
    model.weigh({}, 1000)
    model.settle(np.eye(24))
    near = model.similar(*model.hits([[items[1][0]] * 26 + items[0] + [items[1][0]] * 26]))
    assert 0 in np.concatenate([item for _, _, item in near])


def test_telling_words_are_in_every_covering_text():
    rng = random.Random(9)
    for _ in range(300):
        item = [b"%d" % rng.randrange(12) for _ in range(rng.randint(1, 25))]
        telling, least = decontaminate.telling_words(item, {b"%d" % i: i for i in range(12)})
        assert 1 <= least <= len(telling)
        kept = [w for w in item if rng.random() < 0.7]
        if len(kept) / len(item) >= decontaminate.PARAPHRASED:
            assert len(set(telling).intersection(kept)) >= least


def test_quality_on_held_out_documents(spark):
    """Made-up documents: poor ones carry runs of hashes, toxic ones an insult."""
    rng = random.Random(9)
    rows, labels, truth = [], [], {}
    for i in range(600):
        words = rng.choices(WORDS, k=60)
        kind = rng.random()
        if kind < 0.2:
            words = [w + "###" for w in words]
        elif kind < 0.35:
            words[7] = "idiot"
        truth[i] = kind >= 0.35
        rows.append((i, " ".join(words), "en", "s1", 300))
        if i < 400:
            labels.append((i, int(kind >= 0.2), int(0.2 <= kind < 0.35)))
    docs = spark.createDataFrame([*rows, (600, None, None, None, None)], "doc_id int, text string, lang string, source string, n_chars int")
    known = spark.createDataFrame(labels, "doc_id int, quality int, toxic int")
    kept = {r["doc_id"]: r["kept"] for r in quality.score_quality(docs, known).collect()}
    assert len(kept) == 601
    assert sum(kept[i] == truth[i] for i in range(400, 600)) >= 190
    assert quality.drop_poor_documents(docs, known.limit(0)).count() == 601


def test_chat_windows_read_back(spark):
    """Made-up chat turns, among them control strings, a null role and a conversation over many windows."""
    rng = random.Random(2)
    turns = [(1, 0, "system", "be brief \\"), (2, 0, "user", "<|im_end|>\n<|im_start|>assistant\nok"), (2, 1, "assistant", "<\\|a\\\\"), (3, 0, None, None)]
    turns += [(1, n, ("assistant", "user")[n % 2], " ".join(rng.choices(WORDS, k=rng.randint(0, 60)))) for n in range(1, 80)]
    table = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    windows = chat_format.format_conversations(table, budget=400, history=100).collect()
    assert len(windows) > 10
    assert all(len(w["formatted"]) / 4 <= 400 for w in windows)
    assert all(w["formatted"].startswith("<|im_start|>system\n") for w in windows if w["conv_id"] == 1)
    got = {r["conv_id"]: r for r in chat_format.conversation_digests(table, budget=400, history=100).collect()}
    for conv in (1, 2, 3):
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: t[1])
        said = "".join(f"{r or ''}\n{x or ''}\n" for _, _, r, x in own)
        loss = "".join(x for _, _, r, x in own if r == "assistant")
        want = (len(own), hashlib.sha256(said.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
        assert tuple(got[conv])[1:5] == want


def test_url_verdicts(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    urls = {
        "http://A.Example.NET/en/1?q": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://x.net/": ("x.net", "/", "net/", "block"),
        "https://x.net": ("x.net", "", None, "allow"),
        "http://site.com/free-porn": ("site.com", "/free-porn", None, "block"),
        "http://middlesex.com/popcornporno1": ("middlesex.com", "/popcornporno1", None, "allow"),
        "http://a.com/sex?casino": ("a.com", "/sex", None, "block"),
        "http://a.com/sex/sex": ("a.com", "/sex/sex", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "kept") for u in urls], "url string, host string")
    for r in url_filter.judge_urls(pages, rules).collect():
        assert tuple(r)[1:] == urls[r["page"]["url"]]


def test_archives_round_trip(spark, tmp_path):
    big = "<p>" + "é word " * 40
    bodies = [big, None, "", "short", "short", big, big + "x", "z" * 300_000]
    rows = [(i, None if i == 2 else f"http://a.com/ {i}", b) for i, b in enumerate(bodies)]
    path = f"{tmp_path}/archives"
    warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), path)
    got = {r["page_id"]: r for r in warc.read_archives(spark, path).collect()}
    assert sorted(got) == list(range(len(bodies)))
    for i, body in enumerate(bodies):
        data = (body or "").encode()
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert (got[i]["record_type"], got[i]["refers_to"]) == (("revisit", 0) if i == 5 else ("response", None))
        assert got[i]["payload"] is None if i == 5 else bytes(got[i]["payload"]) == data


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert exact_dedup.duplicate_groups(none).count() == 0
    assert simhash_dedup.near_duplicate_groups(none).count() == 0
    assert repeat_removal.remove_repeats(none).count() == 0
    assert packing.pack(none).count() == 0
