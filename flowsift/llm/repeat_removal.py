"""Removal of long repeated byte strings across a corpus, whatever documents they are in.

Every byte covered by a string of ``LEAST`` bytes that also starts anywhere else goes. Three steps find
all such strings without comparing documents with each other:

1. Anchors. Each window of ``LEAST`` bytes is named by the smallest hash among its ``GRAM``-byte strings.
   Equal windows have equal names, and neighbouring windows mostly share one, so a document splits
   into short segments, each with the name of all windows that start in it. Names that occur once in
   the corpus cannot hold a repeat and drop out here; most text does.
2. Equal segments under one name repeat as a whole, which settles nearly all copied text without
   moving it. One of each stays as a witness for the others under its name.
3. Segments that differ under one name are compared as text, in blocks of bounded size. A block's
   suffixes give its Burrows-Wheeler transform; a breadth-first search over it extends intervals
   backward by one byte at a time, so common prefixes appear by increasing length, and stops at
   ``LEAST``. Neighbours in suffix order whose common prefix is still open there are repeats.

A name with more than ``WIDE`` different segments (one phrase in countless contexts) would outgrow a
block. Its windows are counted by their own hash instead, with partial counts in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.session import saved


LEAST = 200
GRAM = 48
WIDE = 2048
BLOCK_BYTES = 1 << 20
CHUNK = 1 << 18  # bytes hashed at once; keeps the arrays in the processor's cache
BYTE_HASH = np.random.default_rng(48).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
POSITION = np.uint64((1 << 20) - 1)
GAP, END = 0xFF, 0xFE  # bytes that UTF-8 never uses


def _gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A 64-bit hash of the ``gram`` bytes from every position on, built up by doubling."""
    powers, factor = {1: BYTE_HASH[data]}, {1: BASE}
    size = 1
    while 2 * size <= gram:
        h, f = powers[size], factor[size]
        powers[2 * size], factor[2 * size] = h[: len(h) - size] * f + h[size:], f * f
        size *= 2
    total, done = powers[size], size
    while done < gram:
        size //= 2
        if done + size <= gram:
            h = powers[size][done:]
            total = total[: len(h)] * factor[size] + h[: len(total)]
            done += size
    total ^= total >> np.uint64(31)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return total ^ (total >> np.uint64(32))


def _least_of(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` keys from every position on."""
    size = 1
    while 2 * size <= width:
        keys = np.minimum(keys[:-size], keys[size:])
        size *= 2
    return np.minimum(keys[: len(keys) - (width - size)], keys[width - size :]) if width > size else keys


def segments(texts: list[bytes], least: int = LEAST, gram: int = GRAM) -> Iterator[tuple[np.ndarray, ...]]:
    """Segments of texts: (text number, first window start, number of window starts - 1, name, hash)."""
    with np.errstate(over="ignore"):
        held, size = [], 0
        for number, text in enumerate(texts):
            for at in range(0, len(text) - least + 1, CHUNK):
                piece = text[at : at + CHUNK + least - 1]
                held.append((number, at, piece))
                size += len(piece)
                if size >= CHUNK:
                    yield _chunk_segments(held, least, gram)
                    held, size = [], 0
        if held:
            yield _chunk_segments(held, least, gram)


def _chunk_segments(pieces: list[tuple[int, int, bytes]], least: int, gram: int) -> tuple[np.ndarray, ...]:
    joined = b"".join(p for _, _, p in pieces)
    lengths = np.array([len(p) for _, _, p in pieces])
    base = np.cumsum(lengths) - lengths
    hashes = _gram_hashes(np.frombuffer(joined, np.uint8), gram)
    keys = (hashes & ~POSITION) | np.arange(len(hashes), dtype=np.uint64)
    anchor = (_least_of(keys, least - gram + 1) & POSITION).astype(np.int64)
    starts = lengths - least + 1  # windows of each piece
    piece = np.repeat(np.arange(len(pieces)), starts)
    window = np.arange(len(piece)) - np.repeat(np.cumsum(starts) - starts, starts) + base[piece]
    own = anchor[window]
    first = np.flatnonzero(np.diff(own, prepend=-1))
    last = np.append(first[1:], len(own)) - 1
    view, digest = memoryview(joined), xxhash.xxh64_intdigest
    ranges = zip(window[first].tolist(), (window[last] + least).tolist(), strict=True)
    whole = np.array([digest(view[a:b]) for a, b in ranges], np.uint64)
    number, offset = (np.array([p[i] for p in pieces])[piece[first]] for i in (0, 1))
    start = window[first] - base[piece[first]] + offset
    return number, start, (last - first).astype(np.int32), hashes[own[first]].view(np.int64), whole.view(np.int64)


def suffix_order(data: np.ndarray, length: int) -> np.ndarray:
    """Start positions of the rotations of ``data`` by their first ``length`` bytes or more."""
    n = len(data)
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | np.roll(data, -i)
    size = 8
    while True:
        order = np.argsort(key)
        ranked = key[order]
        new = np.ones(n, bool)
        new[1:] = ranked[1:] != ranked[:-1]
        if size >= length or new.all():
            return order
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(new) - 1
        key = rank * np.uint64(n) + np.roll(rank, -size)
        size *= 2


def repeated_starts(data: np.ndarray, least: int) -> np.ndarray:
    """Positions where a string of ``least`` bytes starts that starts elsewhere in ``data`` too.

    ``data`` must hold one byte that occurs nowhere else. ``reached[i]`` turns true when the common
    prefix of the suffixes ranked i - 1 and i is found to be shorter than ``least``: the search visits
    the intervals of all suffixes that share a prefix, by prefix length, and an interval extended by
    the byte before it ends where the next longer prefix differs.
    """
    n = len(data)
    order = suffix_order(data, least)
    bwt = data[order - 1]
    by_byte = np.argsort(bwt, kind="stable")
    before = np.empty(n, np.int64)  # rank of the suffix that starts one byte earlier
    before[by_byte] = np.arange(n)
    same = bwt[by_byte[1:]] == bwt[by_byte[:-1]]
    previous, following = np.full(n, -1), np.full(n, n)  # nearest ranks with the same byte before them
    previous[by_byte[1:][same]] = by_byte[:-1][same]
    following[by_byte[:-1][same]] = by_byte[1:][same]
    reached = np.zeros(n + 1, bool)
    reached[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(least):
        size = high - low
        rank = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
        opens = previous[rank] < np.repeat(low, size)
        closes = following[rank] >= np.repeat(high, size)
        # Extended intervals are disjoint, so their sorted ends belong to their sorted starts.
        low, high = np.sort(before[rank[opens]]), np.sort(before[rank[closes]]) + 1
        fresh = ~reached[high]
        low, high = low[fresh], high[fresh]
        if not len(low):
            break
        reached[high] = True
    open_ = np.flatnonzero(~reached[:n])
    return np.unique(np.concatenate([order[open_], order[open_ - 1]]))


def _block_repeats(rows: list[tuple], least: int) -> Iterator[tuple[object, int, int]]:
    """Runs (id, first start, last start) of windows that repeat among segments (id, start, text)."""
    gap = bytes([GAP])
    data = np.frombuffer(gap.join(r[2] for r in rows) + bytes([GAP, END]), np.uint8)
    lengths = np.array([len(r[2]) for r in rows])
    base = np.cumsum(lengths + 1) - lengths - 1
    hits = repeated_starts(data, least)
    row = np.searchsorted(base, hits, "right") - 1
    fits = hits - base[row] + least <= lengths[row]
    hits, row = hits[fits], row[fits]
    first = np.flatnonzero((np.diff(hits, prepend=-2) != 1) | (np.diff(row, prepend=-1) != 0))
    last = np.append(first[1:], len(hits)) - 1
    for a, b in zip(first.tolist(), last.tolist(), strict=True):
        i = int(row[a])
        yield rows[i][0], int(rows[i][1] + hits[a] - base[i]), int(rows[i][1] + hits[b] - base[i])


def repeated_windows(docs: DataFrame, least: int = LEAST, gram: int = GRAM) -> DataFrame:
    """Runs of window starts (id, a, b) whose ``least`` bytes also start elsewhere; ``docs`` is (id, text)
    with binary texts and unique ids."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 512) for at in range(0, batch.num_rows, 512)):
                for number, *columns in segments(part.column(1).to_pylist(), least, gram):
                    ids = part.column(0).take(pa.array(number))
                    yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], ["id", "a", "more", "name", "whole"])

    found = docs.where(F.length("text") >= least).mapInArrow(find, "id bigint, a bigint, more int, name bigint, whole bigint")
    found = saved(found, "segments")
    names = found.groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"))
    names = names.where("n > 1").select("name", (F.col("low") != F.col("high")).alias("mixed"))
    shared = saved(found.join(saved(names, "segment-names"), "name"), "shared-segments")
    run = ["id", "a", (F.col("a") + F.col("more")).alias("b")]

    # One witness of each different segment, and how often it occurs.
    alike = shared.where("mixed").groupBy("name", "whole").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "a", "more")).alias("first")
    )
    alike = saved(alike, "different-segments")
    copied = shared.where("mixed").join(alike.where("n > 1").select("name", "whole"), ["name", "whole"])
    settled = shared.where("not mixed").select(*run).union(copied.select(*run))
    kinds = alike.groupBy("name").agg(F.count(F.lit(1)).alias("kinds"))
    witnesses = alike.join(kinds, "name").select("name", "kinds", "first.*")
    per_doc = witnesses.groupBy("id").agg(F.collect_list(F.struct("a", "more", "name", "kinds")).alias("cuts"))
    cut = docs.join(per_doc, "id").select("id", F.explode("cuts").alias("cut"), "text").select(
        "id", "cut.*", F.expr(f"substring(text, int(cut.a + 1), cut.more + {least})").alias("text")
    )
    cut = saved(cut, "segment-texts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*_block_repeats(rows, least), strict=True)) or [[], [], []]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "a", "b"])

        rows, size, last = [], 0, None
        for batch in batches:
            for name, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size >= BLOCK_BYTES and name != last:
                    yield out(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[2])
                last = name
        if rows:
            yield out(rows)

    narrow = cut.where(F.col("kinds") <= WIDE).select("name", "id", "a", "text")
    compared = narrow.repartition("name").sortWithinPartitions("name").mapInArrow(compare, "id bigint, a bigint, b bigint")

    starts = F.explode(F.sequence(F.lit(0), F.col("more")))
    wide = cut.where(F.col("kinds") > WIDE).select("id", "a", "text", starts.alias("i"))
    window = F.expr(f"substring(text, i + 1, {least})")
    wide = wide.select("id", (F.col("a") + F.col("i")).alias("a"), F.xxhash64(window).alias("h"), F.hash(window).alias("g"))
    again = wide.groupBy("h", "g").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("h", "g")
    counted = wide.join(again, ["h", "g"]).select("id", "a", F.col("a").alias("b"))
    return settled.union(compared).union(counted)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text: str = "text", least: int = LEAST, gram: int = GRAM) -> DataFrame:
    """One row per document: id, n_bytes, n_removed, n_spans and kept, the remaining bytes.

    Works on the UTF-8 bytes of whole texts; null counts as empty. Every string is judged on the input,
    so overlapping repeats all go, and of copied text no copy stays. Ids must be unique.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    runs = saved(repeated_windows(rows, least, gram), "repeats")
    runs = runs.groupBy("id").agg(F.collect_list(F.struct("a", "b")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i in range(batch.num_rows):
                whole, spans = (batch.column(c)[i].as_py() for c in (1, 2))
                kept, at, count = [], 0, 0
                for run in sorted(spans or (), key=lambda r: r["a"]):
                    if run["a"] > at or not count:
                        kept.append(whole[at : run["a"]])
                        count += 1
                    at = max(at, run["b"] + least)
                kept = b"".join([*kept, whole[at:]])
                out.append((len(whole), len(whole) - len(kept), count, kept))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)] if out else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = rows.join(runs, "id", "left").select("id", "text", "runs")
    return joined.mapInArrow(cut, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
