"""Near-duplicates by SimHash fingerprints, found through an index on byte positions.

A text's fingerprint has a bit set where over half of its shingle hashes have it. Two fingerprints
that differ in at most two bits share at least six of their eight bytes, position by position. The
index posts every distinct fingerprint under each choice of two of its four byte pairs, so two such
fingerprints meet in at least one list. For every pair that meets, the shared positional bytes are
tallied; pairs below the guaranteed six are dropped and the rest are verified by their differing bits.

A list longer than ``LONG_LIST`` (many variants of one text) emits no pairs: its members meet at
their one-bit neighbours instead, since two values at most two bits apart have a common neighbour at
most one bit from each. Both ways find exactly the same links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsift.llm.common import connected_components
from flowsift.session import saved

MAX_BITS = 2
SHARED_BYTES = 8 - MAX_BITS
LONG_LIST = 256
HASH_SEED = 42
PAIRS = list(combinations(range(4), 2))  # the byte pairs that a posting key holds


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of a text: ASCII-lower-cased words, ``shingle`` at a time, hashed with XXH64.

    A text with fewer words is one shingle; one without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        parts = [b" ".join(words)]
    else:
        parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(p, HASH_SEED) for p in parts], dtype=">u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):  # bounds the unpacked bits of a very long text
        bits = np.unpackbits(hashes[at : at + 65536].view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """(id, fp): the fingerprint of every whole text as a signed 64-bit number; null counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(t.as_py() or b"", shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps, pa.int64())], ["id", "fp"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(compute, "id bigint, fp bigint")


def _byte(value: Column, position: int) -> Column:
    return F.shiftrightunsigned(value, 8 * position).bitwiseAND(F.lit(255))


def _masks() -> list[int]:
    """For each posting key, the fingerprint bits it fixes, as a signed 64-bit number."""
    masks = [sum(0xFFFF << 16 * p for p in pair) for pair in PAIRS]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def links(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``MAX_BITS`` bits apart.

    In short lists every such pair gives a link; in long ones each neighbour group gives a star.
    """
    keys = [F.struct(F.lit(i).alias("k"), F.col("fp").bitwiseAND(F.lit(m)).alias("v")) for i, m in enumerate(_masks())]
    posted = fingerprints.select("fp", F.inline(F.array(*keys)))
    sizes = posted.groupBy("k", "v").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    lists = saved(posted.join(sizes, ["k", "v"]), "simhash-lists")
    short = lists.where(F.col("n") <= LONG_LIST)
    a, b = F.col("a"), F.col("b")
    pairs = short.select("k", "v", F.col("fp").alias("a")).join(
        short.select("k", "v", F.col("fp").alias("b")), ["k", "v"]
    )
    tally = sum((_byte(a, i) == _byte(b, i)).cast("int") for i in range(8))
    near = pairs.where(a < b).where(tally >= SHARED_BYTES).where(F.bit_count(a.bitwiseXOR(b)) <= MAX_BITS)
    flips = F.array(F.lit(0), *[F.lit((1 << i) - (1 << 64) if i == 63 else 1 << i) for i in range(64)])
    around = lists.where(F.col("n") > LONG_LIST).select("fp").distinct()
    around = around.select("fp", F.explode(flips).alias("flip")).select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("at"))
    star = around.select("fp", "at").join(around.groupBy("at").agg(F.min("fp").alias("low")), "at").where("fp <> low")
    return near.select("a", "b").union(star.select("low", "fp")).distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """One row per document: id, fp and component_id, the smallest id reachable over links.

    Texts without words all have fingerprint zero and link like any other. An empty table gives an
    empty result.
    """
    marked = saved(with_fingerprints(docs, id_col, text, shingle), "fingerprints")
    groups = saved(marked.groupBy("fp").agg(F.min("id").alias("low")), "distinct-fingerprints")
    roots = connected_components(links(groups.select("fp")), "simhash-links")
    rooted = groups.join(roots, groups["fp"] == roots["node"], "left").select(
        "fp", "low", F.coalesce("root", "fp").alias("root")
    )
    lowest = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    named = saved(rooted.join(lowest, "root").select("fp", "component_id"), "fingerprint-groups")
    return marked.join(named, "fp").select("id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its group; rows without an id stay."""
    groups = near_duplicate_groups(docs, id_col, text, shingle)
    gone = saved(groups.where("id <> component_id").select(F.col("id").alias("_gone")).distinct(), "near-duplicates")
    return docs.join(gone, docs[id_col] == gone["_gone"], "left_anti")
