"""Near-duplicates by MinHash bands, confirmed on full shingle sets.

A document is the set of its hashed word shingles. For each of ``HASHES`` hash functions it keeps the smallest
value over its set; two sets of similarity J agree in each value with probability J. The values are cut into
bands, and documents that agree in a whole band share a list. The bands are as long as they can be while a pair
just at the threshold shares no list in at most ``MISSED`` of all cases. Texts that merely use the same frequent
words hardly ever meet.

Groups of near copies are linked without listing all their pairs. Every list first compares its members to a
central one, the member that meets most others over all its lists; the links found join them to components. What is
left are members outside their list's main component. Their differences from the common text are mostly shingles that
few others have. So every set is put in order, rare shingles first, and two sets are compared only if they share
a shingle so early in both that enough others can follow. This leaves out no similar pair of a list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsift.llm.common import connected_components, saved_and_freed, slices
from flowsift.session import saved

HASHES = 512  # hash functions whose smallest values a document keeps
MISSED = 1e-5  # largest share of pairs just at the threshold that may share no list
PERCENT = 80  # shared shingles of two documents, in percent of all their shingles
LIST_PART = 1024  # sets with the same frequent shingle that one task key compares
SIZE_STEPS = 16  # classes of set sizes from one size to its double
SPACE = "[\\x20\\x09-\\x0D]+"
SKETCHES = "id bigint, n int, d1 bigint, d2 bigint, bands array<bigint>"


def shingle_hashes(docs: DataFrame, id_col: str, text: str, shingle: int) -> DataFrame:
    """(id, hashes): the 64-bit hashes of every whole text's word shingles, repeats included.

    Only A-Z are lower-cased. A text with fewer words than a shingle is one shingle; null and blank texts
    have none.
    """
    lower = F.translate(F.col(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.filter(F.split(F.coalesce(lower, F.lit("")), SPACE), lambda w: w != "")
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), words.alias("words"))
    count = F.greatest(F.size("words") - (shingle - 1), F.least(F.size("words"), F.lit(1)))
    starts = [F.slice("words", i + 1, count).alias(f"w{i}") for i in range(shingle)]  # shorter ones end in nulls
    return rows.select("id", F.transform(F.arrays_zip(*starts), lambda s: F.xxhash64(s)).alias("hashes"))


def band_length(percent: int) -> int:
    """Hash values per band: as many as ``MISSED`` allows for pairs that are just similar enough."""
    fits = [r for r in range(1, HASHES // 8 + 1) if (1 - (percent / 100) ** r) ** (HASHES // r) <= MISSED]
    return max(fits, default=1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sketches(hashes: DataFrame, percent: int) -> DataFrame:
    """(id, n, d1, d2, bands): the size of each set, two checksums that equal sets share, and a key per band."""
    rows = band_length(percent)
    count = HASHES // rows
    random = np.random.default_rng(1)
    flips, factors = (random.integers(0, 1 << 32, rows * count, dtype=np.uint32) for _ in range(2))
    factors |= np.uint32(1)
    weights = random.integers(0, 1 << 63, (count, rows), dtype=np.uint64) | np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            column = batch.column(1)
            ends = np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))
            sets = [np.unique(s) for s in np.split(column.flatten().to_numpy().view(np.uint64), ends[:-1])]
            sizes = np.array([s.size for s in sets], dtype=np.int32)
            filled = sizes > 0
            sums, keys = np.zeros((2, sizes.size), np.uint64), np.zeros((0, count), np.uint64)
            if filled.any():
                values = np.concatenate(sets)
                starts = (np.cumsum(sizes) - sizes)[filled]
                sums[0, filled] = np.add.reduceat(_mixed(values), starts)
                sums[1, filled] = np.add.reduceat(_mixed(~values), starts)
                short = (values >> np.uint64(32)).astype(np.uint32)
                least = [np.minimum.reduceat((short ^ flip) * factor, starts) for flip, factor in zip(flips, factors)]
                least = np.stack(least, axis=1).reshape(-1, count, rows)
                keys = _mixed((least * weights).sum(axis=2, dtype=np.uint64))
            offsets = np.concatenate([[0], np.cumsum(filled * count)]).astype(np.int32)
            bands = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel().view(np.int64)))
            columns = [batch.column(0), pa.array(sizes), *[pa.array(s.view(np.int64)) for s in sums], bands]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "n", "d1", "d2", "bands"])

    return hashes.mapInArrow(sketch, SKETCHES)


def _similar(percent: int) -> Column:
    """Whether two full sets (columns a_hashes, b_hashes) are similar enough."""
    shared = F.size(F.array_intersect("a_hashes", "b_hashes"))
    return shared * (100 + percent) >= (F.size("a_hashes") + F.size("b_hashes")) * percent


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough, each once."""
    pairs = saved_and_freed(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "minhash-pairs")
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("hashes").alias(f"{side}_hashes")), side)
    return saved_and_freed(pairs.where(_similar(percent)).select("a", "b"), "minhash-links")


def _unsettled(members: DataFrame, roots: DataFrame) -> DataFrame:
    """(id, root, outside): members of the lists that hold several components, and whether one of these lists
    has a larger component than theirs. Lists of two are settled by comparing with the central member."""
    rooted = members.where("size > 2").join(roots, members["id"] == roots["node"], "left")
    rooted = rooted.select("value", "id", F.coalesce("root", "id").alias("root"))
    parts = rooted.groupBy("value", "root").agg(F.count(F.lit(1)).alias("m"))
    lists = parts.groupBy("value").agg(F.max_by("root", F.struct("m", "root")).alias("main"), F.count(F.lit(1)).alias("roots"))
    open_lists = lists.where("roots > 1").select("value", "main")
    found = rooted.join(open_lists, "value").groupBy("id", "root").agg(F.max(F.col("root") != F.col("main")).alias("outside"))
    return saved_and_freed(found, "minhash-unsettled")


def _size_class(size: Column) -> Column:
    return F.floor(F.log2(size) * SIZE_STEPS).cast("int")


def _remaining(unsettled: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components, one of them outside, that may be similar enough.

    All sets are in one order: first the shingles that no such pair shares, then the others, rare ones first. If the
    first shingle that two sets share is at place i of a set of n, they share at most n - i. That bounds the
    sizes of the sets it can be similar to.
    """
    shingles = sets.join(unsettled, "id").select("id", "root", "outside", F.size("hashes").alias("n"), F.explode("hashes").alias("hash"))
    counts = shingles.groupBy("hash").agg(F.count(F.lit(1)).alias("count"), F.max("outside").alias("asked"))
    shared = shingles.join(counts.where("count > 1 and asked").drop("asked"), "hash")
    ordered = shared.groupBy("id", "root", "outside", "n").agg(F.sort_array(F.collect_list(F.struct("count", "hash"))).alias("rare"))
    placed = ordered.select("id", "root", "outside", "n", F.size("rare").alias("known"), F.posexplode("rare").alias("i", "shingle"))
    placed = placed.select("id", "root", "outside", "n", (F.col("n") - F.col("known") + F.col("i")).alias("i"), "shingle.*")
    placed = saved_and_freed(placed.where((F.col("n") - F.col("i")) * 100 >= F.col("n") * percent), "minhash-rare-shingles")

    parts = F.ceil(F.col("count") / LIST_PART).cast("int")
    most = (F.col("n") - F.col("i")) * (100 + percent) / percent - F.col("n")
    asking = placed.where("outside").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    sizes = F.sequence(_size_class(F.col("n") * percent / 100), _size_class(most))
    asking = asking.select(
        "hash", "part", F.explode(sizes).alias("class"), F.col("id").alias("a"), F.col("root").alias("a_root"), F.col("n").alias("a_n"), F.col("i").alias("a_i")
    )
    others = placed.select(
        "hash", F.pmod(F.xxhash64("id"), parts).cast("int").alias("part"), _size_class(F.col("n")).alias("class"), F.col("id").alias("b"), "root", "outside", "n", "i"
    )
    enough = F.least(F.col("a_n") - F.col("a_i"), F.col("n") - F.col("i")) * (100 + percent) >= (F.col("a_n") + F.col("n")) * percent
    same = [asking[c] == others[c] for c in ("hash", "part", "class")]
    return asking.join(others, [*same, F.expr("a_root <> root and (not outside or a < b)"), enough]).select("a", "b")


def links(distinct: DataFrame, docs: DataFrame, id_col: str, text: str, shingle: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar documents among ``distinct``, whose texts ``docs`` holds."""
    posted = distinct.select("id", F.explode("bands").alias("value"))
    common = posted.groupBy("value").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = saved_and_freed(posted.join(common, "value"), "minhash-members")
    used = saved(members.groupBy("id").agg(F.sum("size").alias("met")), "minhash-used")
    wanted = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).join(used, "id", "left_semi")
    sets = shingle_hashes(wanted, "id", "text", shingle).select("id", F.array_distinct("hashes").alias("hashes"))
    sets = saved_and_freed(sets, "minhash-sets")

    central = members.join(used, "id").groupBy("value").agg(F.max_by("id", F.struct("met", "id")).alias("b"))
    first = members.join(central, "value").where("id <> b").select(F.col("id").alias("a"), "b")
    roots = connected_components(_confirmed(first, sets, percent), "minhash-first-groups")
    rest = _confirmed(_remaining(_unsettled(members, roots), sets, percent), sets, percent)
    return rest.union(roots.select(F.col("node").alias("a"), F.col("root").alias("b")))


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = PERCENT
) -> DataFrame:
    """One row per document: id, n_shingles and component_id, the smallest id reachable over links.

    Two documents are linked if they share at least ``percent`` percent of their distinct shingles. Null
    and blank texts have no shingles and no links. Ids should be unique: rows that repeat one are judged
    by their own texts, and a row without an id only joins the group of an equal set. An empty table
    gives an empty result.
    """
    marked = saved(sketches(shingle_hashes(docs, id_col, text, shingle), percent), "minhash-sketches")
    key = ["n", "d1", "d2"]  # the same for equal sets, which count as one document from here on
    named = marked.where("n > 0 and id is not null")
    distinct = named.groupBy(*key).agg(F.min("id").alias("id"), F.first("bands").alias("bands"))
    distinct = saved_and_freed(distinct, "minhash-distinct")
    roots = connected_components(links(distinct, docs, id_col, text, shingle, percent), "minhash-groups")
    groups = distinct.join(roots, distinct["id"] == roots["node"], "left").select(
        *key, F.coalesce("root", "id").alias("component_id")
    )
    return marked.select("id", *key).join(groups, key, "left").select(
        "id", F.col("n").cast("bigint").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = PERCENT
) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its group; rows without an id stay."""
    groups = near_duplicate_groups(docs, id_col, text, shingle, percent)
    gone = saved(groups.where("id <> component_id").select(F.col("id").alias("_gone")).distinct(), "near-duplicates")
    return docs.join(gone, docs[id_col] == gone["_gone"], "left_anti")
