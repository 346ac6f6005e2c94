"""Exact de-duplication with a split for heavy hitters.

A Misra-Gries style frequent-items sketch names the digests that may hold a large share of the rows.
Their exact group sizes and winners, a table of bounded size, are broadcast, so copies of a hot text
are settled where they are read; every other digest takes an ordinary shuffle, in which no group is
large any more. Built-in functions only.

Equal texts are those with the same SHA-256 of their UTF-8 bytes; a null text counts as empty. Of
equal texts the row with the largest id stays. Rows without an id lose against any row with one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsift.session import saved


HEAVY = 256  # digests broadcast at most
TRACKED = 8192  # counters of the sketch: any digest above 1/TRACKED of the rows or so is found


def text_digest(text: str = "text") -> Column:
    """SHA-256 of the text as 32 bytes; null counts as the empty text."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256))


def heavy_winners(digests: DataFrame) -> DataFrame:
    """At most ``HEAVY`` frequent digests of a table (id, digest) with exact winner and group size."""
    top = digests.agg(F.expr(f"approx_top_k(hex(digest), {HEAVY}, {TRACKED})").alias("top"))
    names = top.select(F.inline("top")).where("count > 1").select(F.unhex("item").alias("digest"))
    exact = digests.join(F.broadcast(names), "digest").groupBy("digest")
    return exact.agg(F.max("id").alias("heavy_id"), F.count(F.lit(1)).alias("heavy_n"))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, keep_id, group_size, kept and the text's digest (binary).

    An empty table gives an empty result. Rows that repeat one id and text are marked alike.
    """
    digests = saved(docs.select(F.col(id_col).alias("id"), text_digest(text).alias("digest")), "text-digests")
    heavy = saved(heavy_winners(digests), "heavy-digests")
    tagged = digests.join(F.broadcast(heavy), "digest", "left")
    group = Window.partitionBy("digest")
    hot = tagged.where("heavy_n is not null").select("id", "digest", "heavy_id", "heavy_n")
    rest = tagged.where("heavy_n is null").select(
        "id", "digest", F.max("id").over(group).alias("heavy_id"), F.count(F.lit(1)).over(group).alias("heavy_n")
    )
    return hot.union(rest).select(
        "id",
        F.col("heavy_id").alias("keep_id"),
        F.col("heavy_n").alias("group_size"),
        F.col("id").eqNullSafe(F.col("heavy_id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; exactly one row per distinct text.

    Copies of a heavy digest other than its winner go before the shuffle. Repeated rows (same id,
    same text) leave one row. Columns keep their names and order, whatever they are called.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), text_digest(text).alias("digest"))
    heavy = saved(heavy_winners(saved(rows.select("id", "digest"), "text-digests")), "heavy-digests")
    loses = F.col("heavy_id").isNotNull() & (F.col("id").isNull() | (F.col("id") < F.col("heavy_id")))
    left = rows.join(F.broadcast(heavy), "digest", "left").where(~loses)
    first = F.row_number().over(Window.partitionBy("digest").orderBy(F.col("id").desc_nulls_last()))
    return left.select("row", first.alias("place")).where("place = 1").select("row.*")
