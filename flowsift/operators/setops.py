"""Unions of flow tables, by column name and ordered by batch, and the rows that exports share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsift.operators.ids import with_global_position


def merge_flow_tables(parts: Sequence[DataFrame], columns: Sequence[str] | None = None) -> DataFrame:
    """Union all by column name; a column absent from a part is null there, duplicates stay.

    With ``columns`` the result has exactly those columns in that order.
    """
    if not parts:
        raise ValueError("nothing to merge")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    if columns is not None:
        for c in columns:
            if c not in out.columns:
                raise ValueError(f"no part has column {c!r}")
        out = out.select(*columns)
    return out


def append_batches(df: DataFrame, batch_col: str, order_col: str) -> DataFrame:
    """Ordered union of batches: ``batch_no`` (0-based, batches in ``batch_col`` order) and ``seq``
    (1-based position over batch, then ``order_col``); a selection added twice appears twice."""
    # Batch numbers are positions among the distinct batch names, numbered without a global window;
    # the number of batches grows with the inbox, so the name table is joined, not broadcast.
    batches = df.select(batch_col).distinct()
    numbered = with_global_position(batches, [batch_col], name="batch_no").withColumn(
        "batch_no", F.col("batch_no").cast("int")
    )
    with_no = df.join(numbered, batch_col)
    return with_global_position(with_no, ["batch_no", order_col], name="seq", start=1)


def export_overlap(flows: DataFrame, export_col: str = "source_file", id_col: str = "record_id") -> DataFrame:
    """(export_a, export_b, n_shared): distinct flows that each two exports have in common, 0 included.

    Flows are the same if all columns but the export and the id are; null equals null, NaN equals NaN and
    0.0 equals -0.0. Rows meet by a 128-bit fingerprint, so their columns are never shuffled. Flows are
    counted per set of exports first: only these few sets are taken apart into pairs.
    """
    columns = sorted(set(flows.columns) - {export_col, id_col})
    # Spark's hash passes over nulls, so each value is preceded by whether it is one.
    marked = [part for c in columns for part in (F.col(c).isNull(), F.col(c))]
    prints = flows.select(export_col, F.xxhash64(*marked).alias("h1"), F.xxhash64(F.lit(1), *marked[::-1]).alias("h2"))
    exports = F.collect_set(export_col).alias("exports")  # at most one entry per export
    sets = prints.groupBy("h1", "h2").agg(exports).where(F.size("exports") > 1)
    sets = sets.groupBy(F.array_sort("exports").alias("exports")).agg(F.count(F.lit(1)).alias("n"))
    every = flows.agg(exports).select("exports", F.lit(0).cast("bigint").alias("n"))

    def with_later(export: Column) -> Column:
        return F.transform(F.filter("exports", lambda e: e > export), lambda e: F.struct(export.alias("export_a"), e.alias("export_b")))

    pairs = sets.union(every).select("n", F.inline(F.flatten(F.transform("exports", with_later))))
    return pairs.groupBy("export_a", "export_b").agg(F.sum("n").alias("n_shared"))
