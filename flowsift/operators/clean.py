"""Projections and filters that turn raw flow exports into clean labelled flows.

All of them are narrow (no shuffle) except ``clean_records``, whose de-duplication by record id is one
hash aggregation with a map-side partial step. Filters come before the de-duplication so that rows
that cleaning drops are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsift.functions.values import all_present, finite_or_null, is_floating
from flowsift.schema import CSV_FEATURE_NAMES, DISPLAY_LABELS, DISPLAY_NAMES, FEATURES, LABEL, PREDICTION


def normalize_headers(names: Sequence[str]) -> list[str]:
    """Strip white space around each column name and suffix a repeated name with .1, .2, ...

    This is how a CSV reader names the columns of one export file; it runs per file, before files
    are aligned by name, so that a padded header and a plain one end up as the same column.
    """
    seen: dict[str, int] = {}
    taken: set[str] = set()
    out: list[str] = []
    for raw in names:
        base = raw.strip()
        name = base
        if name in taken:
            k = seen.get(base, 0)
            while name in taken:
                k += 1
                name = f"{base}.{k}"
            seen[base] = k
        taken.add(name)
        out.append(name)
    return out


def with_normalized_headers(df: DataFrame) -> DataFrame:
    """Rename the columns of one export as ``normalize_headers`` does; a metadata-only change."""
    return df.toDF(*normalize_headers(df.columns))


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Turn NaN, +Infinity and -Infinity into null in every floating column, in one projection."""
    cols = [
        finite_or_null(F.col(f.name)).alias(f.name) if is_floating(f.dataType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def drop_incomplete(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a missing (null, NaN or infinite) value in any column, or only in ``subset``.

    By default every column counts, also ones the model never reads, so an export that lacks a
    column loses all of its rows.
    """
    return df.where(all_present(df, list(subset) if subset is not None else None))


def label_allowed(allowed: Sequence[str] = DISPLAY_LABELS, label_col: str = LABEL) -> Column:
    """True when the label equals one of ``allowed`` exactly; null labels are not allowed."""
    return F.coalesce(F.col(label_col).isin(list(allowed)), F.lit(False))


def filter_labels(df: DataFrame, allowed: Sequence[str] = DISPLAY_LABELS, label_col: str = LABEL) -> DataFrame:
    """Keep rows whose label is one of ``allowed``, case, white space and Unicode included.

    A plain ``IN`` list (a null label is not kept) reaches the Parquet reader as a pushed filter.
    """
    return df.where(F.col(label_col).isin(list(allowed)))


def select_features(df: DataFrame, with_label: bool = True, features: Sequence[str] = FEATURES) -> DataFrame:
    """Project the model features in model order as doubles, optionally with the label.

    A missing feature column fails at analysis time, before any data is read.
    """
    missing = [f for f in features if f not in df.columns]
    if missing:
        raise ValueError(f"flow table lacks feature columns: {missing}")
    cols = [F.col(f).cast("double").alias(f) for f in features]
    if with_label:
        cols.append(F.col(LABEL))
    return df.select(*cols)


def strip_labels(df: DataFrame) -> DataFrame:
    """Remove the label and prediction columns, when present, before rows are queued for scoring."""
    return df.drop(LABEL, PREDICTION)


def one_row_per_record(df: DataFrame) -> DataFrame:
    """Keep one row per record id. Rows sharing a record id are copies of one delivered line, so
    removing duplicate rows removes duplicate ids: a hash aggregation on the row, no sort, with
    duplicates collapsed on the map side before the shuffle."""
    return df.distinct()


def clean_records(
    raw: DataFrame, allowed: Sequence[str] = DISPLAY_LABELS, columns: Sequence[str] | None = None
) -> DataFrame:
    """Clean flow records: complete in every column, allowed label, one row per record id.

    ``columns`` (which should include ``record_id``) narrows the result before de-duplication,
    so only those columns are shuffled; the completeness test still sees every column.
    """
    kept = filter_labels(drop_incomplete(raw), allowed)
    if columns is not None:
        kept = kept.select(*columns)
    return one_row_per_record(kept)


INCOMPLETE = "incomplete"
DISALLOWED = "disallowed_label"


def cleaning_reason(df: DataFrame, allowed: Sequence[str] = DISPLAY_LABELS) -> Column:
    """Why cleaning removes a row: 'incomplete', else 'disallowed_label', else null (clean)."""
    return F.when(~all_present(df), F.lit(INCOMPLETE)).when(~label_allowed(allowed), F.lit(DISALLOWED))


def classify_records(raw: DataFrame, allowed: Sequence[str] = DISPLAY_LABELS) -> DataFrame:
    """One row per record id with a ``reason`` column: null when clean, else why it is removed."""
    deduped = one_row_per_record(raw)
    return deduped.withColumn("reason", cleaning_reason(deduped, allowed))


def quarantine_bad_rows(raw: DataFrame, allowed: Sequence[str] = DISPLAY_LABELS) -> DataFrame:
    """The records cleaning removes, each with its reason, instead of dropping them silently."""
    return (
        classify_records(raw, allowed)
        .where(F.col("reason").isNotNull())
        .select("record_id", "source_file", LABEL, "reason")
    )


def corpus_quality_report(raw: DataFrame, allowed: Sequence[str] = DISPLAY_LABELS) -> DataFrame:
    """Per export file: all rows, repeated rows, and distinct records that are incomplete,
    disallowed or clean.

    One shuffle on (source_file, record_id), with map-side partial aggregation, then a tiny
    aggregation per file; no row is shuffled twice.
    """
    flagged = raw.select(
        "source_file",
        "record_id",
        (~all_present(raw)).alias("incomplete"),
        (~label_allowed(allowed)).alias("disallowed"),
    )
    per_record = flagged.groupBy("source_file", "record_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("incomplete").alias("incomplete"),
        F.first("disallowed").alias("disallowed"),
    )
    return per_record.groupBy("source_file").agg(
        F.sum("copies").cast("bigint").alias("n_rows"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("n_repeated"),
        F.count(F.when(F.col("incomplete"), 1)).cast("bigint").alias("n_incomplete"),
        F.count(F.when(~F.col("incomplete") & F.col("disallowed"), 1)).cast("bigint").alias("n_disallowed"),
        F.count(F.when(~F.col("incomplete") & ~F.col("disallowed"), 1)).cast("bigint").alias("n_clean"),
    )


def rename_features(df: DataFrame, naming: str = "display", as_strings: bool = False) -> DataFrame:
    """Rename the 19 feature columns between flowsift names and the export or display headers.

    ``naming`` is ``"csv"`` (export headers), ``"display"`` (the detection log's shorter headers) or
    ``"columns"`` (flowsift names); the source naming is recognised per column. With
    ``as_strings`` every renamed feature becomes a string and a feature the table lacks is added
    as an empty string, as a display grid shows it.
    """
    names = {
        "columns": list(FEATURES),
        "csv": list(CSV_FEATURE_NAMES),
        "display": [DISPLAY_NAMES.get(c, c) for c in CSV_FEATURE_NAMES],
    }
    if naming not in names:
        raise ValueError(f"unknown naming {naming!r}")
    target = names[naming]
    source_of: dict[str, int] = {}
    for scheme in names.values():
        for i, n in enumerate(scheme):
            source_of.setdefault(n, i)
    present = {source_of[c]: c for c in df.columns if c in source_of}
    cols = [F.col(f"`{c}`") for c in df.columns if c not in source_of]
    for i, new in enumerate(target):
        if i in present:
            c = F.col(f"`{present[i]}`")
            cols.append((c.cast("string") if as_strings else c).alias(new))
        elif as_strings:
            cols.append(F.lit("").alias(new))
    return df.select(*cols)
