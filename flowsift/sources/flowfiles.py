"""Flow files: CSV exports and inbox files in, holdout, residual corpus, inbox and detections out.

CSV is read as strings and converted by flowsift, because export tools spell non-finite numbers in
ways Spark's double parser rejects (``inf``, ``nan``). Files in one folder may order or pad their
headers differently; a multi-file CSV scan binds columns by position, so files are grouped by their
header and each group is scanned once, then the groups are aligned by name.

Writers never delete: appends append, and tables that are replaced (the holdout) get a new numbered
version folder, the newest complete one being current.
"""

from __future__ import annotations

import csv
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsift.operators.clean import normalize_headers, strip_labels
from flowsift.schema import FEATURES, LABEL, PREDICTION, RAW_FLOW_SCHEMA
from flowsift.sources.fs import grouped_listing, hadoop_path, publish, written_by

CSV_ENCODING = "ISO-8859-1"


def write_table(df: DataFrame, path: str) -> None:
    """Write a new Parquet table; fails rather than replace an existing one."""
    df.write.mode("errorifexists").parquet(path)


# ------------------------------------------------------------------ file system helpers


def list_csv_files(spark: SparkSession, folder: str) -> list[str]:
    """``*.csv`` files directly in ``folder`` (no sub-folders), in name order."""
    fs, jpath = hadoop_path(spark, folder)
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isFile() and name.endswith(".csv") and not name.startswith((".", "_")):
            out.append(status.getPath().toString())
    return sorted(out)


def _files_by_header(spark: SparkSession, files: Sequence[str], encoding: str) -> dict[tuple[str, ...], list[str]]:
    """The files of one folder by their parsed header line; empty files are left out."""
    groups: dict[tuple[str, ...], list[str]] = {}
    if not files:
        return groups
    # Looked up once: by name, each of these takes longer than opening a file.
    jvm, fs = spark.sparkContext._jvm, hadoop_path(spark, files[0])[0]
    path_of, buffered, decoded = jvm.org.apache.hadoop.fs.Path, jvm.java.io.BufferedReader, jvm.java.io.InputStreamReader
    for path in files:
        reader = buffered(decoded(fs.open(path_of(path)), encoding))
        try:
            line = reader.readLine()
        finally:
            reader.close()
        if line is not None:
            groups.setdefault(tuple(next(csv.reader([line]))), []).append(path)
    return groups


# ------------------------------------------------------------------ value parsing


def parse_double(c: Column) -> Column:
    """A CSV cell as a double: blank is null; NaN and infinities in the usual spellings; else a
    number, or null when it is not one."""
    t = F.lower(F.trim(c))
    return (
        F.when(t.isNull() | (t == ""), F.lit(None).cast("double"))
        .when(t.isin("nan", "-nan", "+nan"), F.lit(float("nan")))
        .when(t.isin("inf", "+inf", "infinity", "+infinity"), F.lit(float("inf")))
        .when(t.isin("-inf", "-infinity"), F.lit(float("-inf")))
        .otherwise(F.trim(c).try_cast("double"))
    )


def parse_as(c: Column, dtype: T.DataType) -> Column:
    """A CSV string cell converted to ``dtype``; a cell that does not parse becomes null."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return parse_double(c)
    if isinstance(dtype, T.StringType):
        return F.when(c != "", c)
    return F.when(F.trim(c) != "", F.trim(c)).try_cast(dtype)


def _scan_group(spark: SparkSession, files: list[str], header: tuple[str, ...], encoding: str) -> DataFrame:
    names = normalize_headers(list(header))
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    reader = (
        spark.read.option("header", True)
        .option("encoding", encoding)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .schema(schema)
    )
    with grouped_listing(spark):
        return reader.csv(files).withColumn("_file", F.col("_metadata.file_name"))


# ------------------------------------------------------------------ readers


def read_flow_csvs(
    spark: SparkSession, folder: str, schema: T.StructType = RAW_FLOW_SCHEMA, encoding: str = CSV_ENCODING
) -> DataFrame:
    """Every ``*.csv`` export directly in ``folder`` as one flow table with ``schema``.

    Headers are stripped per file; files are aligned by name and a column a file lacks is null.
    ``source_file`` is the export's file name.
    """
    groups = _files_by_header(spark, list_csv_files(spark, folder), encoding)
    wanted = [f for f in schema.fields if f.name != "source_file"]
    parts = []
    for header, files in groups.items():
        raw = _scan_group(spark, files, header, encoding)
        cols = [
            (parse_as(F.col(f"`{f.name}`"), f.dataType) if f.name in raw.columns else F.lit(None).cast(f.dataType)).alias(
                f.name
            )
            for f in wanted
        ]
        parts.append(raw.select(F.col("_file").alias("source_file"), *cols))
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*[F.col(f"`{f.name}`") for f in schema.fields])


def read_flow_table(
    spark: SparkSession, folder: str, features: Sequence[str] = FEATURES, encoding: str = "UTF-8"
) -> DataFrame:
    """Inbox or holdout CSV files with the fixed feature schema and an optional ``Label`` column.

    These files are written by flowsift and its tools in UTF-8 (the raw exports, read by
    ``read_flow_csvs``, are Latin-1).

    Each file's header must name every feature exactly (any order); other columns are ignored; a
    header-only file contributes no rows. Returns (file_name, features..., label).
    """
    groups = _files_by_header(spark, list_csv_files(spark, folder), encoding)
    parts = []
    for header, files in groups.items():
        # Names must match as written; the scan knows the columns by their normalized names.
        names = dict(reversed(list(zip(header, normalize_headers(list(header)), strict=True))))
        missing = [f for f in features if f not in names]
        if missing:
            raise ValueError(f"{files[0]}: header lacks feature columns {missing}")
        raw = _scan_group(spark, files, header, encoding)
        label = F.col(f"`{names['Label']}`") if "Label" in names else F.lit(None).cast("string")
        parts.append(
            raw.select(
                F.col("_file").alias("file_name"),
                *[parse_double(F.col(f"`{names[f]}`")).alias(f) for f in features],
                F.when(label != "", label).alias(LABEL),
            )
        )
    if not parts:
        fields = [T.StructField("file_name", T.StringType())] + [T.StructField(f, T.DoubleType()) for f in features]
        return spark.createDataFrame([], T.StructType(fields + [T.StructField(LABEL, T.StringType())]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ holdout (versioned CSV)


def _versions(spark: SparkSession, root: str) -> list[int]:
    fs, jpath = hadoop_path(spark, root)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if name.startswith("version=") and name.split("=", 1)[1].isdigit():
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def write_holdout(df: DataFrame, root: str, features: Sequence[str] = FEATURES) -> str:
    """Write the holdout's features and label as CSV with a header into a new version folder.

    The new version replaces the previous one as the current holdout; earlier versions stay on disk
    untouched. No row index or label id is written. Returns the version folder.
    """
    spark = df.sparkSession
    version = (_versions(spark, root) or [0])[-1] + 1
    fs, _ = hadoop_path(spark, root)
    while fs.exists(hadoop_path(spark, f"{root.rstrip('/')}/version={version}")[1]):
        version += 1
    folder = f"{root.rstrip('/')}/version={version}"
    df.select(*[F.col(f).cast("double") for f in features], F.col(LABEL).alias("Label")).write.mode(
        "errorifexists"
    ).option("header", True).option("encoding", "UTF-8").csv(folder)
    return folder


def current_holdout_folder(spark: SparkSession, root: str) -> str:
    """The newest complete holdout version below ``root``."""
    versions = _versions(spark, root)
    if not versions:
        raise ValueError(f"no holdout written below {root}")
    return f"{root.rstrip('/')}/version={versions[-1]}"


def read_holdout(spark: SparkSession, root: str, features: Sequence[str] = FEATURES) -> DataFrame:
    """The current holdout: features and label, read back with the fixed schema."""
    return read_flow_table(spark, current_holdout_folder(spark, root), features).drop("file_name")


# ------------------------------------------------------------------ writers that append


def append_to_inbox(
    df: DataFrame,
    inbox: str,
    features: Sequence[str] = FEATURES,
    order_by: str | None = None,
    keep: Sequence[str] = (),
    fmt: str = "parquet",
) -> bool:
    """Append unlabelled rows to an inbox folder in feature order; creates the folder if needed.

    Label and prediction columns are dropped first; duplicates stay; an empty input writes nothing.
    ``keep`` names extra columns (such as a line number) written before the features. Returns
    whether anything was written.
    """
    rows = strip_labels(df).select(*keep, *[F.col(f).cast("double").alias(f) for f in features])
    if order_by is not None:
        rows = rows.sortWithinPartitions(order_by)
    if rows.isEmpty():
        return False
    writer = rows.write.mode("append")
    if fmt == "csv":
        writer.option("header", True).csv(inbox)
    else:
        writer.parquet(inbox)
    return True


def append_backlog(df: DataFrame, inbox: str, batch: str, features: Sequence[str] = FEATURES) -> int:
    """Append many batches, numbered in the column ``batch``, to a Parquet inbox one after the other.

    The same as ``append_to_inbox`` for each batch in rising order, but all rows are prepared in one job, so
    thousands of small batches take no job each. Returns the number of batches appended.
    """
    rows = strip_labels(df).where(F.col(batch).isNotNull())
    rows = rows.select(F.col(batch).alias("batch"), *[F.col(f).cast("double").alias(f) for f in features])
    run = uuid.uuid4().hex
    batches = written_by(rows, "batch", f"{inbox.rstrip('/')}-{run}")
    fs, target = hadoop_path(df.sparkSession, inbox)
    if batches:
        fs.mkdirs(target)
    for number, files in batches:
        for i, file in enumerate(files):
            if not fs.rename(file, target.suffix(f"/part-{number:09d}-{i:05d}-{run}.parquet")):
                raise OSError(f"could not append {file} to {inbox}")
    return len(batches)


def write_detections(
    scored: DataFrame, path: str, batch_id: int, keys: Sequence[str] = (), features: Sequence[str] = FEATURES
) -> bool:
    """Append the detections of one micro-batch: keys, prediction, then the unscaled features.

    A batch that is written already, by an attempt that was thought to have failed, is left as it is.
    Returns whether rows were added.
    """
    return publish(scored.select(*keys, PREDICTION, *features), path, f"batch={batch_id}")


def write_detection_backlog(
    scored: DataFrame, path: str, batch: str, keys: Sequence[str] = (), features: Sequence[str] = FEATURES
) -> int:
    """Append the detections of many micro-batches, numbered in the column ``batch``, one after the other.

    The same as ``write_detections`` for each batch in rising order, but all are computed in one job. Every
    batch appears in one step, and one that is written already is left as it is. Returns the number added.
    """
    rows = scored.where(F.col(batch).isNotNull()).select(F.col(batch).alias("batch"), *keys, PREDICTION, *features)
    fs, target = hadoop_path(scored.sparkSession, path)
    added = 0
    for number, files in written_by(rows, "batch", f"{path.rstrip('/')}/_attempts/{uuid.uuid4().hex}"):
        final = target.suffix(f"/batch={number}")
        added += not fs.exists(final) and bool(fs.rename(files[0].getParent(), final))
    return added


def read_detections(spark: SparkSession, path: str) -> DataFrame:
    """All detections that ``write_detections`` and ``write_detection_backlog`` appended."""
    with grouped_listing(spark):
        return spark.read.parquet(path).drop("batch")


def write_residual_corpus(residual: DataFrame, folder: str) -> None:
    """Write the exports minus holdout rows into a new folder, one output per source file.

    Partitioning by ``source_file`` gives each export its own sub-folder; a file whose rows were all
    removed writes nothing. The original exports are not touched.
    """
    residual.write.mode("errorifexists").partitionBy("source_file").parquet(folder)


def read_residual_corpus(spark: SparkSession, folder: str, schema: T.StructType = RAW_FLOW_SCHEMA) -> DataFrame:
    """Read a residual corpus back with the flow-export schema (no type inference)."""
    return spark.read.schema(schema).parquet(folder).select(*[f.name for f in schema.fields])


def init_inbox(spark: SparkSession, inbox: str, features: Sequence[str] = FEATURES) -> bool:
    """Create an empty inbox that already carries the 19-feature schema, unless one exists.

    Streams that read the inbox start from a new checkpoint; lines already in an existing inbox
    are never removed. Returns whether the inbox was created.
    """
    fs, jpath = hadoop_path(spark, inbox)
    if fs.exists(jpath):
        return False
    schema = T.StructType([T.StructField(f, T.DoubleType(), True) for f in features])
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(inbox)
    return True
