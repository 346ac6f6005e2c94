"""Model bundles: the boosted trees, the feature scaler and the label vocabulary, versioned.

A bundle is three small tables. In a data folder they are ``bundle_labels``, ``bundle_scaler`` and
``bundle_trees``, with a ``bundle_id`` column holding every version side by side. ``save_bundle``
writes one version per folder (``version=N``) and never touches an existing one; ``load_bundle``
reads the newest version unless asked for another. A running scorer pins one version; a new one
applies when the scorer restarts.
"""

from __future__ import annotations

import datetime as _dt
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.sources.tables import read_table
from flowsift.sources.fs import hadoop_path

LABEL_COLUMNS = ("class_id", "label")
SCALER_COLUMNS = ("feature_idx", "feature", "mean", "scale")
TREE_COLUMNS = (
    "tree_round",
    "class_id",
    "node_id",
    "feature_idx",
    "threshold",
    "left_id",
    "right_id",
    "default_left",
    "leaf",
)


@dataclass(frozen=True)
class Bundle:
    """One version of a model: label vocabulary, scaler statistics and tree nodes."""

    labels: DataFrame
    scaler: DataFrame
    trees: DataFrame
    version: int | None = None


def _typed(labels: DataFrame, scaler: DataFrame, trees: DataFrame, version: int | None) -> Bundle:
    return Bundle(
        labels=labels.select(F.col("class_id").cast("int"), F.col("label").cast("string")),
        scaler=scaler.select(
            F.col("feature_idx").cast("int"),
            F.col("feature").cast("string"),
            F.col("mean").cast("double"),
            F.col("scale").cast("double"),
        ),
        trees=trees.select(
            F.col("tree_round").cast("int"),
            F.col("class_id").cast("int"),
            F.col("node_id").cast("int"),
            F.col("feature_idx").cast("int"),
            F.col("threshold").cast("double"),
            F.col("left_id").cast("int"),
            F.col("right_id").cast("int"),
            F.col("default_left").cast("boolean"),
            F.col("leaf").cast("double"),
        ),
        version=version,
    )


def current_bundle_id(spark: SparkSession, data_dir: str) -> int:
    """The newest bundle version of a data folder (the largest bundle_id)."""
    row = read_table(spark, data_dir, "bundle_labels").agg(F.max("bundle_id")).first()
    if row is None or row[0] is None:
        raise ValueError(f"no model bundle in {data_dir}")
    return int(row[0])


def bundle_from_tables(spark: SparkSession, data_dir: str, bundle_id: int | None = None) -> Bundle:
    """One version of the bundle tables of a data folder; the newest by default."""
    bid = current_bundle_id(spark, data_dir) if bundle_id is None else int(bundle_id)

    def part(name: str, cols: tuple[str, ...]) -> DataFrame:
        return read_table(spark, data_dir, name).where(F.col("bundle_id") == F.lit(bid)).select(*cols)

    return _typed(
        part("bundle_labels", LABEL_COLUMNS),
        part("bundle_scaler", SCALER_COLUMNS),
        part("bundle_trees", TREE_COLUMNS),
        bid,
    )


def list_versions(spark: SparkSession, root: str) -> list[int]:
    """Bundle versions saved below ``root``, oldest first."""
    fs, jpath = hadoop_path(spark, root)
    if not fs.exists(jpath):
        return []
    versions = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            tail = name.split("=", 1)[1]
            if tail.isdigit() and fs.exists(status.getPath().suffix("/_COMPLETE")):
                versions.append(int(tail))
    return sorted(versions)


def save_bundle(bundle: Bundle, root: str, metadata: dict | None = None) -> int:
    """Write ``bundle`` as a new version below ``root`` and return its number.

    Each table is written once into ``root/version=N`` with mode ``errorifexists``; an earlier
    version is never overwritten. A ``_COMPLETE`` marker, written last, makes the version visible.
    """
    spark = bundle.labels.sparkSession
    fs, _ = hadoop_path(spark, root)
    version = (list_versions(spark, root) or [0])[-1] + 1
    while fs.exists(hadoop_path(spark, f"{root.rstrip('/')}/version={version}")[1]):
        version += 1
    folder = f"{root.rstrip('/')}/version={version}"
    bundle.labels.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/labels")
    bundle.scaler.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/scaler")
    bundle.trees.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/trees")
    meta = {
        "version": version,
        "source_version": bundle.version,
        "saved_at": _dt.datetime.now(_dt.UTC).isoformat(),
        **(metadata or {}),
    }
    spark.createDataFrame([(json.dumps(meta, sort_keys=True),)], "metadata string").coalesce(1).write.mode(
        "errorifexists"
    ).text(f"{folder}/metadata")
    out = fs.create(hadoop_path(spark, f"{folder}/_COMPLETE")[1], False)
    out.close()
    return version


def load_bundle(spark: SparkSession, root: str, version: int | None = None) -> Bundle:
    """Read a saved bundle version; the newest complete one by default."""
    versions = list_versions(spark, root)
    if not versions:
        raise ValueError(f"no saved bundle below {root}")
    v = versions[-1] if version is None else int(version)
    if v not in versions:
        raise ValueError(f"bundle version {v} not found below {root}; have {versions}")
    folder = f"{root.rstrip('/')}/version={v}"
    return _typed(
        spark.read.parquet(f"{folder}/labels"),
        spark.read.parquet(f"{folder}/scaler"),
        spark.read.parquet(f"{folder}/trees"),
        v,
    )
