"""Parquet tables of a data folder: flow exports, captured frames, the inbox and model bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder; Catalyst prunes columns and pushes filters into it."""
    return spark.read.parquet(table_path(data_dir, name))


def flow_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled flow exports."""
    return read_table(spark, data_dir, "flow_records")


def packet_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The captured frames."""
    return read_table(spark, data_dir, "packet_frames")


def flow_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inbox of flows queued for scoring."""
    return read_table(spark, data_dir, "flow_inbox")
