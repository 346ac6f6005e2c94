"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import duckdb
import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


def data_dir(scale: str) -> str:
    """A scale folder (sf0.001, sf0.01, sf0.1) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from pyspark.sql import SparkSession

    ckpt = tmp_path_factory.mktemp("checkpoints")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("flowsift-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(ckpt))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per Parquet table of a scale folder."""
    con = duckdb.connect()
    folder = data_dir(scale)
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            con.sql(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{folder}/{name}'")
    return con


def normalize(rows) -> list[tuple]:
    """Rows as sortable tuples with doubles rounded to 6 places (NaN as None)."""
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, float):
                v = None if v != v else round(v, 6)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)
