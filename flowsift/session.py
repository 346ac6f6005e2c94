"""Where flowsift jobs put the files they write: under the session's checkpoint folder.

On a cluster ``spark.checkpoint.dir`` names a shared, fault-tolerant folder (HDFS, S3, ...); every
written table, stream checkpoint and reliable checkpoint of a job goes below it, in a folder that is
new for each run. A session that names no checkpoint folder (a laptop or a unit test) gets a private
local one, which is only safe because such a session runs on one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; sets a local one only when the session names none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder before running flowsift jobs")
        configured = tempfile.mkdtemp(prefix="flowsift-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path, unique to this call, below the checkpoint root (not created yet)."""
    return f"{checkpoint_root(spark).rstrip('/')}/flowsift/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table below the checkpoint root and read back.

    Cuts the lineage: later steps, and tasks rerun after a lost executor, read the files.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
