"""File-system access through Hadoop's FileSystem API, so paths work on HDFS, S3 and local disk."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def grouped_listing(spark: SparkSession) -> Iterator[None]:
    """Tables opened in this context are listed by a few tasks per core, however many folders or files they have.

    Spark otherwise starts a task for every single path, which takes longer than reading small files.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(2 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def hadoop_path(spark: SparkSession, path: str):
    """(FileSystem, Path) for ``path`` under the session's Hadoop configuration."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def publish(df: DataFrame, root: str, name: str) -> bool:
    """Write ``df`` as the Parquet folder ``root/name`` exactly once, also when a job is retried.

    Every call computes ``df`` and writes it to a hidden folder of its own, which then takes the name in
    one step. Returns false, and changes nothing, if the name is taken already.
    """
    attempt, final = f"{root.rstrip('/')}/_attempts/{uuid.uuid4().hex}", f"{root.rstrip('/')}/{name}"
    df.write.parquet(attempt)
    fs, target = hadoop_path(df.sparkSession, final)
    return not fs.exists(target) and bool(fs.rename(hadoop_path(df.sparkSession, attempt)[1], target))


def written_by(df: DataFrame, column: str, folder: str, fmt: str = "parquet", **options: object) -> list[tuple[int, list]]:
    """Write ``df`` into a new folder in one job, apart by the whole numbers in ``column``.

    Returns each number with its files' paths, in rising order. A number's rows share one file, or several of
    equal size for Parquet, where one that holds much of the table is dealt to many tasks.
    """
    dealt = df.hint("rebalance", F.col(column)) if fmt == "parquet" else df.repartition(column)
    dealt.write.partitionBy(column).format(fmt).options(**options).save(folder)
    fs, root = hadoop_path(df.sparkSession, folder)
    parts = [s.getPath() for s in fs.listStatus(root) if s.isDirectory()]
    files = [(int(p.getName().split("=")[1]), [f.getPath() for f in fs.listStatus(p)]) for p in parts]
    return sorted(files, key=lambda part: part[0])
