"""Helpers shared by the corpus operators: written intermediate tables and connected components."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.session import saved

Model = TypeVar("Model")
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shipped(df: DataFrame, model: Model) -> Callable[[], Model]:
    """Broadcast a model of bounded size with its code; tasks call the result to get their copy."""
    packed = df.sparkSession.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: pickle.loads(packed.value)


def slices(batches: Iterable[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Parts of at most ``rows`` rows, so that what a task derives from whole texts stays small."""
    for batch in batches:
        yield from (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def saved_and_freed(df: DataFrame, name: str) -> DataFrame:
    """``saved``, for steps that shuffle much; their shuffle files go as soon as the table is written.

    Spark otherwise keeps them while the driver's JVM holds the finished plan, so the executors' disks would
    fill with the files of every step.
    """
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, "true")
    try:
        return saved(df, name)
    finally:
        conf.set(FREE_SHUFFLES, before)


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """Components of an undirected graph given as bigint pairs (a, b); returns (node, root).

    ``root`` is the smallest node of the component; a node that no edge between two different nodes
    names is left out. Alternates two contractions until nothing changes: every node links its
    larger neighbours to its smallest one, then its smaller neighbours (and itself) to the smallest.
    Both keep components intact and the number of rounds grows with the logarithm of the path
    lengths. Each round is written to the shared folder; only a count and a checksum reach the driver.
    """
    links = saved(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), name
    )
    mark = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = saved(small.union(least.select("a", F.col("m").alias("b"))).distinct(), name)
        total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        now = links.agg(F.count(F.lit(1)), total).first()
        if now == mark:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = now
