"""Rolling single attack detections up into incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsift.functions.times import wall_micros
from flowsift.schema import PREDICTION
from flowsift.session import saved

QUIET_SECONDS = 600


def attack_incidents(attacks: DataFrame, quiet_seconds: int = QUIET_SECONDS) -> DataFrame:
    """One row per incident: a run of flows on one host and class without a pause above ``quiet_seconds``.

    ``attacks`` has dst_ip, src_ip, started_at and prediction. A null host is a host of its own; flows
    without a time form one incident per host and class. Flows that start in the same slice of
    ``quiet_seconds`` always belong together, so a host under attack by a large share of all flows is
    first reduced to its sources per slice, and only slices are put in order.
    """
    us = wall_micros(F.col("started_at"))
    per_source = attacks.groupBy("dst_ip", PREDICTION, F.floor(us / (quiet_seconds * 1_000_000)).alias("slice"), "src_ip").agg(
        F.min("started_at").alias("first_at"), F.max("started_at").alias("last_at"), F.count(F.lit(1)).alias("n_flows")
    )
    per_source = saved(per_source, "attacks")
    host = ["dst_ip", PREDICTION]
    slices = per_source.groupBy(*host, "slice").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    by_time = Window.partitionBy(*host, F.isnull("slice")).orderBy("slice")
    pause = wall_micros(F.col("first_at")) - wall_micros(F.lag("last_at").over(by_time))
    opens = F.when(pause > quiet_seconds * 1_000_000, 1).otherwise(0)
    runs = slices.withColumn("opens", opens).select(
        *[F.col(c).alias(f"_{c}") for c in (*host, "slice")],
        F.sum("opens").over(by_time.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*host, "slice")]
    sources = per_source.join(runs, same).groupBy(*host, F.isnull("slice").alias("untimed"), "run", "src_ip").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("n_flows").alias("n_flows")
    )
    return sources.groupBy(*host, "untimed", "run").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("n_flows").alias("n_flows"),
        F.count("src_ip").alias("n_sources"),
    ).drop("untimed", "run")


def flows_during_incidents(incidents: DataFrame, flows: DataFrame, slice_seconds: int = QUIET_SECONDS) -> DataFrame:
    """All flows from or to an attacked host that overlap one of its incidents, each once per incident.

    ``flows`` has record_id, src_ip, dst_ip, started_at and flow_duration, each flow once; a duration that
    is missing, infinite or negative counts as 0. Incidents without a host or times, and flows without a
    start, have no rows. A flow either starts during an incident, or an incident starts during the flow; each case is a
    join on host and slice of time in which only one side, the longer one, is listed under several slices.
    """
    piece = lambda at: F.floor(at / (slice_seconds * 1_000_000))
    cases = incidents.where("dst_ip is not null and first_at is not null").select(
        F.col("dst_ip").alias("host"), PREDICTION, "first_at", "last_at",
        wall_micros(F.col("first_at")).alias("opens"), wall_micros(F.col("last_at")).alias("closes"),
    )
    lasts = F.when((F.col("flow_duration") > 0) & (F.col("flow_duration") < float("inf")), F.col("flow_duration"))
    ends = F.explode(F.array_distinct(F.array("src_ip", "dst_ip"))).alias("host")
    start = wall_micros(F.col("started_at"))
    spans = flows.where("started_at is not null").select(
        "record_id", ends, start.alias("start"),
        (start + F.least(F.coalesce(lasts, F.lit(0.0)), F.lit(1e15)).cast("bigint")).alias("end"),
    ).where("host is not null")
    key = ["host", "slice"]
    during = spans.withColumn("slice", piece(F.col("start"))).join(
        cases.withColumn("slice", F.explode(F.sequence(piece(F.col("opens")), piece(F.col("closes"))))), key
    ).where("start between opens and closes")
    # No flow needs slices after the start of the last incident, which bounds those of a flow that seems endless.
    last = cases.agg(F.max("opens").alias("last"))  # a single row
    reach = spans.crossJoin(F.broadcast(last)).withColumn("reach", F.least("end", "last")).where("start < reach")
    before = reach.withColumn("slice", F.explode(F.sequence(piece(F.col("start")), piece(F.col("reach"))))).join(
        cases.withColumn("slice", piece(F.col("opens"))), key
    ).where("start < opens and opens <= end")
    columns = [F.col("host").alias("dst_ip"), PREDICTION, "first_at", "last_at", "record_id"]
    return during.select(*columns).union(before.select(*columns))
