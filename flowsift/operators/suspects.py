"""Finding suspicious sources: subnets that attacks come from, scanners, and hosts that call home regularly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsift.functions.times import hour_start, wall_micros
from flowsift.operators.traces import SLICE_MICROS
from flowsift.schema import BENIGN, PREDICTION
from flowsift.session import saved

OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
WIDEST = 8  # bits of the widest subnet that is reported
SKETCH_BITS = 12  # 4,096 registers: a standard error of 1.6%, and small counts are exact
PAIR = ["src_ip", "dst_ip"]
SECOND_BITS = 20  # 2^20 microseconds, about a second


def heavy_subnets(detections: DataFrame, percent: int = 1) -> DataFrame:
    """(subnet, n_flows, n_own): IPv4 subnets with at least ``percent`` percent of all attack flows of their own.

    A subnet's own flows lie in no narrower heavy subnet, so the result names the narrowest ranges worth
    blocking. Attacks from other addresses count only among all attacks. A heavy subnet holds that share in
    any case, and of each length at most 100 / ``percent`` do: only those reach the Spark driver.
    """
    octets = F.split("src_ip", r"\.")
    number = sum(F.get(octets, F.lit(i)).try_cast("bigint") * 256 ** (3 - i) for i in range(4))
    address = F.when(F.col("src_ip").rlike(rf"\A{OCTET}(\.{OCTET}){{3}}\z"), number)
    attacks = detections.where(F.col(PREDICTION) != BENIGN)
    hosts = saved(attacks.groupBy(address.alias("address")).agg(F.count(F.lit(1)).alias("n")), "attack-sources")
    total = hosts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    prefixes = hosts.where("address is not null").select("address", "n", F.explode(F.sequence(F.lit(WIDEST), F.lit(32))).alias("bits"))
    subnets = prefixes.groupBy("bits", F.expr("shiftright(address, 32 - bits)").alias("prefix")).agg(F.sum("n").alias("n"))
    heavy: list[tuple[int, int, int, int]] = []
    for bits, prefix, n in subnets.where(F.col("n") * 100 >= total * percent).orderBy(F.desc("bits")).collect():
        own = n - sum(o for b, p, _, o in heavy if p >> (b - bits) == prefix)
        if own * 100 >= total * percent:
            heavy.append((bits, prefix, n, own))
    rows = [(".".join(map(str, (p << (32 - b)).to_bytes(4))) + f"/{b}", n, own) for b, p, n, own in heavy]
    return detections.sparkSession.createDataFrame(rows, "subnet string, n_flows bigint, n_own bigint")


def hourly_targets(flows: DataFrame) -> DataFrame:
    """(src_ip, hour, targets): a mergeable sketch of the address and port pairs each source contacted.

    Flows without source, target, port or start don't count.
    """
    complete = flows.dropna(subset=["src_ip", "dst_ip", "dst_port", "started_at"])
    target = F.concat_ws(":", "dst_ip", F.col("dst_port").cast("string"))
    return complete.groupBy("src_ip", hour_start(F.col("started_at")).alias("hour")).agg(
        F.hll_sketch_agg(target, SKETCH_BITS).alias("targets")
    )


def scan_suspects(hours: DataFrame) -> DataFrame:
    """(src_ip, period, starts_at, n_targets): distinct targets per hour and per day from hourly sketches."""
    days = hours.groupBy("src_ip", F.col("hour").cast("date").cast("timestamp_ntz").alias("hour")).agg(
        F.hll_union_agg("targets").alias("targets")
    )
    both = hours.withColumn("period", F.lit("hour")).unionByName(days.withColumn("period", F.lit("day")))
    return both.select("src_ip", "period", F.col("hour").alias("starts_at"), F.hll_sketch_estimate("targets").alias("n_targets"))


def contact_gaps(flows: DataFrame) -> DataFrame:
    """(src_ip, dst_ip, gap, n): how often each time in microseconds passed between successive contacts."""
    us = wall_micros(F.col("started_at"))
    times = flows.dropna(subset=[*PAIR, "started_at"]).select(*PAIR, F.floor(us / SLICE_MICROS).alias("slice"), us.alias("us"))
    times = times.distinct()
    inside = times.withColumn("gap", F.col("us") - F.lag("us").over(Window.partitionBy(*PAIR, "slice").orderBy("us")))
    slices = times.groupBy(*PAIR, "slice").agg(F.min("us").alias("first"), F.max("us").alias("last"))
    between = slices.withColumn("gap", F.col("first") - F.lag("last").over(Window.partitionBy(*PAIR).orderBy("slice")))
    gaps = inside.select(*PAIR, "gap").union(between.select(*PAIR, "gap")).where("gap is not null")
    return gaps.groupBy(*PAIR, "gap").agg(F.count(F.lit(1)).alias("n"))


def beacon_pairs(flows: DataFrame) -> DataFrame:
    """How regularly each pair of hosts with three contacts or more talks.

    Returns src_ip, dst_ip, n_contacts, interval_s (the median gap) and regular_share, the share of gaps
    within an eighth of the median. Flows that start together are one contact. The exact median is found in
    two steps, first its second and then its microsecond: the gaps of a pair add up to the time observed, so
    they fall into few different seconds, and no task needs all gaps of a busy pair.
    """
    gaps = saved(contact_gaps(flows), "contact-gaps").withColumn("second", F.shiftright("gap", SECOND_BITS))
    seconds = gaps.groupBy(*PAIR, "second").agg(F.sum("n").alias("n"))
    totals = Window.partitionBy(*PAIR)
    seconds = seconds.withColumn("upto", F.sum("n").over(totals.orderBy("second"))).withColumn("n_gaps", F.sum("n").over(totals))
    middle = F.explode(F.array(F.expr("(n_gaps - 1) div 2"), F.expr("n_gaps div 2"))).alias("rank")  # both count from 0
    found = seconds.where("n_gaps > 1").select("*", middle).where("rank >= upto - n and rank < upto")
    found = found.select(*PAIR, "second", "n_gaps", (F.col("rank") - F.col("upto") + F.col("n")).alias("rank"))
    exact = gaps.withColumn("upto", F.sum("n").over(Window.partitionBy(*PAIR, "second").orderBy("gap")))
    exact = exact.join(found, [*PAIR, "second"]).where("rank >= upto - n and rank < upto")
    medians = exact.groupBy(*PAIR).agg(F.sum("gap").alias("twice"), F.first("n_gaps").alias("n_gaps"))
    regular = F.sum(F.when(F.abs(2 * F.col("gap") - F.col("twice")) * 8 <= F.col("twice"), F.col("n")).otherwise(0))
    # A busy pair's gaps are split by adaptive execution; its median is a single row.
    return gaps.join(medians, PAIR).groupBy(*PAIR, "n_gaps", "twice").agg(regular.alias("regular")).select(
        *PAIR, (F.col("n_gaps") + 1).alias("n_contacts"), (F.col("twice") / 2e6).alias("interval_s"),
        (F.col("regular") / F.col("n_gaps")).alias("regular_share"),
    )
