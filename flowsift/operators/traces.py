"""Following hosts and sensors through time: silent sensors, attacks in stages, and earlier contacts.

Each job first works within slices of time, which spread a busy host's rows over many tasks, and then puts
only the slices in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsift.functions.times import wall_micros
from flowsift.schema import BENIGN, PREDICTION

SILENT_SECONDS = 600
SLICE_MICROS = 60_000_000
OUTAGES = "sensor string, silent_from timestamp_ntz, silent_until timestamp_ntz"
STAGES = (("PortScan",), ("FTP-Patator", "SSH-Patator"), ("Infiltration",))  # predictions that make up each stage


def activity(frames: DataFrame, silent_seconds: int = SILENT_SECONDS) -> DataFrame:
    """First and last capture per sensor and slice of time; no gap within a slice is an outage."""
    part = F.floor(wall_micros(F.col("captured_at")) / (silent_seconds * 1_000_000)).alias("slice")
    return frames.groupBy("sensor", part).agg(F.min("captured_at").alias("first"), F.max("captured_at").alias("last"))


def outages(slices: DataFrame, silent_seconds: int = SILENT_SECONDS) -> DataFrame:
    """(sensor, silent_from, silent_until): gaps above ``silent_seconds`` between captures of a sensor.

    A sensor silent for so long before the latest capture of all has one more gap, which is still open.
    """
    latest = slices.agg(F.max("last").alias("latest"))  # a single row
    following = F.lead("first").over(Window.partitionBy("sensor").orderBy("slice"))
    gaps = slices.withColumn("silent_until", following).crossJoin(F.broadcast(latest))
    length = wall_micros(F.coalesce("silent_until", "latest")) - wall_micros(F.col("last"))
    return gaps.where(length > silent_seconds * 1_000_000).select("sensor", F.col("last").alias("silent_from"), "silent_until")


def attack_stages(detections: DataFrame) -> DataFrame:
    """(dst_ip, scanned_at, guessed_at, infiltrated_at): attacks on a host in three stages, one after the other.

    A host waits for one stage after the other and starts anew after the last; flows that start together
    take it one stage further at most. What a slice of time does depends only on the stage that the host
    waits for when it begins, so all three cases are worked out per slice and then chained.
    """
    bits = [F.when(F.col(PREDICTION).isin(*names), F.lit(1 << i)) for i, names in enumerate(STAGES)]
    staged = detections.select("dst_ip", "started_at", F.coalesce(*bits).alias("bit"))
    instants = staged.where("bit is not null and dst_ip is not null and started_at is not null")
    instants = instants.groupBy("dst_ip", "started_at").agg(F.bit_or("bit").alias("mask"))
    instants = instants.withColumn("slice", F.floor(wall_micros(F.col("started_at")) / SLICE_MICROS))
    by_time = Window.partitionBy("dst_ip", "slice").orderBy("started_at")
    # One or two stages that go on and on, such as a long scan, take the host no further after two instants.
    same = [F.lag("mask", i).over(by_time).eqNullSafe(F.col("mask")) for i in (1, 2)]
    instants = instants.withColumn("idle", same[0] & same[1] & (F.col("mask") < 7)).where("not idle")
    none = F.array().cast("array<timestamp_ntz>")

    def passed(waiting: int) -> Column:
        """Times at which the host moves on in this slice if it waits for stage ``waiting`` at its start."""
        def step(times: Column, instant: Column) -> Column:
            wanted = F.element_at(F.array(F.lit(1), F.lit(2), F.lit(4)), (F.size(times) + waiting) % 3 + 1)
            moves = instant["mask"].bitwiseAND(wanted) != 0
            return F.when(moves, F.concat(times, F.array(instant["started_at"]))).otherwise(times)

        return F.aggregate("instants", none, step)

    slices = instants.groupBy("dst_ip", "slice").agg(F.array_sort(F.collect_list(F.struct("started_at", "mask"))).alias("instants"))
    slices = slices.select("dst_ip", "slice", F.array(*[passed(i) for i in range(3)]).alias("cases"))
    hosts = slices.groupBy("dst_ip").agg(F.array_sort(F.collect_list(F.struct("slice", "cases"))).alias("slices"))
    chain = F.aggregate("slices", none, lambda times, s: F.concat(times, F.element_at(s["cases"], F.size(times) % 3 + 1)))
    hosts = hosts.select("dst_ip", chain.alias("times")).where(F.size("times") > 0)
    names = ("scanned_at", "guessed_at", "infiltrated_at")
    rounds = F.transform(
        F.sequence(F.lit(0), F.floor((F.size("times") - 1) / 3).cast("int")),
        lambda i: F.struct(*[F.get(F.col("times"), i * 3 + k).alias(name) for k, name in enumerate(names)]),
    )
    return hosts.select("dst_ip", F.inline(rounds))


def _with_other(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Replace ``other`` by the latest contact so far whose host differs from that of ``latest``.

    Each row has its own latest contact and, in ``other``, its latest one to another host, if any.
    """
    by_time = Window.partitionBy(*keys).orderBy(order)
    before = F.lag("latest").over(by_time)
    changed = rows.withColumn("other", F.coalesce("other", F.when(before["dst_ip"] != F.col("latest.dst_ip"), before)))
    so_far = by_time.rowsBetween(Window.unboundedPreceding, 0)
    return changed.withColumn("other", F.last("other", ignorenulls=True).over(so_far))


def preceding_contacts(detections: DataFrame) -> DataFrame:
    """For every attack the latest earlier flow of its source to another host (ties: the largest record_id).

    ``detections`` has record_id, src_ip, dst_ip, started_at and prediction, each flow once. Returns
    record_id, previous_record_id, previous_dst_ip and previous_at, null where there is none. Two contacts
    with different hosts are all that a slice of time has to hand on: one of them always differs from
    the host an attack is aimed at.
    """
    us = wall_micros(F.col("started_at"))
    contact = F.struct(us.alias("us"), "record_id", "dst_ip", "started_at")
    attack = F.col(PREDICTION) != BENIGN
    complete = F.col("src_ip").isNotNull() & F.col("dst_ip").isNotNull() & F.col("started_at").isNotNull()
    flows = detections.where(complete).select(
        "src_ip", F.floor(us / SLICE_MICROS).alias("slice"), us.alias("us"), "record_id", "dst_ip", attack.alias("attack"),
        contact.alias("contact"),
    )
    slot = ["src_ip", "slice"]
    per_host = flows.groupBy(*slot, "us", "dst_ip").agg(F.max("contact").alias("contact"))
    place = F.row_number().over(Window.partitionBy(*slot, "us").orderBy(F.desc("contact")))
    instants = per_host.withColumn("place", place).where("place <= 2").groupBy(*slot, "us").agg(
        F.max("contact").alias("latest"), F.max(F.when(F.col("place") == 2, F.col("contact"))).alias("other")
    )
    instants = _with_other(instants, slot, "us")
    ends = instants.groupBy(*slot).agg(F.max_by(F.struct("latest", "other"), "us").alias("end")).select(*slot, "end.*")
    handed = F.lag(F.struct("latest", "other")).over(Window.partitionBy("src_ip").orderBy("slice"))
    ends = _with_other(ends, ["src_ip"], "slice").select(*slot, handed.alias("earlier"))

    # Within a slice, an attack sees the contacts of earlier instants only: it comes before those of its own.
    known = instants.select(*slot, "us", F.lit(1).alias("turn"), F.struct("latest", "other").alias("known"))
    asked = flows.where("attack").select(*slot, "us", F.lit(0).alias("turn"), "record_id", "dst_ip")
    events = known.unionByName(asked, allowMissingColumns=True)
    before = Window.partitionBy(*slot).orderBy("us", "turn").rowsBetween(Window.unboundedPreceding, -1)
    events = events.withColumn("here", F.last("known", ignorenulls=True).over(before)).where("turn = 0").join(ends, slot)
    elsewhere = lambda c: F.when(F.col(f"{c}.latest.dst_ip") != F.col("dst_ip"), F.col(f"{c}.latest"))
    found = F.coalesce(elsewhere("here"), F.col("here.other"), elsewhere("earlier"), F.col("earlier.other"))
    traced = events.select("record_id", found.alias("previous")).select(
        "record_id", F.col("previous.record_id").alias("previous_record_id"), F.col("previous.dst_ip").alias("previous_dst_ip"),
        F.col("previous.started_at").alias("previous_at"),
    )
    return traced.unionByName(detections.where(attack & ~complete).select("record_id"), allowMissingColumns=True)
