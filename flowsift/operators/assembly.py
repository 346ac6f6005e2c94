"""Assembling captured packets into bidirectional flows.

A flow is a run of packets between the same two ends, either way round, with no pause above the idle
timeout. Packets of the same two ends within one slice of time as long as the timeout always belong
together, so a plain aggregation first reduces them to one piece per slice; a tunnel that never rests may
hold a large share of all packets. Only pieces are put in order and joined to flows. A piece keeps its
sums apart by direction until the flow's first packet tells which direction is forward, and pieces of
one slice add up, so they may come from packets that arrive at different times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from flowsift.functions.frames import decode_frames
from flowsift.functions.packets import TCP_FLAG_BITS
from flowsift.functions.times import wall_micros
from flowsift.schema import FEATURES

IDLE_SECONDS = 120
ENDS = ["transport", "low", "high"]
SUMS = {f"{way}_{kind}": kind for way in ("up", "down") for kind in ("n", "max", "min", "sum", "header")}


def _merged() -> list[Column]:
    """The aggregates that make one piece of several."""
    combine = {"max": F.max, "min": F.min}
    sums = [combine.get(kind, F.sum)(name).alias(name) for name, kind in SUMS.items()]
    return [F.min("first").alias("first"), F.max("last").alias("last"), F.bit_or("flags").alias("flags"), *sums]


def flow_pieces(frames: DataFrame, idle_seconds: int = IDLE_SECONDS, unassigned: Observation | None = None) -> DataFrame:
    """One row per pair of ends and slice of time; each row of ``frames`` counts.

    Frames without a whole TCP or UDP header belong to no flow; ``unassigned`` observes their number.
    """
    packets = decode_frames(frames.select("frame_id", "captured_at", "frame"), transport=True)
    belongs = F.col("decode_ok") & F.col("transport").isNotNull()
    # Counted whether or not a caller asks: the filter stays above the count, so that the optimizer does
    # not copy the decoder's nested expressions into it, which takes far longer than the job.
    packets = packets.observe(unassigned or Observation(), F.count_if(~belongs).alias("unassigned"))
    source, target = (F.struct(F.col(f"{e}_ip").alias("ip"), F.col(f"{e}_port").alias("port")) for e in ("src", "dst"))
    us = wall_micros(F.col("captured_at"))
    packets = packets.where(belongs).select(
        "transport", F.least(source, target).alias("low"), F.greatest(source, target).alias("high"), us.alias("us"),
        F.struct(us.alias("us"), "frame_id", "captured_at", (source <= target).alias("up")).alias("first"),
        (source <= target).alias("up"), "header_len", "payload_len", F.coalesce("tcp_flags", F.lit(0)).alias("flags"),
    )

    def one_way(name: str, up: Column) -> list[Column]:
        size = F.when(up, F.col("payload_len"))
        return [
            F.count(size).alias(f"{name}_n"), F.max(size).alias(f"{name}_max"), F.min(size).alias(f"{name}_min"),
            F.sum(size).alias(f"{name}_sum"), F.sum(F.when(up, F.col("header_len"))).alias(f"{name}_header"),
        ]

    return packets.groupBy(*ENDS, F.floor(F.col("us") / (idle_seconds * 1_000_000)).alias("slice")).agg(
        F.min("first").alias("first"), F.max("us").alias("last"), F.bit_or("flags").alias("flags"),
        *one_way("up", F.col("up")), *one_way("down", ~F.col("up")),
    )


def merge_pieces(pieces: DataFrame) -> DataFrame:
    """One piece per pair of ends and slice from those of several sets of frames."""
    return pieces.groupBy(*ENDS, "slice").agg(*_merged())


def join_pieces(pieces: DataFrame, idle_seconds: int = IDLE_SECONDS) -> DataFrame:
    """Flows from pieces, with the columns of ``assemble_flows`` after the two ends."""
    by_time = Window.partitionBy(*ENDS).orderBy("slice")
    opens = F.when(F.col("first.us") - F.lag("last").over(by_time) > idle_seconds * 1_000_000, 1).otherwise(0)
    run = F.sum("opens").over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    flows = pieces.withColumn("opens", opens).withColumn("run", run).groupBy(*ENDS, "run").agg(*_merged())

    up = F.col("first.up")
    side = lambda way, kind: F.coalesce(
        F.when(up == F.lit(way == "fwd"), F.col(f"up_{kind}")).otherwise(F.col(f"down_{kind}")), F.lit(0)
    ).cast("double")
    duration = (F.col("last") - F.col("first.us")).cast("double")
    count, total = side("fwd", "n") + side("bwd", "n"), side("fwd", "sum") + side("bwd", "sum")

    def rate(amount: Column) -> Column:
        still = F.when(amount == 0, F.lit(float("nan"))).otherwise(F.lit(float("inf")))
        return F.when(duration == 0, still).otherwise(amount * 1e6 / F.nullif(duration, F.lit(0.0)))

    features = {
        "protocol": F.col("transport").cast("double"), "flow_duration": duration, "bytes_per_s": rate(total),
        "packets_per_s": rate(count), "packet_len_mean": total / count,
    }
    for way in ("fwd", "bwd"):
        packets_, bytes_ = side(way, "n"), side(way, "sum")
        features |= {
            f"{way}_packets": packets_, f"{way}_len_max": side(way, "max"), f"{way}_len_min": side(way, "min"),
            f"{way}_len_mean": F.coalesce(bytes_ / F.nullif(packets_, F.lit(0.0)), F.lit(0.0)),
            f"{way}_header_len": side(way, "header"),
        }
    for name, mask in TCP_FLAG_BITS.items():
        features[name] = (F.col("flags").bitwiseAND(mask) != 0).cast("double")
    here, there = F.when(up, F.col("low")).otherwise(F.col("high")), F.when(up, F.col("high")).otherwise(F.col("low"))
    return flows.select(
        *ENDS, F.col("first.frame_id").alias("frame_id"), F.col("first.captured_at").alias("started_at"),
        here["ip"].alias("src_ip"), here["port"].alias("src_port"),
        there["ip"].alias("dst_ip"), there["port"].alias("dst_port"),
        *[features[f].alias(f) for f in FEATURES],
    )


def assemble_flows(
    frames: DataFrame, idle_seconds: int = IDLE_SECONDS, unassigned: Observation | None = None
) -> DataFrame:
    """One row per flow: its first frame's id, time and ends, and the 19 model features.

    ``frames`` has frame_id, captured_at and frame; rows that repeat a frame_id count once. Lengths are
    payload bytes. Frames without a whole TCP or UDP header belong to no flow; pass an ``Observation`` to
    read their number from its ``get["unassigned"]`` after the result has been computed.
    """
    pieces = flow_pieces(frames.dropDuplicates(["frame_id"]), idle_seconds, unassigned)
    return join_pieces(pieces, idle_seconds).drop(*ENDS)
