"""Structured Streaming jobs: score the flow inbox and landed packet frames, keep running counts.

Sources are file streams with fixed schemas (no inference) and a bound on files per trigger. Sinks
are Parquet file sinks, whose commit log together with the checkpoint makes every input line land
exactly once across stops and restarts: lines sent while a job is stopped are scored when it starts
again. Each run pins the model bundle it compiled at start; a new bundle version applies after a
restart. Single packets and queued flows are scored without state; running counts keep one row per
class, and live flows keep the ids of the frames seen and a stored piece per conversation and slice.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowsift.functions.frames import decode_frames
from flowsift.functions.packets import packet_feature_columns
from flowsift.functions.trees import CompiledModel
from flowsift.operators import assembly
from flowsift.operators import packets as packet_ops
from flowsift.operators import traces
from flowsift.operators.aggregates import display_label_table
from flowsift.operators.scoring import score_flows
from flowsift.schema import DISPLAY_LABELS, FEATURES, INBOX_SCHEMA, PACKET_SCHEMA, PREDICTION
from flowsift.sources.flowfiles import write_detections
from flowsift.sources.fs import hadoop_path, publish


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema,
    fmt: str = "parquet",
    max_files_per_trigger: int = 64,
) -> DataFrame:
    """A file-stream source with a fixed schema and a bound on files per micro-batch."""
    reader = spark.readStream.format(fmt).schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(path)


def read_packet_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 64) -> DataFrame:
    """Landed packet frames as an unbounded stream; null frames pass through."""
    return read_file_stream(spark, path, PACKET_SCHEMA, "parquet", max_files_per_trigger)


def read_inbox_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 64) -> DataFrame:
    """Inbox lines as a stream with the fixed schema; any label column is ignored."""
    return read_file_stream(spark, path, INBOX_SCHEMA, "parquet", max_files_per_trigger).drop("label")


def _start(df: DataFrame, out: str, checkpoint: str, available_now: bool, interval: str, name: str | None) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start(out)


def flow_detections(inbox: DataFrame, model: CompiledModel, keys: Sequence[str] = ("entry_id",)) -> DataFrame:
    """Detections of an inbox stream or table: keys, prediction, the 19 unscaled features."""
    return score_flows(inbox, model, keys=list(keys))


def start_flow_detection(
    inbox: DataFrame,
    model: CompiledModel,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "5 seconds",
) -> StreamingQuery:
    """Score the inbox stream and append detections to ``out``; the checkpoint makes a restart
    neither lose nor repeat a line."""
    return _start(flow_detections(inbox, model), out, checkpoint, available_now, interval, None)


def start_logged_detection(
    inbox: DataFrame, model: CompiledModel, bundle_id: int, log: str, checkpoint: str, available_now: bool = True, interval: str = "5 seconds"
) -> StreamingQuery:
    """Score the inbox stream into a log that several bundles share, each in its own part.

    A batch retried after a crash is logged once. ``logged_detections`` reads the log.
    """
    part = f"{log}/bundle_id={bundle_id}"
    fs, folder = hadoop_path(inbox.sparkSession, part)
    fs.mkdirs(folder)

    def score(batch: DataFrame, epoch_id: int) -> None:
        write_detections(flow_detections(batch, model), part, epoch_id, keys=["entry_id"])

    writer = inbox.writeStream.option("checkpointLocation", checkpoint).foreachBatch(score)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def logged_detections(spark: SparkSession, log: str) -> DataFrame:
    """All detections of a shared log with the bundle that made them."""
    columns = f"entry_id bigint, {PREDICTION} string, " + ", ".join(f"{f} double" for f in FEATURES)
    return spark.read.schema(f"{columns}, bundle_id int, batch bigint").parquet(log).drop("batch")


def packet_detections(
    frames: DataFrame, model: CompiledModel, rejected_metric: str | None = "rejected_packets"
) -> DataFrame:
    """Filter interfaces, decode, drop (and count) undecodable frames, score one-packet flows.

    Returns packet_id, iface, prediction and the 19 features. With ``rejected_metric`` the number
    of rejected frames is reported in each micro-batch's observed metrics.
    """
    kept = packet_ops.filter_interfaces(frames)
    decoded = decode_frames(kept)
    if rejected_metric:
        decoded = decoded.observe(
            rejected_metric,
            F.count(F.when(~F.col("decode_ok"), 1)).alias("rejected"),
            F.count(F.lit(1)).alias("seen"),
        )
    flows = decoded.where(F.col("decode_ok")).select("packet_id", "iface", *packet_feature_columns())
    return score_flows(flows, model, keys=["packet_id", "iface"])


def start_packet_detection(
    frames: DataFrame,
    model: CompiledModel,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 second",
) -> StreamingQuery:
    """Score the packet stream and append detections to ``out``."""
    return _start(packet_detections(frames, model), out, checkpoint, available_now, interval, None)


# ---------------------------------------------------------------- live flows

TAP_SCHEMA = "frame_id bigint, captured_at timestamp_ntz, frame binary"
FLOW_KEYS = ["frame_id", "started_at", "src_ip", "src_port", "dst_ip", "dst_port"]
LIVE_DETECTIONS = (
    "talk string, frame_id bigint, started_at timestamp_ntz, src_ip string, src_port int, dst_ip string, dst_port int, "
    f"{PREDICTION} string, " + ", ".join(f"{f} double" for f in FEATURES) + ", batch bigint"
)


def start_live_flow_detection(
    frames: DataFrame, model: CompiledModel, root: str, checkpoint: str, available_now: bool = True, interval: str = "5 seconds"
) -> StreamingQuery:
    """Assemble landed frames into flows and log one detection per flow below ``root``.

    ``frames`` (see ``TAP_SCHEMA``) may land in any order and repeatedly. Every micro-batch stores its
    frames as flow pieces, then assembles and scores anew all flows of the conversations that it
    touched, so a late frame corrects what it changes; ``live_detections`` reads the newest of each.
    Both tables take one folder per batch, written once, which a batch retried after a crash finds again.
    """
    fs, out = hadoop_path(frames.sparkSession, f"{root}/detections")
    fs.mkdirs(out)

    def correct(batch: DataFrame, epoch_id: int) -> None:
        name = f"batch={epoch_id:012d}"
        publish(assembly.flow_pieces(batch), f"{root}/pieces", name)
        stored = batch.sparkSession.read.parquet(f"{root}/pieces").where(F.col("batch") <= epoch_id)
        touched = stored.where(F.col("batch") == epoch_id).select(*assembly.ENDS).distinct()
        pieces = assembly.merge_pieces(stored.join(touched, assembly.ENDS, "left_semi"))
        talk = F.to_json(F.struct(*assembly.ENDS)).alias("talk")
        flows = assembly.join_pieces(pieces).select(talk, *FLOW_KEYS, *FEATURES)
        publish(score_flows(flows, model, keys=["talk", *FLOW_KEYS]), f"{root}/detections", name)

    once = frames.select("frame_id", "captured_at", "frame").dropDuplicates(["frame_id"])
    writer = once.writeStream.option("checkpointLocation", checkpoint).foreachBatch(correct)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def live_detections(spark: SparkSession, root: str) -> DataFrame:
    """The detections that hold now: one row per flow, without those that later frames made obsolete."""
    logged = spark.read.schema(LIVE_DETECTIONS).parquet(f"{root}/detections")
    newest = logged.groupBy("talk").agg(F.max("batch").alias("batch"))
    return logged.join(newest, ["talk", "batch"]).select(*FLOW_KEYS, PREDICTION, *FEATURES)


# ---------------------------------------------------------------- silent sensors


def start_outage_reports(
    frames: DataFrame, root: str, checkpoint: str, available_now: bool = True, interval: str = "30 seconds"
) -> StreamingQuery:
    """Report sensors that fall silent, while they still are.

    The state holds the first and last capture of each sensor and slice of time, so repeated frames change
    nothing and a frame that lands however late corrects the outage it falls into. Every micro-batch
    writes the outages that hold then; ``latest_outages`` reads the newest report.
    """
    def report(batch: DataFrame, epoch_id: int) -> None:
        publish(traces.outages(batch).coalesce(1), root, f"epoch={epoch_id:012d}")

    writer = traces.activity(frames).writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(report)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def latest_outages(spark: SparkSession, root: str) -> DataFrame:
    """The outages by the newest report; none before the first micro-batch."""
    newest = _newest_folder(spark, root, "epoch")
    return spark.read.schema(traces.OUTAGES).parquet(newest) if newest else spark.createDataFrame([], traces.OUTAGES)


# ---------------------------------------------------------------- running counts


def start_running_counts(
    detections: Sequence[DataFrame],
    counts_root: str,
    checkpoint: str,
    labels: Sequence[str] = DISPLAY_LABELS,
    available_now: bool = True,
    interval: str = "5 seconds",
) -> StreamingQuery:
    """Running detections per class over one or more detection streams.

    The per-class counts are streaming state in ``checkpoint`` (at most one row per class), so they
    survive stop and restart. Every micro-batch writes a zero-filled snapshot, one row per label,
    into its own folder below ``counts_root``. A batch retried after a crash is computed again, which
    its state needs, and leaves the snapshot that exists. ``clear_counts`` restarts every count.
    """
    union = detections[0].select(PREDICTION)
    for d in detections[1:]:
        union = union.unionByName(d.select(PREDICTION))
    counts = union.groupBy(PREDICTION).count()
    label_list = list(labels)

    def write_snapshot(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        per_label = batch.select(F.col(PREDICTION).alias("label"), F.col("count").alias("_n"))
        # A broadcast reads every part of the state; another join skips parts without a listed label, and
        # the batch fails because their state was never committed.
        snapshot = display_label_table(spark, label_list).join(F.broadcast(per_label), "label", "left").select(
            "position", "label", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n")
        )
        publish(snapshot.coalesce(1), counts_root, f"epoch={epoch_id:012d}")

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write_snapshot)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


COUNTS = "position int, label string, n bigint"


def _newest_folder(spark: SparkSession, root: str, kind: str) -> str | None:
    fs, jpath = hadoop_path(spark, root)
    found = [s.getPath() for s in fs.listStatus(jpath)] if fs.exists(jpath) else []
    return max((p.toString() for p in found if p.getName().startswith(f"{kind}=")), default=None)


def _newest(spark: SparkSession, root: str, kind: str, labels: Sequence[str]) -> DataFrame:
    if folder := _newest_folder(spark, root, kind):
        return spark.read.schema(COUNTS).parquet(folder)
    return spark.createDataFrame([(i, lab, 0) for i, lab in enumerate(labels)], COUNTS)


def latest_counts(spark: SparkSession, counts_root: str, labels: Sequence[str] = DISPLAY_LABELS) -> DataFrame:
    """Detections per label since the last ``clear_counts``, by the newest snapshot; 12 rows, zero
    before the first micro-batch."""
    cleared = _newest(spark, counts_root, "cleared", labels).select("label", F.col("n").alias("_before"))
    counts = _newest(spark, counts_root, "epoch", labels).join(F.broadcast(cleared), "label", "left")
    return counts.select("position", "label", (F.col("n") - F.coalesce("_before", F.lit(0))).alias("n"))


def clear_counts(spark: SparkSession, counts_root: str, labels: Sequence[str] = DISPLAY_LABELS) -> None:
    """Restart every running count from zero, while the counting stream runs or is stopped.

    The totals so far are kept beside the snapshots and subtracted from all later ones.
    """
    publish(_newest(spark, counts_root, "epoch", labels), counts_root, f"cleared={time.time_ns():020d}")
