"""Streaming jobs over a data folder, run to completion with an ``availableNow`` trigger.

Each job reads its table straight from the data folder as a file stream (a table is one file or a
folder of files), writes to a fresh folder below the session's checkpoint root, and returns what the sink
holds once every available file has been processed. Long-running deployments call the
``flowsift.streaming.detect`` starters with a processing-time trigger instead.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.plans.evaluation import CURRENT_BUNDLE_SQL, current_model, walk_sql
from flowsift.plans.packets import DECODED_FRAMES_CTE, IFACE_ALLOWED_SQL, PACKET_FEATURES_SELECT
from flowsift.schema import DISPLAY_LABELS, FEATURES, PACKET_SCHEMA, PREDICTION
from flowsift.session import new_run_dir
from flowsift.sources import flowfiles
from flowsift.sources.tables import flow_inbox, table_path
from flowsift.streaming import detect


def table_glob(data_dir: str, name: str) -> str:
    """A path that a file stream takes for a table of one file as well as for a folder of files.

    A stream source wants a folder or a pattern; this pattern fits the table's own name only.
    """
    return f"{table_path(data_dir, name)[:-1]}[t]"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def read_packet_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed packet frames read as a stream, every row once; returns the landed copy."""
    run = new_run_dir(spark, "packet-landing")
    frames = detect.read_packet_stream(spark, table_glob(data_dir, "packet_frames"), max_files_per_trigger=1)
    _run(
        frames.writeStream.format("parquet")
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
        .start(f"{run}/frames")
    )
    return spark.read.schema(PACKET_SCHEMA).parquet(f"{run}/frames")


def run_flow_detection(spark: SparkSession, data_dir: str, run: str) -> str:
    """Score the inbox as a stream until all its files are processed; returns the sink folder."""
    model = current_model(spark, data_dir)
    inbox = detect.read_inbox_stream(spark, table_glob(data_dir, "flow_inbox"))
    out = f"{run}/flow_detections"
    _run(detect.start_flow_detection(inbox, model, out, f"{run}/flow_checkpoint"))
    return out


def run_packet_detection(spark: SparkSession, data_dir: str, run: str) -> str:
    """Score landed frames as a stream until all files are processed; returns the sink folder."""
    model = current_model(spark, data_dir)
    frames = detect.read_packet_stream(spark, table_glob(data_dir, "packet_frames"))
    out = f"{run}/packet_detections"
    _run(detect.start_packet_detection(frames, model, out, f"{run}/packet_checkpoint"))
    return out


def read_detections(spark: SparkSession, path: str, keys: str) -> DataFrame:
    """Detections with their key columns; a sink that no row has reached yet is an empty table."""
    return spark.read.schema(f"{keys}, {PREDICTION} string, " + ", ".join(f"{f} double" for f in FEATURES)).parquet(path)


def detect_flow_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inbox scored as a stream: entry_id, prediction, the 19 features as sent."""
    out = run_flow_detection(spark, data_dir, new_run_dir(spark, "flow-stream"))
    return read_detections(spark, out, "entry_id bigint")


def switch_bundle(spark: SparkSession, data_dir: str, at: datetime, old: int, new: int) -> DataFrame:
    """Put bundle ``new`` into service at a given time: entry_id, bundle_id and prediction of every line.

    The lines that landed before are all scored by bundle ``old`` first. Then an empty inbox takes their
    place, where later lines queue without their labels for the new bundle. Both log into one table.
    """
    run, landed = new_run_dir(spark, "bundle-switch"), flow_inbox(spark, data_dir)
    earlier = F.col("landed_at") < F.lit(at).cast("timestamp_ntz")
    for bundle_id, lines in ((old, landed.where(earlier)), (new, landed.where(~earlier))):
        inbox = f"{run}/inbox-{bundle_id}"
        flowfiles.init_inbox(spark, inbox)
        flowfiles.append_to_inbox(lines, inbox, keep=["entry_id"])
        queue, model = detect.read_inbox_stream(spark, inbox), current_model(spark, data_dir, bundle_id)
        _run(detect.start_logged_detection(queue, model, bundle_id, f"{run}/detections", f"{run}/checkpoint-{bundle_id}"))
    return detect.logged_detections(spark, f"{run}/detections").select("entry_id", "bundle_id", PREDICTION)


def detect_packet_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed frames scored as a stream: packet_id, iface, prediction, the 19 features."""
    out = run_packet_detection(spark, data_dir, new_run_dir(spark, "packet-stream"))
    return read_detections(spark, out, "packet_id bigint, iface string")


def detect_live_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tap's frames read as a stream, assembled into flows and scored: one detection per flow."""
    run = new_run_dir(spark, "live-flows")
    frames = detect.read_file_stream(spark, table_glob(data_dir, "tap_frames"), detect.TAP_SCHEMA)
    _run(detect.start_live_flow_detection(frames, current_model(spark, data_dir), run, f"{run}/checkpoint"))
    return detect.live_detections(spark, run)


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors that captured nothing for more than ten minutes, from landed frames read as a stream."""
    run = new_run_dir(spark, "sensor-outages")
    frames = detect.read_packet_stream(spark, table_glob(data_dir, "packet_frames"))
    _run(detect.start_outage_reports(frames, f"{run}/reports", f"{run}/checkpoint"))
    return detect.latest_outages(spark, f"{run}/reports")


def packet_detections_per_interface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections per capture interface and predicted class over the packet stream."""
    return detect_packet_stream(spark, data_dir).groupBy("iface", PREDICTION).agg(F.count(F.lit(1)).alias("n"))


def running_detection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running detections per class over both streams, zero-filled, after all rows are read."""
    run = new_run_dir(spark, "running-counts")
    flow_out = run_flow_detection(spark, data_dir, run)
    packet_out = run_packet_detection(spark, data_dir, run)
    streams = [
        spark.readStream.schema(f"{PREDICTION} string").parquet(path) for path in (flow_out, packet_out)
    ]
    _run(detect.start_running_counts(streams, f"{run}/counts", f"{run}/counts_checkpoint"))
    return detect.latest_counts(spark, f"{run}/counts")


def _flow_detections_sql() -> str:
    return f"""WITH RECURSIVE inp AS (SELECT entry_id AS k, {", ".join(FEATURES)} FROM flow_inbox),
{walk_sql(CURRENT_BUNDLE_SQL)}"""


SENSOR_OUTAGES_SQL = """
WITH seen AS (SELECT sensor, captured_at, lead(captured_at) OVER (PARTITION BY sensor ORDER BY captured_at) AS next
              FROM packet_frames)
SELECT sensor, captured_at AS silent_from, next AS silent_until FROM seen
WHERE coalesce(next, (SELECT max(captured_at) FROM packet_frames)) - captured_at > INTERVAL 10 MINUTE"""

READ_PACKET_STREAM_SQL = "SELECT * FROM packet_frames"

DETECT_FLOW_STREAM_SQL = _flow_detections_sql() + f"""
SELECT i.entry_id, p.prediction, {", ".join("i." + f for f in FEATURES)}
FROM flow_inbox i JOIN predicted p ON p.k = i.entry_id"""


def _running_counts_sql() -> str:
    positions = ", ".join(f"({i}, '{lab}')" for i, lab in enumerate(DISPLAY_LABELS))
    return f"""WITH RECURSIVE {DECODED_FRAMES_CTE},
feat AS (SELECT packet_id, {PACKET_FEATURES_SELECT} FROM decoded WHERE decode_ok AND {IFACE_ALLOWED_SQL}),
inp AS (SELECT 'p' || CAST(packet_id AS VARCHAR) AS k, {", ".join(FEATURES)} FROM (SELECT DISTINCT * FROM feat)
        UNION ALL SELECT 'f' || CAST(entry_id AS VARCHAR), {", ".join(FEATURES)} FROM flow_inbox),
{walk_sql(CURRENT_BUNDLE_SQL)},
det AS (SELECT p.prediction FROM feat JOIN predicted p ON p.k = 'p' || CAST(feat.packet_id AS VARCHAR)
        UNION ALL SELECT p.prediction FROM flow_inbox i JOIN predicted p ON p.k = 'f' || CAST(i.entry_id AS VARCHAR)),
pos AS (SELECT * FROM (VALUES {positions}) d(position, label))
SELECT CAST(pos.position AS INTEGER) AS position, pos.label, CAST(count(det.prediction) AS BIGINT) AS n
FROM pos LEFT JOIN det ON det.prediction = pos.label GROUP BY pos.position, pos.label"""


RUNNING_DETECTION_COUNTS_SQL = _running_counts_sql()
