"""Streams give the batch result and resume across a restart without loss or repeats."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir
from flowsift.functions.trees import compile_bundle
from flowsift.operators import scoring
from flowsift.operators.assembly import assemble_flows
from flowsift.plans import streams
from flowsift.sources import bundle as bundles
from flowsift.sources import tables
from flowsift.streaming import detect


def test_flow_stream_equals_batch(spark):
    d = data_dir("sf0.001")
    got = sorted(tuple(r) for r in streams.detect_flow_stream(spark, d).collect())
    model = compile_bundle(bundles.bundle_from_tables(spark, d))
    batch = scoring.score_flows(tables.flow_inbox(spark, d), model, keys=["entry_id"])
    expected = sorted(tuple(r) for r in batch.collect())
    assert [r[:2] for r in got] == [r[:2] for r in expected]


def test_restart_neither_loses_nor_repeats(spark, tmp_path):
    d = data_dir("sf0.001")
    inbox = tables.flow_inbox(spark, d)
    landing = str(tmp_path / "landing")
    for part in range(3):
        inbox.where(F.col("entry_id") % 3 == part).write.parquet(f"{landing}/part={part}.tmp")
    model = compile_bundle(bundles.bundle_from_tables(spark, d))
    out, ckpt = str(tmp_path / "detections"), str(tmp_path / "checkpoint")
    # Land the first two files, run, then land the third while the job is stopped.
    src_dir = str(tmp_path / "inbox")
    import shutil

    def land(part):
        shutil.copytree(f"{landing}/part={part}.tmp", f"{src_dir}/batch{part}")

    land(0)
    land(1)
    q = detect.start_flow_detection(detect.read_inbox_stream(spark, src_dir + "/*"), model, out, ckpt)
    q.awaitTermination()
    first = spark.read.parquet(out).count()
    land(2)
    q = detect.start_flow_detection(detect.read_inbox_stream(spark, src_dir + "/*"), model, out, ckpt)
    q.awaitTermination()
    result = spark.read.parquet(out)
    assert first < inbox.count()
    assert result.count() == inbox.count()
    assert result.select("entry_id").distinct().count() == inbox.count()


def test_packet_stream_and_counts(spark):
    d = data_dir("sf0.001")
    det = streams.detect_packet_stream(spark, d)
    assert det.columns[:3] == ["packet_id", "iface", "prediction"]
    assert det.where(F.col("iface").contains("VMware") | F.col("iface").startswith("Local Area Connection*")).count() == 0
    counts = streams.running_detection_counts(spark, d).orderBy("position").collect()
    assert len(counts) == 12
    flows_n = tables.flow_inbox(spark, d).count()
    assert sum(r["n"] for r in counts) == flows_n + det.count()


def test_running_counts_survive_restart(spark, tmp_path):
    from flowsift.schema import DISPLAY_LABELS

    schema = "prediction string"
    landing = str(tmp_path / "detections")
    spark.createDataFrame([("BENIGN",), ("BENIGN",), ("Bot",)], schema).write.parquet(f"{landing}/a")
    counts_root, ckpt = str(tmp_path / "counts"), str(tmp_path / "counts_ckpt")

    def run():
        stream = spark.readStream.schema(schema).parquet(f"{landing}/*")
        detect.start_running_counts([stream], counts_root, ckpt).awaitTermination()
        return {r["label"]: r["n"] for r in detect.latest_counts(spark, counts_root).collect()}

    first = run()
    assert first["BENIGN"] == 2 and first["Bot"] == 1 and len(first) == len(DISPLAY_LABELS)
    # A batch lands while the job is stopped; the restarted job adds it to the kept counts.
    spark.createDataFrame([("Bot",), ("PortScan",), ("not a class",)], schema).write.parquet(f"{landing}/b")
    second = run()
    assert second["BENIGN"] == 2 and second["Bot"] == 2 and second["PortScan"] == 1
    assert sum(second.values()) == 5
    # Clearing restarts every count, and only later detections show.
    detect.clear_counts(spark, counts_root)
    assert sum(r["n"] for r in detect.latest_counts(spark, counts_root).collect()) == 0
    spark.createDataFrame([("Bot",)], schema).write.parquet(f"{landing}/c")
    assert {k: v for k, v in run().items() if v} == {"Bot": 1}


def test_running_counts_keep_state_of_every_part(spark, tmp_path):
    """Detections too many for Spark to broadcast their counts by itself."""
    spark.createDataFrame([("Bot",), ("BENIGN",), ("not a class",)], "prediction string").write.parquet(f"{tmp_path}/in/a")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "30"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        stream = spark.readStream.schema("prediction string").parquet(f"{tmp_path}/in/*")
        detect.start_running_counts([stream], f"{tmp_path}/counts", f"{tmp_path}/checkpoint").awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(r["n"] for r in detect.latest_counts(spark, f"{tmp_path}/counts").collect()) == 2


def test_running_counts_recover_from_a_crash_after_the_snapshot(spark, tmp_path):
    """The snapshot of the last batch is there but its commit is not, as after a crash in between."""
    landing, counts_root, ckpt = (str(tmp_path / n) for n in ("detections", "counts", "counts_ckpt"))

    def run():
        stream = spark.readStream.schema("prediction string").parquet(f"{landing}/*")
        detect.start_running_counts([stream], counts_root, ckpt).awaitTermination()
        return {r["label"]: r["n"] for r in detect.latest_counts(spark, counts_root).collect() if r["n"]}

    spark.createDataFrame([("BENIGN",), ("Bot",)], "prediction string").write.parquet(f"{landing}/a")
    assert run() == {"BENIGN": 1, "Bot": 1}
    for name in ("0", ".0.crc"):
        (tmp_path / "counts_ckpt" / "commits" / name).unlink(missing_ok=True)
    spark.createDataFrame([("Bot",)], "prediction string").write.parquet(f"{landing}/b")
    assert run() == {"BENIGN": 1, "Bot": 2}


def test_streams_read_folder_tables(spark, tmp_path):
    """A table of several files gives the rows of the same table in one file; an empty one gives none."""
    d = data_dir("sf0.001")
    for name in ("flow_inbox", "packet_frames", "bundle_labels", "bundle_scaler", "bundle_trees"):
        table = tables.read_table(spark, d, name)
        table.repartition(3).write.parquet(f"{tmp_path}/many/{name}.parquet")
        (table if name.startswith("bundle") else table.limit(0)).write.parquet(f"{tmp_path}/none/{name}.parquet")
    for job in (streams.detect_flow_stream, streams.read_packet_stream):
        assert sorted(map(str, job(spark, f"{tmp_path}/many").collect())) == sorted(map(str, job(spark, d).collect()))
        assert job(spark, f"{tmp_path}/none").count() == 0


def test_late_frames_correct_live_flows(spark, tmp_path):
    """Frames land in three files that cut across all flows, two of them before a restart."""
    d = data_dir("sf0.001")
    frames = tables.read_table(spark, d, "tap_frames")
    model = compile_bundle(bundles.bundle_from_tables(spark, d))
    root, landing = str(tmp_path / "live"), tmp_path / "landing"
    for parts in ([2, 0], [1]):
        for part in parts:
            frames.where(F.col("frame_id") % 3 == part).write.parquet(str(landing / f"part{part}"))
        stream = detect.read_file_stream(spark, f"{landing}/*", detect.TAP_SCHEMA, max_files_per_trigger=1)
        detect.start_live_flow_detection(stream, model, root, str(tmp_path / "checkpoint")).awaitTermination()
    got = detect.live_detections(spark, root)
    want = scoring.score_flows(assemble_flows(frames), model, keys=detect.FLOW_KEYS)
    assert got.columns == want.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
