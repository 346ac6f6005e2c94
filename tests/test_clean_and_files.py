"""Cleaning rules, header normalization and the CSV readers and writers (inputs made up here)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from flowsift.operators import clean
from flowsift.schema import FEATURES
from flowsift.sources import flowfiles


def test_normalize_headers():
    assert clean.normalize_headers([" Label", "x", "Label\t", "Label"]) == ["Label", "x", "Label.1", "Label.2"]
    assert clean.normalize_headers(["A b ", "a b"]) == ["A b", "a b"]


def test_nullify_and_drop(spark):
    df = spark.createDataFrame(
        [(1, 1.0, "a"), (2, float("nan"), "a"), (3, float("inf"), "a"), (4, float("-inf"), "a"), (5, None, "a"), (6, 2.0, None)],
        "id long, x double, s string",
    )
    assert [r["x"] for r in clean.nullify_non_finite(df).orderBy("id").collect()] == [1.0, None, None, None, None, 2.0]
    assert [r["id"] for r in clean.drop_incomplete(df).collect()] == [1]
    assert sorted(r["id"] for r in clean.drop_incomplete(df, subset=["s"]).collect()) == [1, 2, 3, 4, 5]


def test_filter_labels_exact(spark):
    df = spark.createDataFrame([("BENIGN",), ("benign",), ("DoS Hulk ",), ("Web Attack – XSS",), (None,)], "label string")
    assert [r[0] for r in clean.filter_labels(df).collect()] == ["BENIGN"]


def test_select_features_missing_column(spark):
    df = spark.createDataFrame([(1.0,)], "protocol double")
    with pytest.raises(ValueError):
        clean.select_features(df)


def _write(path, text, encoding="utf-8"):
    with open(path, "w", encoding=encoding, newline="") as fh:
        fh.write(text)


def test_read_flow_csvs(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    # Two made-up exports with different column order and header padding.
    _write(folder / "a.csv", " Label,Flow Duration ,x\nBENIGN,1.5,inf\nWeb Attack \x96 XSS,NaN,2\n", "latin-1")
    _write(folder / "b.csv", "x,Label,Flow Duration,Label\n-Infinity,Bot,,dup\n,,,\n")
    _write(folder / "notes.txt", "not a table\n")
    _write(folder / "c.csv", "Label,Flow Duration,x\n")
    from pyspark.sql import types as T

    schema = T.StructType(
        [T.StructField("source_file", T.StringType()), T.StructField("Label", T.StringType()),
         T.StructField("Flow Duration", T.DoubleType()), T.StructField("x", T.DoubleType()), T.StructField("Label.1", T.StringType())]
    )
    rows = sorted((tuple(r) for r in flowfiles.read_flow_csvs(spark, str(folder), schema).collect()), key=repr)
    import math

    assert len(rows) == 4
    a = [r for r in rows if r[0] == "a.csv"]
    assert a[0][1] == "BENIGN" and a[0][2] == 1.5 and math.isinf(a[0][3])
    assert a[1][1] == "Web Attack \x96 XSS" and math.isnan(a[1][2])
    b = [r for r in rows if r[0] == "b.csv"]
    assert ("b.csv", "Bot", None, float("-inf"), "dup") in b
    assert ("b.csv", None, None, None, None) in b


def test_read_flow_table(spark, tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    header = ",".join(reversed(FEATURES))
    _write(folder / "one.csv", header + ",Label,extra\n" + ",".join(["1"] * 19) + ",BENIGN,zz\n")
    _write(folder / "two.csv", ",".join(FEATURES) + "\n" + ",".join(["2"] * 18) + ",inf\n")
    _write(folder / "empty.csv", ",".join(FEATURES) + "\n")
    _write(folder / "three.csv", ",".join(FEATURES) + ",Label\n" + ",".join(["3"] * 19) + ",Web Attack – XSS\n")
    rows = {r["file_name"]: r for r in flowfiles.read_flow_table(spark, str(folder)).collect()}
    assert rows["one.csv"]["label"] == "BENIGN" and rows["one.csv"]["protocol"] == 1.0
    assert rows["two.csv"]["label"] is None and rows["two.csv"]["packet_len_mean"] == float("inf")
    assert rows["three.csv"]["label"] == "Web Attack – XSS"
    assert len(rows) == 3
    bad = tmp_path / "bad"
    bad.mkdir()
    _write(bad / "x.csv", "protocol\n1\n")
    with pytest.raises(ValueError):
        flowfiles.read_flow_table(spark, str(bad))


def test_holdout_versions(spark, tmp_path):
    root = str(tmp_path / "holdout")
    df = spark.createDataFrame([tuple([1.0] * 19) + ("BENIGN",)], ", ".join(f"{f} double" for f in FEATURES) + ", label string")
    first = flowfiles.write_holdout(df, root)
    second = flowfiles.write_holdout(df.union(df), root)
    assert first != second and os.path.isdir(first.replace("file:", ""))
    back = flowfiles.read_holdout(spark, root)
    assert back.count() == 2 and back.columns == [*FEATURES, "label"]


def test_append_to_inbox(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    df = spark.createDataFrame([tuple([1.0] * 19) + ("BENIGN", "x")], ", ".join(f"{f} double" for f in FEATURES) + ", label string, prediction string")
    assert not flowfiles.append_to_inbox(df.limit(0), inbox)
    assert not os.path.exists(inbox)
    assert flowfiles.append_to_inbox(df, inbox)
    assert flowfiles.append_to_inbox(df, inbox)
    back = spark.read.parquet(inbox)
    assert back.count() == 2 and back.columns == list(FEATURES)


def test_backlogs_take_no_job_per_batch(spark, tmp_path):
    """Made-up batches: all are appended, in order and once, in a few jobs."""
    columns = ", ".join(f"{f} double" for f in FEATURES) + ", label string, prediction string, nr int"
    df = spark.createDataFrame([tuple([float(i)] * 19) + ("BENIGN", "Bot", i % 40) for i in range(120)], columns)
    inbox, log = str(tmp_path / "inbox"), str(tmp_path / "log")
    assert flowfiles.append_backlog(df.limit(0), inbox, "nr") == 0 and not os.path.exists(inbox)
    spark.sparkContext.setJobGroup("backlog", "appends")
    assert flowfiles.append_backlog(df, inbox, "nr") == 40 and flowfiles.append_backlog(df, inbox, "nr") == 40
    assert flowfiles.write_detections(df.where("nr = 3"), log, 3)
    assert flowfiles.write_detection_backlog(df, log, "nr") == 39 and flowfiles.write_detection_backlog(df, log, "nr") == 0
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("backlog")) < 20
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    back, logged = spark.read.parquet(inbox), spark.read.parquet(log)
    assert back.columns == list(FEATURES) and sorted(r[0] for r in back.collect()) == [i // 2 for i in range(240)]
    assert logged.columns == ["prediction", *FEATURES, "batch"] and logged.where("protocol % 40 = batch").count() == 120


def test_rename_features(spark):
    df = spark.createDataFrame([(1.0, 2.0, "BENIGN")], "protocol double, bwd_packets double, label string")
    shown = clean.rename_features(df, "display", as_strings=True)
    assert "Total Bwd Packets" in shown.columns and "Protocol" in shown.columns
    row = shown.first()
    assert row["Total Bwd Packets"] == "2.0" and row["Flow Duration"] == "" and row["label"] == "BENIGN"
    back = clean.rename_features(clean.rename_features(df, "csv"), "columns")
    assert set(back.columns) == {"protocol", "bwd_packets", "label"}


def test_init_inbox(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    assert flowfiles.init_inbox(spark, inbox)
    assert not flowfiles.init_inbox(spark, inbox)
    back = spark.read.parquet(inbox)
    assert back.count() == 0 and back.columns == list(FEATURES)


def test_headers_of_written_tables_match_exactly(spark, tmp_path):
    from flowsift.sources import flowfiles

    def read(name, header):
        (tmp_path / name).mkdir()
        (tmp_path / name / "part.csv").write_text(header + "\n" + ",".join(["1"] * len(header.split(","))) + "\n")
        return flowfiles.read_flow_table(spark, str(tmp_path / name))

    import pytest

    assert read("exact", ",".join(FEATURES) + ",Label").first()["label"] == "1"
    assert read("other", ",".join(FEATURES) + ",label").first()["label"] is None
    with pytest.raises(ValueError, match="lacks feature columns"):
        read("padded", ", ".join(FEATURES))


def test_detections_of_a_retried_batch_are_kept_once(spark, tmp_path):
    from flowsift.sources import flowfiles

    scored = spark.createDataFrame([("Bot", *[1.0] * 19)], "prediction string, " + ", ".join(f"{f} double" for f in FEATURES))
    out = str(tmp_path / "detections")
    assert flowfiles.write_detections(scored, out, 0)
    assert not flowfiles.write_detections(scored, out, 0)
    assert flowfiles.write_detections(scored, out, 1)
    assert spark.read.parquet(out).count() == 2


def test_rejected_packets_can_be_read(spark):
    from pyspark.sql import Observation

    from flowsift.plans import packets

    seen = Observation("rejected")
    kept = packets.drop_failed_packets(spark, data_dir("sf0.001"), seen).collect()
    total = packets.decode_failure_report(spark, data_dir("sf0.001")).agg({"n_packets": "sum", "n_failed": "sum"}).first()
    assert seen.get["rejected"] == total["sum(n_failed)"] > 0
    assert len(kept) == total["sum(n_packets)"] - total["sum(n_failed)"]


def test_many_detection_batches_are_listed_by_few_tasks(spark, tmp_path):
    """Made-up detections in 60 batches: Spark lists the log with a bounded number of tasks, not one per batch."""
    columns = [F.col("id").cast("double").alias(f) for f in FEATURES]
    scored = spark.range(120).select((F.col("id") % 60).cast("int").alias("batch"), F.lit("BENIGN").alias("prediction"), *columns)
    log = str(tmp_path / "log")
    assert flowfiles.write_detection_backlog(scored, log, "batch") == 60
    spark.sparkContext.setJobGroup("listing", "listing")
    found = flowfiles.read_detections(spark, log)
    status = spark.sparkContext.statusTracker()
    stages = [status.getStageInfo(s) for j in status.getJobIdsForGroup("listing") for s in status.getJobInfo(j).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert stages and max(s.numTasks for s in stages) <= 2 * spark.sparkContext.defaultParallelism
    assert found.columns == ["prediction", *FEATURES] and found.count() == 120
