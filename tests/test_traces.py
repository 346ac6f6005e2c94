"""Silent sensors, staged attacks and earlier contacts against plain walks over made-up rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from flowsift.functions.times import hour_start, wall_micros
from flowsift.operators import assembly, incidents, traces
from flowsift.streaming import detect

START = datetime(2024, 3, 10, 1, 40)  # twenty minutes before the clocks change in New York
FLOWS = "record_id bigint, src_ip string, dst_ip string, started_at timestamp_ntz, prediction string"


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def made_up_flows() -> list[tuple]:
    """Invented detections; one source and one target hold half the rows, and many start together."""
    rng = random.Random(5)
    labels = ["BENIGN", "PortScan", "PortScan", "PortScan", "FTP-Patator", "SSH-Patator", "Infiltration", "Bot"]
    hosts = ["a", "b", "c", None]
    rows = []
    for i in range(500):
        source, target = ("a" if rng.random() < 0.5 else rng.choice(hosts) for _ in range(2))
        at = START + timedelta(seconds=rng.randrange(400) * 7, microseconds=rng.choice([0, 1]))
        rows.append((i, source, target, at if rng.random() < 0.97 else None, rng.choice(labels)))
    return rows


def test_preceding_contacts_and_stages(spark, zone):
    flows = made_up_flows()
    table = spark.createDataFrame(flows, FLOWS).repartition(3)
    want = set()
    for i, source, target, at, label in flows:
        if label != "BENIGN":
            ok = source and target and at
            earlier = [f for f in flows if ok and f[1] == source and f[2] not in (None, target) and f[3] and f[3] < at]
            best = max(earlier, key=lambda f: (f[3], f[0]), default=(None,) * 5)
            want.add((i, best[0], best[2], best[3]))
    assert {tuple(r) for r in traces.preceding_contacts(table).collect()} == want

    stages = set()
    for host in "abc":
        times: list[datetime] = []
        for at in sorted({f[3] for f in flows if f[2] == host and f[3]}):
            if {f[4] for f in flows if f[2:4] == (host, at)} & set(traces.STAGES[len(times) % 3]):
                times.append(at)
        stages |= {(host, *(times[i : i + 3] + [None] * 2)[:3]) for i in range(0, len(times), 3)}
    assert {tuple(r) for r in traces.attack_stages(table).collect()} == stages


def test_flows_during_incidents(spark):
    """Made-up flows of all lengths around incidents of all lengths, some of them only touching."""
    rng = random.Random(8)
    length = [None, -1.0, 0.0, float("nan"), float("inf"), 6e7, 1.2e9, 9e9, 1e300]
    at = lambda: START + timedelta(minutes=rng.randrange(400))
    flows = [(i, rng.choice("abc"), rng.choice("abc"), at() if i % 9 else None, rng.choice(length)) for i in range(200)]
    hosts = [(rng.choice("ab"), str(i), at(), rng.choice([0, 1, 5, 200])) for i in range(12)]
    found = [(h, p, t, t + timedelta(minutes=m)) for h, p, t, m in hosts] + [(None, "x", START, START), ("a", "y", None, None)]

    def end(start: datetime, micros: float | None) -> datetime:
        usable = micros is not None and 0 < micros < float("inf")
        return start + timedelta(microseconds=min(micros, 1e15)) if usable else start

    want = {
        (h, p, a, b, i) for h, p, a, b in found for i, s, d, t, m in flows
        if h and a and t and h in (s, d) and t <= b and end(t, m) >= a
    }
    table = spark.createDataFrame(flows, "record_id int, src_ip string, dst_ip string, started_at timestamp_ntz, flow_duration double")
    cases = spark.createDataFrame(found, "dst_ip string, prediction string, first_at timestamp_ntz, last_at timestamp_ntz")
    got = [tuple(r) for r in incidents.flows_during_incidents(cases, table).collect()]
    assert len(got) == len(want) and set(got) == want


def test_outage_reports_survive_late_frames_and_a_restart(spark, zone, tmp_path):
    """Frames land in three parts; the last part falls into an outage that was reported before."""
    minutes = {"x": [[0, 5, 40], [41, 41], [15, 25]], "y": [[0], [1, 12], []]}
    for part in range(3):
        rows = [(1, s, "eth", START + timedelta(minutes=m), "f", None) for s, parts in minutes.items() for m in parts[part]]
        frames = spark.createDataFrame(rows, detect.PACKET_SCHEMA)
        frames.write.mode("append").parquet(f"{tmp_path}/frames")
        stream = detect.read_packet_stream(spark, f"{tmp_path}/frames", max_files_per_trigger=1)
        detect.start_outage_reports(stream, f"{tmp_path}/reports", f"{tmp_path}/checkpoint").awaitTermination()
        landed, want = {s: sorted(m for p in parts[: part + 1] for m in p) for s, parts in minutes.items()}, set()
        latest = max(map(max, landed.values()))
        for sensor, seen in landed.items():
            gaps = [(a, b) for a, b in zip(seen, [*seen[1:], None]) if (latest if b is None else b) - a > 10]
            want |= {(sensor, START + timedelta(minutes=a), None if b is None else START + timedelta(minutes=b)) for a, b in gaps}
        assert {tuple(r) for r in detect.latest_outages(spark, f"{tmp_path}/reports").collect()} == want


def test_pauses_across_a_clock_change(spark, zone):
    """01:59:30 and 03:00:10 are an hour apart, whatever the session's zone does in between."""
    times = [datetime(2024, 3, 10, 1, 59, 30), datetime(2024, 3, 10, 2, 30, 0, 5), datetime(2024, 3, 10, 3, 0, 10)]
    table = spark.createDataFrame([(t,) for t in times], "at timestamp_ntz")
    got = table.select("at", wall_micros(F.col("at")), hour_start(F.col("at"))).collect()
    assert {tuple(r) for r in got} == {
        (t, (t - datetime(1970, 1, 1)) // timedelta(microseconds=1), t.replace(minute=0, second=0, microsecond=0)) for t in times
    }
    attacks = spark.createDataFrame([("h", "s", times[0], "Bot"), ("h", "s", times[2], "Bot")], "dst_ip string, src_ip string, started_at timestamp_ntz, prediction string")
    assert incidents.attack_incidents(attacks).count() == 2
    udp = bytes(12) + b"\x08\x00" + bytes([0x45, 0, 0, 28, 0, 0, 0, 0, 64, 17, 0, 0, 10, 0, 0, 1, 10, 0, 0, 2, 0, 1, 0, 2, 0, 8, 0, 0])
    frames = spark.createDataFrame([(i, t, udp) for i, t in enumerate((times[0], times[2]))], "frame_id int, captured_at timestamp_ntz, frame binary")
    assert assembly.assemble_flows(frames).count() == 2
