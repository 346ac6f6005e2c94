"""Subnets, scanners, beacons and shared exports against plain counts over made-up rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from ipaddress import ip_address, ip_network
from itertools import combinations

from conftest import data_dir, duck, normalize
from flowsift.operators import setops, suspects
from flowsift.plans import flows

START = datetime(2024, 3, 10, 1, 40)


def test_heavy_subnets(spark):
    """Made-up attacks: one busy host, one busy /24 without a busy host, scattered sources and odd addresses."""
    rng = random.Random(3)
    sources = ["198.18.7.9"] * 150 + [f"10.1.2.{rng.randrange(256)}" for _ in range(200)]
    sources += [f"{rng.randrange(1, 250)}.{rng.randrange(9)}.0.1" for _ in range(300)] + [None, "", "1.2.3", "1.2.3.256", "::1", "1.2.3.4\n"]
    rows = [(s, "Bot") for s in sources] + [("10.1.2.3", "BENIGN")] * 50
    left, want = [ip_address(s) for s in sources[:650]], set()
    every = list(left)
    for bits in range(32, 7, -1):
        nets = {ip_network((int(a) >> (32 - bits) << (32 - bits), bits)) for a in left}
        heavy = {n: sum(a in n for a in left) for n in nets}
        heavy = {n: own for n, own in heavy.items() if own * 100 >= len(sources)}
        want |= {(str(n), sum(a in n for a in every), own) for n, own in heavy.items()}
        left = [a for a in left if not any(a in n for n in heavy)]
    table = spark.createDataFrame(rows, "src_ip string, prediction string").repartition(3)
    assert {tuple(r) for r in suspects.heavy_subnets(table).collect()} == want
    assert suspects.heavy_subnets(table.where("prediction = 'BENIGN'")).count() == 0


def test_scan_suspects(spark):
    """A made-up scanner with 3,000 targets over two days, and quiet sources whose counts are exact."""
    rng = random.Random(4)
    rows = [("scan", f"10.0.{i % 3000 // 250}.{i % 250}", 80, START + timedelta(seconds=40 * i)) for i in range(4000)]
    rows += [(rng.choice("abc"), rng.choice("xyz"), rng.choice([1, 2]), START + timedelta(hours=rng.randrange(30))) for _ in range(200)]
    rows += [(None, "x", 1, START), ("a", None, 1, START), ("a", "x", None, START), ("a", "x", 1, None)]
    true: dict[tuple, set] = {}
    for source, target, port, at in rows:
        if source and target and port and at:
            hour = at.replace(minute=0, second=0)
            for period, start in (("hour", hour), ("day", hour.replace(hour=0))):
                true.setdefault((source, period, start), set()).add((target, port))
    hours = suspects.hourly_targets(spark.createDataFrame(rows, "src_ip string, dst_ip string, dst_port int, started_at timestamp_ntz"))
    got = {tuple(r)[:3]: r["n_targets"] for r in suspects.scan_suspects(hours).collect()}
    assert got.keys() == true.keys()
    assert all(abs(got[k] - len(t)) <= len(t) / 10 for k, t in true.items())


def test_beacon_pairs(spark):
    assert flows.beacon_pairs(spark, data_dir("sf0.001")).count() > 0
    got = normalize(tuple(r) for r in flows.beacon_pairs(spark, data_dir("sf0.01")).collect())
    assert got == normalize(duck("sf0.01").sql(flows.BEACON_PAIRS_SQL).fetchall())


def test_planted_beacon(spark):
    """Invented contacts every 90 seconds, all of them twice, beside a pair that talks at random."""
    rng = random.Random(6)
    rows = [("bot", "home", START + timedelta(seconds=90 * i)) for i in range(50)] * 2
    rows += [("a", "b", START + timedelta(seconds=rng.randrange(90_000))) for _ in range(50)] + [("a", "c", START)] * 3
    table = spark.createDataFrame(rows, "src_ip string, dst_ip string, started_at timestamp_ntz")
    found = {r["src_ip"]: r for r in suspects.beacon_pairs(table).collect()}
    assert found.keys() == {"bot", "a"} and tuple(found["bot"])[2:] == (50, 90.0, 1.0)
    assert found["a"]["regular_share"] < 0.4


def test_export_overlap(spark):
    """Invented rows in which a null must not pass for its neighbour's value."""
    nan = float("nan")
    rows = [
        (1, "a", 0.0, None, "x"), (2, "b", -0.0, None, "x"), (3, "b", None, 0.0, "x"), (4, "a", nan, 1.0, None), (5, "c", nan, 1.0, None),
        (6, "a", nan, 1.0, None), (7, "b", nan, 1.0, None), (8, "c", 2.0, 2.0, "X"), (9, "a", 2.0, 2.0, "x"), (10, "d", 5.0, None, ""),
    ]
    table = spark.createDataFrame(rows, "record_id int, source_file string, u double, v double, w string")
    same = {e: {repr((0.0 if u == 0 else u, v, w)) for _, f, u, v, w in rows if f == e} for e in "abcd"}
    want = {(a, b, len(same[a] & same[b])) for a, b in combinations("abcd", 2)}
    assert {tuple(r) for r in setops.export_overlap(table).collect()} == want
