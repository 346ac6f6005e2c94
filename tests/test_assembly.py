"""Flow assembly against a packet-by-packet version in plain Python."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Observation

from conftest import data_dir, duck
from flowsift.plans import packets
from flowsift.schema import FEATURES


def parse(frame: bytes | None):
    """(protocol, source end, target end, header bytes, payload bytes, TCP flags) or None."""
    if frame is None or len(frame) < 14:
        return None
    at = 12
    while frame[at : at + 2] in (b"\x81\x00", b"\x88\xa8") and at < 20:
        at += 4
    kind, ip = frame[at : at + 2], frame[at + 2 :]
    if kind == b"\x08\x00" and len(ip) >= 20 and ip[0] >> 4 == 4:
        head = (ip[0] & 15) * 4
        if head < 20 or len(ip) < head or int.from_bytes(ip[6:8]) & 0x1FFF:
            return None
        protocol, size = ip[9], int.from_bytes(ip[2:4]) - head
        ends = [".".join(map(str, ip[a : a + 4])) for a in (12, 16)]
    elif kind == b"\x86\xdd" and len(ip) >= 40:
        protocol, head, size = ip[6], 40, int.from_bytes(ip[4:6])
        for _ in range(4):
            if protocol in (0, 43, 60):
                if len(ip) < head + 2 or len(ip) < head + (ip[head + 1] + 1) * 8:
                    return None
                protocol, step = ip[head], (ip[head + 1] + 1) * 8
                head, size = head + step, size - step
        ends = [ip[a : a + 16].hex() for a in (8, 24)]
    else:
        return None
    body = ip[head:]
    if protocol == 6 and len(body) >= 14 and len(body) >= (body[12] >> 4) * 4:
        own, flags = (body[12] >> 4) * 4, body[13]
    elif protocol == 17 and len(body) >= 8:
        own, flags = 8, 0
    else:
        return None
    a, b = (ends[0], int.from_bytes(body[:2])), (ends[1], int.from_bytes(body[2:4]))
    return protocol, a, b, own, max(0, size - own), flags


def test_flows_match_a_plain_version(spark):
    rows = duck("sf0.001").sql("SELECT DISTINCT frame_id, captured_at, frame FROM tap_frames").fetchall()
    talks, loose = defaultdict(list), 0
    for frame_id, at, frame in rows:
        if p := parse(frame):
            talks[p[0], *sorted(p[1:3])].append((at, frame_id, p))
        else:
            loose += 1
    want = {}
    for talk in talks.values():
        flow = []
        for packet in [*sorted(talk), None]:
            if flow and (packet is None or (packet[0] - flow[-1][0]).total_seconds() > 120):
                at, frame_id, (protocol, a, b, *_) = flow[0]
                us = round((flow[-1][0] - at).total_seconds() * 1e6)
                f = {"protocol": protocol, "flow_duration": us}
                for way, end in (("fwd", a), ("bwd", b)):
                    own = [p for _, _, p in flow if (p[1] == end if a != b else way == "fwd")]
                    size = [p[4] for p in own] or [0]
                    f |= {f"{way}_packets": len(own), f"{way}_len_max": max(size), f"{way}_len_min": min(size),
                          f"{way}_len_mean": sum(size) / len(size), f"{way}_header_len": sum(p[3] for p in own)}
                total = sum(p[4] for _, _, p in flow)
                f |= {"bytes_per_s": total * 1e6 / us if us else math.inf if total else math.nan,
                      "packets_per_s": len(flow) * 1e6 / us if us else math.inf, "packet_len_mean": total / len(flow)}
                for name, bit in (("syn_count", 2), ("ack_count", 16), ("psh_count", 8), ("rst_count", 4)):
                    f[name] = int(any(p[5] & bit for _, _, p in flow))
                want[frame_id] = (at, *a, *b, *(round(float(f[x]), 6) for x in FEATURES))
                flow = []
            flow.append(packet)
    seen = Observation("loose")
    got = {r[0]: (*r[1:6], *(round(x, 6) for x in r[6:])) for r in packets.assemble_flows(spark, data_dir("sf0.001"), seen).collect()}
    assert got.keys() == want.keys()
    assert [k for k in want if str(got[k]) != str(want[k])] == []
    assert seen.get["unassigned"] == loose > 0
