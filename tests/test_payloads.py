"""Rebuilt TCP payload against a plain walk over made-up segments."""

from __future__ import annotations

import random
import struct
from datetime import datetime, timedelta
from hashlib import sha256

from flowsift.operators.payloads import tcp_streams

START = datetime(2024, 3, 10, 1, 40)
FRAMES = "frame_id bigint, captured_at timestamp_ntz, frame binary"


def segment(port: int, seq: int, payload: bytes, syn: bool = False) -> bytes:
    """An invented Ethernet frame with an IPv4 TCP segment, padded beyond its IP length."""
    ip = struct.pack(">BBHHHBBHBBBBBBBB", 0x45, 0, 40 + len(payload), 0, 0, 64, 6, 0, 10, 0, 0, 1, 10, 0, 0, 2)
    tcp = struct.pack(">HHIIBBHHH", port, 80, seq % 2**32, 0, 0x50, 0x12 if syn else 0x10, 0, 0, 0)
    return bytes(12) + b"\x08\x00" + ip + tcp + payload + b"PAD"


def walk(frames: list[tuple]) -> set[tuple]:
    """Streams of one direction: every byte in a dictionary by its position."""
    streams, last_syn, last = [], None, 0
    for i, _, port, seq, payload, syn in sorted({f[0]: f for f in frames}.values(), key=lambda f: (f[1], f[0])):
        if not streams or (syn and last_syn != seq % 2**32):
            streams.append((i, port, {}))
        last_syn = seq % 2**32 if syn else last_syn
        last += (seq - last + 2**31) % 2**32 - 2**31
        for k, byte in enumerate(payload):
            streams[-1][2].setdefault(last + syn + k, byte)
    rows = set()
    for i, port, data in streams:
        places = sorted(data)
        gaps = sum(b > a + 1 for a, b in zip(places, places[1:]))
        digest = sha256(bytes(data[p] for p in places)).hexdigest()
        rows.add((i, "10.0.0.1", port, "10.0.0.2", 80, len(data), gaps, digest))
    return rows


def test_streams_equal_a_plain_walk(spark):
    """Segments out of order, overlapping with other bytes, repeated, with gaps, and numbers that wrap around."""
    rng = random.Random(9)
    frames, want = [], set()
    for port in range(1, 6):
        mine, base, at = [], 2**32 - 20_000, START
        for i in range(120):
            at += timedelta(seconds=rng.choice([0, 0, 1, 50]))
            syn = rng.random() < 0.08 and port > 1
            if syn and rng.random() < 0.6:
                base = rng.randrange(2**32)
            seq = base if syn else base + 1 + rng.randrange(40) * 1000
            payload = rng.randbytes(rng.choice([0, 1, 900, 1000, 1400])) if port < 5 else b""
            mine.append((port * 1000 + i, at, port, seq, payload, syn))
        want |= walk(mine)
        frames += mine + mine[::7]
    rows = [(i, at, segment(port, seq, payload, syn)) for i, at, port, seq, payload, syn in frames]
    rows += [(1, START, None), (2, START, b""), (3, START, segment(9, 1, b"x")[:40])]
    got = [tuple(r) for r in tcp_streams(spark.createDataFrame(rows, FRAMES).repartition(3)).collect()]
    assert len(got) == len(want) and set(got) == want


def test_digest_ignores_how_segments_are_cut(spark):
    """The same invented text in one piece, in small pieces backwards, and sent twice."""
    text = bytes(range(256)) * 5
    cut = [(k, text[k : k + 100]) for k in range(0, len(text), 100)]
    ways = {1: [(0, text)], 2: cut[::-1], 3: [*cut, (50, text[50:700])]}
    rows = [(port * 100 + i, START, segment(port, 7 + k, part)) for port, parts in ways.items() for i, (k, part) in enumerate(parts)]
    found = tcp_streams(spark.createDataFrame(rows, FRAMES)).collect()
    assert {(r["n_bytes"], r["n_gaps"], r["digest"]) for r in found} == {(len(text), 0, sha256(text).hexdigest())} and len(found) == 3
