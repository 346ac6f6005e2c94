"""Frame decoding and packet features on hand-built frames (made up for the test)."""

from __future__ import annotations

import struct

import pytest

from flowsift.functions.frames import decode_frames
from flowsift.functions.packets import packet_feature_columns


def eth(ethertype: int, vlan: int = 0) -> bytes:
    head = b"\x00\x11\x22\x33\x44\x55" + b"\x66\x77\x88\x99\xaa\xbb"
    for _ in range(vlan):
        head += struct.pack("!HH", 0x8100, 10)
    return head + struct.pack("!H", ethertype)


def ipv4(proto: int, payload: bytes, options: bytes = b"", frag_offset: int = 0) -> bytes:
    ihl = (20 + len(options)) // 4
    total = 20 + len(options) + len(payload)
    return (
        struct.pack("!BBHHHBBH4s4s", 0x40 | ihl, 0, total, 1, frag_offset, 64, proto, 0, b"\x0a\x00\x00\x01", b"\x0a\x00\x00\x02")
        + options
        + payload
    )


def ipv6(next_header: int, payload: bytes) -> bytes:
    return struct.pack("!IHBB", 6 << 28, len(payload), next_header, 64) + b"\x20\x01" + b"\x00" * 14 + b"\x20\x01" + b"\x00" * 14 + payload


def tcp(flags: int, payload: bytes = b"") -> bytes:
    return struct.pack("!HHIIBBHHH", 1234, 80, 1, 0, 5 << 4, flags, 1024, 0, 0) + payload


SYN, ACK, PSH, RST = 0x02, 0x10, 0x08, 0x04

# (frame, protocol, frame length, (syn, ack, psh, rst), fwd_header_len)
GOLDEN = [
    (eth(0x0800) + ipv4(6, tcp(SYN)), 6, 54, (1, 0, 0, 0), 40),
    (eth(0x0800) + ipv4(6, tcp(PSH | ACK, b"x" * 100)), 6, 154, (0, 1, 1, 0), 140),
    (eth(0x0800) + ipv4(6, tcp(SYN | ACK), options=b"\x01\x01\x01\x01"), 6, 58, (1, 1, 0, 0), 44),
    (eth(0x0800) + ipv4(6, tcp(ACK)) + b"\x00" * 6, 6, 60, (0, 1, 0, 0), 46),
    (eth(0x0800, vlan=1) + ipv4(6, tcp(SYN)), 6, 58, (1, 0, 0, 0), 40),
    (eth(0x0800) + ipv4(17, b"\x00" * 8 + b"u" * 12), 17, 54, (0, 0, 0, 0), 40),
    (eth(0x0800) + ipv4(6, b"d" * 24, frag_offset=3), 6, 58, (0, 0, 0, 0), 44),
    (eth(0x86DD) + ipv6(6, tcp(RST | ACK)), 6, 74, (0, 1, 0, 1), 0),
    (eth(0x86DD) + ipv6(0, bytes([6, 0]) + b"\x00" * 6 + tcp(SYN)), 0, 82, (1, 0, 0, 0), 0),
    (eth(0x0806) + b"\x00" * 28, 0, 42, (0, 0, 0, 0), 0),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(i, bytearray(f)) for i, (f, *_rest) in enumerate(GOLDEN)]
    rows += [(100, bytearray(b"\x00" * 10)), (101, None), (102, bytearray((eth(0x0800) + ipv4(6, tcp(SYN)))[:40]))]
    df = spark.createDataFrame(rows, "packet_id long, frame binary")
    return {r["packet_id"]: r for r in decode_frames(df).select("*", *packet_feature_columns()).collect()}


def test_golden_frames(decoded):
    for i, (frame, proto, length, flags, header_len) in enumerate(GOLDEN):
        r = decoded[i]
        assert r["decode_ok"], i
        assert r["frame_len"] == length == len(frame), i
        assert r["protocol"] == proto, i
        assert (r["syn_count"], r["ack_count"], r["psh_count"], r["rst_count"]) == flags, i
        assert r["fwd_header_len"] == header_len, i
        assert r["fwd_len_max"] == r["fwd_len_min"] == r["fwd_len_mean"] == r["packet_len_mean"] == length
        assert (r["flow_duration"], r["fwd_packets"], r["bwd_packets"], r["bytes_per_s"]) == (0, 1, 0, 0)


def test_bad_frames_do_not_decode(decoded):
    for pid in (100, 101, 102):
        r = decoded[pid]
        assert not r["decode_ok"]
        assert r["ip_version"] is None and r["ip_proto"] is None and r["tcp_flags"] is None
    assert decoded[101]["frame_len"] is None
    assert decoded[100]["frame_len"] == 10


def test_random_bytes_never_fail(spark):
    import random

    rnd = random.Random(7)
    rows = [(i, bytearray(rnd.getrandbits(8) for _ in range(rnd.randint(0, 120)))) for i in range(300)]
    df = spark.createDataFrame(rows, "packet_id long, frame binary")
    out = decode_frames(df).collect()
    assert len(out) == 300
    for r in out:
        if not r["decode_ok"]:
            assert r["ip_proto"] is None and r["tcp_flags"] is None


def test_ipv6_version_fields(decoded):
    assert decoded[7]["ip_version"] == 6 and decoded[7]["ip_len"] == 60
    assert decoded[0]["ip_version"] == 4 and decoded[0]["ip_len"] == 40
    assert decoded[9]["ip_version"] is None
    assert decoded[6]["tcp_flags"] is None
