"""pcap files read in parts of any size."""

from __future__ import annotations

import random
import struct
from collections import Counter
from datetime import datetime, timedelta

import pytest

from flowsift.sources.captures import read_capture_files


def capture(order: str, frames: list[tuple[int, int, bytes]]) -> bytes:
    head = struct.pack(f"{order}IHHiIII", 0xA1B2C3D4, 2, 4, 0, 0, 65535, 1)
    return head + b"".join(struct.pack(f"{order}4I", s, us, len(f), len(f) + 3) + f for s, us, f in frames)


@pytest.mark.parametrize("size", [64, 700, 1 << 20])
def test_every_packet_is_read_once(spark, tmp_path, size):
    """Invented frames; some hold whole captures, whose records look like those of the file around them."""
    rng = random.Random(size)
    want = Counter()
    for i, order in enumerate("<><"):
        frames = [(rng.randrange(2**32), rng.randrange(10**6), rng.randbytes(rng.choice([0, 1, 60, 300]))) for _ in range(40 * i)]
        frames = [(s, us, capture(order, frames[:9]) if k % 7 == 3 else f) for k, (s, us, f) in enumerate(frames)] * 2
        name = f"tap {i}.pcap"
        (tmp_path / name).write_bytes(capture(order, frames))
        want.update((name, datetime(1970, 1, 1) + timedelta(seconds=s, microseconds=us), f) for s, us, f in frames)
    got = Counter((r[0], r[1], bytes(r[2])) for r in read_capture_files(spark, str(tmp_path), size).collect())
    assert got == want
