"""Reading packet captures saved as pcap files, one large file by many tasks.

Records follow one another without marks, so a task that starts within a file can only guess where the next
one begins. Every range of a file therefore reports its guess and where its last record ends. Going through
the ranges of a file from its header on, a guess that differs from the end of the range before is wrong, and
that range is walked again from the right place. Only then are the frames read.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.session import saved

RANGE_BYTES = 32 << 20
HEADER, RECORD = 24, 16  # bytes of the file's header and of each record's
MICROS = 0xA1B2C3D4  # the first four bytes of a file with times in microseconds
LONGEST = 1 << 18  # bytes of a frame that a guess still believes
LIKELY = 4  # records in a row that make a guess
FRAMES = "capture_file string, captured_at timestamp_ntz, frame binary"


class Capture:
    """One pcap file, read by position."""

    def __init__(self, path: str):
        system, inner = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", quote(path, safe="/:@")))
        self.file, self.path = system.open_input_file(inner), path
        magic = self.file.read_at(4, 0)
        self.order = next((o for o in "<>" if magic == struct.pack(f"{o}I", MICROS)), None)
        if self.order is None:
            raise ValueError(f"not a pcap file with times in microseconds: {path}")
        self.size = self.file.size()

    def records(self, at: int, end: int) -> Iterator[tuple[int, int, int, bytes]]:
        """(place after the record, seconds, microseconds, frame) of the records that start in [at, end).

        A last record that the file doesn't hold in full is left out.
        """
        origin, data = at, self.file.read_at(max(0, end - at) + RECORD, at)
        while at < end and at + RECORD <= self.size:
            seconds, micros, length, _ = struct.unpack_from(f"{self.order}4I", data, at - origin)
            place, at = at + RECORD, at + RECORD + length
            if at > self.size:
                return
            inside = at <= origin + len(data)
            yield at, seconds, micros, data[place - origin : at - origin] if inside else self.file.read_at(length, place)

    def after(self, at: int, end: int) -> int:
        """Where the first record beyond ``end`` begins, given that one begins at ``at``."""
        for following, *_ in self.records(at, end):
            at = following
        return at

    def guess(self, start: int, end: int) -> int:
        """The first place from ``start`` on that looks like the start of several records; -1 if none does."""
        data = self.file.read_at(end - start + LIKELY * RECORD, start)
        for first in range(end - start):
            at = first
            for _ in range(LIKELY):
                if at + RECORD > len(data):
                    break
                _, micros, length, sent = struct.unpack_from(f"{self.order}4I", data, at)
                if micros >= 1_000_000 or length > min(sent, LONGEST):
                    at = -1
                    break
                at += RECORD + length
            if at >= 0:
                return start + first
        return -1


def capture_ranges(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """(path, begin, stop): parts of every file below ``folder`` that start exactly at a record."""
    files = spark.read.format("binaryFile").load(folder).select("path", "length").where(F.col("length") > HEADER)
    start = F.explode(F.sequence(F.lit(HEADER), F.col("length") - 1, F.lit(range_bytes))).alias("start")
    ranges = files.select("path", "length", start).withColumn("stop", F.least(F.col("start") + range_bytes, "length"))

    def look(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = []
            for path, start, stop in part[["path", "start", "stop"]].itertuples(index=False):
                capture = Capture(path)
                begin = HEADER if start == HEADER else capture.guess(start, stop)
                found.append((path, start, stop, begin, capture.after(begin, stop) if begin >= 0 else -1))
            yield pd.DataFrame(found, columns=["path", "start", "stop", "begin", "after"])

    def settle(ranges_: pd.DataFrame) -> pd.DataFrame:
        """The true start of each range of one file; a range has a row of five numbers."""
        settled, at = [], HEADER
        for path, _, stop, begin, after in ranges_.sort_values("start").itertuples(index=False):
            settled.append((path, at, stop))
            at = after if begin == at else Capture(path).after(at, stop)
        return pd.DataFrame(settled, columns=["path", "begin", "stop"])

    spread = ranges.repartition("path", "start")
    guessed = spread.mapInPandas(look, "path string, start bigint, stop bigint, begin bigint, after bigint")
    return guessed.groupBy("path").applyInPandas(settle, "path string, begin bigint, stop bigint").where("begin < stop")


def read_capture_files(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """(capture_file, captured_at, frame): every packet of the pcap files in a folder, once.

    Both byte orders are read; files without packets give no rows. Times are UTC.
    """
    schema = pa.schema([("capture_file", pa.string()), ("captured_at", pa.timestamp("us")), ("frame", pa.binary())])

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                capture, rows, size = Capture(row["path"]), [], 0
                for _, seconds, micros, frame in capture.records(row["begin"], row["stop"]):
                    rows.append((seconds * 1_000_000 + micros, frame))
                    size += len(frame) + RECORD
                    if size > LONGEST * 16:
                        yield packed(row["path"], rows)
                        rows, size = [], 0
                if rows:
                    yield packed(row["path"], rows)

    def packed(path: str, rows: list[tuple[int, bytes]]) -> pa.RecordBatch:
        times, contents = zip(*rows, strict=True)
        columns = [[path.rsplit("/", 1)[-1]] * len(rows), times, contents]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    ranges = saved(capture_ranges(spark, folder, range_bytes), "capture-ranges")
    return ranges.repartition("path", "begin").mapInArrow(frames, FRAMES)
