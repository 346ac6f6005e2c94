"""Web archives of dictionary-compressed WARC records.

Every archive file starts with a skippable Zstandard frame that holds a dictionary, built from the
file's own records; each record follows as a frame of its own, so it can be read alone. A payload that
occurs again is not stored again: the page with the smallest id has the response record, the others
get revisit records that refer to it.

The files are written by Spark's text sink, one for each task, which commits them on any shared file
system and survives reruns. The sink's line separator is an empty skippable frame, which readers pass.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.session import saved

from flowsift.sources.fs import hadoop_path

ARCHIVE_BYTES = 48 << 20  # payload bytes for one archive file
SAMPLE_BYTES = 4 << 20  # records that a file's dictionary is built from
DICTIONARY_BYTES = 64 << 10
LEAST_REVISIT = 100  # smaller payloads are always stored
DICTIONARY_FRAME = 0x184D2A5D
EMPTY_FRAME = "P*M\x18\x00\x00\x00\x00"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int, url: str | None, digest: str, size: int, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP header of the full payload but not the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size
    body = http + (payload if refers_to is None else b"")
    target = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or f"urn:page:{page_id}")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        head[4:4] = [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {IDENTICAL}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def dictionary(records: list[bytes]) -> bytes:
    """A Zstandard dictionary for records; a few records serve as their own dictionary."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[:DICTIONARY_BYTES]


def _frames(records: Iterator[bytes]) -> Iterator[bytes]:
    first, size = [], 0
    for r in records:
        first.append(r)
        size += len(r)
        if size >= SAMPLE_BYTES:
            break
    if first:
        shared = dictionary(first)
        yield struct.pack("<II", DICTIONARY_FRAME, len(shared)) + shared
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(shared))
        yield from map(packer.compress, first)
        first.clear()
        yield from map(packer.compress, records)


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Archive every page below the new folder ``path``; a null page body counts as empty.

    Rows that repeat an id and payload each get the same record. No pages make no archives.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"), payload.alias("payload"))
    digests = saved(rows.select("id", F.unhex(F.sha2("payload", 256)).alias("digest"), F.length("payload").alias("n")), "payloads")
    again = digests.where(F.col("n") >= LEAST_REVISIT).groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    again = saved(again.where("first < last").select("digest", "first"), "repeated-payloads")
    revisits = saved(digests.join(again, "digest").where("id > first").select("id", "first").distinct(), "revisits")
    total = digests.agg(F.sum("n")).first()[0] or 0
    files = 1 + total // ARCHIVE_BYTES
    ready = rows.join(revisits, "id", "left").repartition(files, "id")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            for i in range(batch.num_rows):
                page, address, body, first = (batch.column(c)[i].as_py() for c in range(4))
                yield record(page, address, hashlib.sha256(body).hexdigest(), len(body), body, first, date)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for frame in _frames(records(batches)):
            held.append(frame)
            size += len(frame)
            if size > 1 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["frame"])
                held, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["frame"])

    frames = ready.select("id", "url", "payload", "first").mapInArrow(run, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME).text(path)
    files, folder = hadoop_path(spark, path)
    written = sorted((s.getPath() for s in files.listStatus(folder) if s.getPath().getName().startswith("part-")), key=str)
    for i, part in enumerate(written):
        files.rename(part, hadoop_path(spark, f"{path}/pages-{i:06d}.warc.zst")[1])


def archived_records(content: bytes) -> Iterator[bytes]:
    """The records of one archive file."""
    at, unpacker = 0, zstandard.ZstdDecompressor()
    view = memoryview(content)
    while at < len(view):
        magic, size = struct.unpack_from("<II", view, at)
        if magic >> 4 == 0x184D2A5:
            if magic == DICTIONARY_FRAME:
                shared = zstandard.ZstdCompressionDict(view[at + 8 : at + 8 + size])
                unpacker = zstandard.ZstdDecompressor(dict_data=shared)
            at += 8 + size
            continue
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("the archive ends inside a record")
            piece = view[at : at + 16384]
            parts.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield b"".join(parts)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record: page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload.

    Payloads are hashed again and must match their digest; revisits have a null payload, as has every
    row when ``payloads`` is false.
    """
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]

    def parse(whole: bytes) -> tuple:
        head, _, rest = whole.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        http, _, body = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
        kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha256:")
        if kind == "response" and hashlib.sha256(body).hexdigest() != digest:
            raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
        number = lambda field: int(field[len("<urn:page:") : -1]) if field else None
        size = int(http.rpartition(b": ")[2])
        kept = body if payloads and kind == "response" else None
        return number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], kind, number(fields.get("WARC-Refers-To")), size, digest, kept

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for whole in archived_records(content.as_py()):
                    rows.append(parse(whole))
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], kinds)
                        rows = []
                yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], kinds)

    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    kinds = pa.schema(list(zip(names, types, strict=True)))
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(path).select("content")
    return files.mapInArrow(
        run,
        "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
        "payload_digest string, payload binary",
    )
