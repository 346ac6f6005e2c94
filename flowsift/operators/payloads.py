"""Putting the payload of TCP connections back together, one stream per direction.

Headers come first: sequence numbers are unwrapped and streams numbered within slices of time, and only the
slices of a direction are put in order. The payload is then laid out in blocks of the stream, each filled
on its own, so a connection that never rests spreads over many tasks. Only the digest has to pass over a
stream from start to end; it holds one batch of blocks at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from flowsift.functions.frames import TCP, decode_frames
from flowsift.functions.packets import TCP_FLAG_BITS
from flowsift.functions.times import wall_micros
from flowsift.operators.traces import SLICE_MICROS
from flowsift.session import saved

BLOCK = 1 << 14  # stream positions that are filled together
WRAP = 1 << 32  # sequence numbers start again here
DIRECTION = ["src_ip", "src_port", "dst_ip", "dst_port"]
STREAM = [*DIRECTION, "stream"]
STREAM_TYPES = {"src_ip": "string", "src_port": "int32", "dst_ip": "string", "dst_port": "int32", "stream": "int64"}
BLOCK_TYPES = {"block": "int64", "first": "int64", "last": "int64", "gaps": "int64", "content": "binary"}
BLOCKS = pa.schema(list({**STREAM_TYPES, **BLOCK_TYPES}.items()))
DIGESTS = pa.schema(list({**STREAM_TYPES, "n_bytes": "int64", "n_gaps": "int64", "digest": "string"}.items()))


def _moved(before: Column, seq: Column) -> Column:
    """How far ``seq`` lies from the number before it, the short way round; 0 without one before."""
    return F.coalesce(F.pmod(seq - before + WRAP // 2, F.lit(WRAP)) - WRAP // 2, F.lit(0))


def tcp_packets(frames: DataFrame) -> DataFrame:
    """Ends, time, sequence number and captured payload of every frame with a whole TCP header."""
    decoded = decode_frames(frames.select("frame_id", "captured_at", "frame"), transport=True)
    size = F.greatest(F.lit(0), F.least(F.col("payload_len"), F.col("frame_len") - F.col("payload_at")))
    us = wall_micros(F.col("captured_at"))
    packets = decoded.select(
        "transport", *DIRECTION, F.floor(us / SLICE_MICROS).alias("slice"), us.alias("us"), "frame_id",
        (F.col("tcp_flags").bitwiseAND(TCP_FLAG_BITS["syn_count"]) != 0).alias("syn"), F.col("tcp_seq").alias("seq"),
        F.when(F.col("transport") == TCP, F.substring("frame", F.col("payload_at") + 1, size)).alias("payload"),
    )
    # Written before the filter, which would otherwise get a copy of the decoder's nested expressions.
    return saved(packets, "tcp-packets").where(F.col("transport") == TCP)


def place_packets(packets: DataFrame) -> DataFrame:
    """Add ``stream``, the number of the packet's stream in its direction, and ``position``, that of its
    first payload byte; repeats of a frame are dropped.

    A SYN opens a stream unless the SYN before it had the same number. Within a slice of time that is
    known for all SYNs but the first, which depends on the slices before.
    """
    slot = [*DIRECTION, "slice"]
    by_time = Window.partitionBy(*slot).orderBy("us", "frame_id")
    before, so_far = (by_time.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0))
    seq, syn = F.col("seq"), F.col("syn")
    packets = packets.withColumn("copy", F.lag("frame_id").over(by_time).eqNullSafe(F.col("frame_id"))).where("not copy")
    packets = packets.withColumn("syn_before", F.last(F.when(syn, seq), ignorenulls=True).over(before))
    packets = packets.withColumn("moved", _moved(F.lag("seq").over(by_time), seq))
    opens = F.when(syn & (F.col("syn_before") != seq), 1).otherwise(0)
    packets = packets.withColumn("opens", opens).withColumns(
        {"at": F.sum("moved").over(so_far), "run": F.sum("opens").over(so_far)}
    )

    stamp = F.struct("us", "frame_id", "seq", "at", "run")
    slices = packets.groupBy(*slot).agg(
        F.min(stamp).alias("first"), F.max(stamp).alias("last"),
        F.min(F.when(syn, stamp)).alias("first_syn"), F.max(F.when(syn, stamp)).alias("last_syn"),
    )
    chain = Window.partitionBy(*DIRECTION).orderBy("slice")
    earlier, until = (chain.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0))
    known = F.last(F.col("last_syn.seq"), ignorenulls=True).over(earlier)
    slices = slices.withColumn("known", known).withColumn("jump", _moved(F.lag("last.seq").over(chain), F.col("first.seq")))
    new = F.col("first_syn").isNotNull() & F.coalesce(F.col("known") != F.col("first_syn.seq"), F.lit(True))
    slices = slices.withColumn("new", new.cast("int"))
    slices = slices.select(
        *slot, "new", (F.sum("jump").over(until) + F.coalesce(F.sum("last.at").over(earlier), F.lit(0))).alias("start"),
        F.coalesce(F.sum(F.col("last.run") + F.col("new")).over(earlier), F.lit(0)).alias("runs"),
    )
    since_syn = F.when(syn | F.col("syn_before").isNotNull(), F.col("new")).otherwise(0)
    return packets.join(slices, slot).select(
        *DIRECTION, (F.col("runs") + F.col("run") + since_syn).cast("bigint").alias("stream"), "us", "frame_id",
        (F.col("start") + F.col("at") + syn.cast("int")).cast("bigint").alias("position"), "payload",
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for part in batched(rows, 256):
        columns = zip(*part, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _fill(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Blocks from their pieces, which come in order of capture; the first byte at a position holds."""
    for key, pieces in groupby(_rows(batches), itemgetter(slice(len(STREAM) + 1))):
        content, filled, origin = np.zeros(BLOCK, np.uint8), np.zeros(BLOCK, bool), key[-1] * BLOCK
        for *_, position, payload in pieces:
            start = position - origin
            part = np.frombuffer(payload, np.uint8)[max(0, -start) : BLOCK - start]
            place = slice(max(0, start), max(0, start) + len(part))
            free = ~filled[place]
            content[place][free] = part[free]
            filled[place] = True
        places = np.flatnonzero(filled)
        gaps = np.count_nonzero(np.diff(places) > 1)
        yield *key, origin + int(places[0]), origin + int(places[-1]), gaps, content[places].tobytes()


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Length, gaps and digest of each stream from its blocks in order."""
    for key, blocks in groupby(_rows(batches), itemgetter(slice(len(STREAM)))):
        digest, n_bytes, n_gaps, end = sha256(), 0, 0, None
        for *_, first, last, gaps, content in blocks:
            n_gaps += gaps + (end is not None and first > end + 1)
            n_bytes, end = n_bytes + len(content), last
            digest.update(content)
        yield *key, n_bytes, n_gaps, digest.hexdigest()


def tcp_streams(frames: DataFrame) -> DataFrame:
    """One row per TCP stream and direction: first frame, ends, n_bytes, n_gaps and digest of the payload.

    ``frames`` has frame_id, captured_at and frame; rows that repeat a frame_id count once. The digest is
    the SHA-256 of all captured bytes in sequence order, so segments sent again or cut otherwise don't
    change it; n_gaps counts missing stretches between captured ones. Streams without payload have 0 bytes.
    """
    packets = place_packets(tcp_packets(frames))
    heads = packets.groupBy(*STREAM).agg(F.min(F.struct("us", "frame_id")).alias("head"))
    block = lambda position: F.floor(position / BLOCK).cast("bigint")
    end = F.col("position") + F.octet_length("payload") - 1
    pieces = packets.where(F.octet_length("payload") > 0).select(
        *STREAM, F.explode(F.sequence(block(F.col("position")), block(end))).alias("block"), "us", "frame_id", "position", "payload"
    )
    key = [*STREAM, "block"]
    laid = pieces.repartition(*key).sortWithinPartitions(*key, "us", "frame_id")
    blocks = laid.mapInArrow(lambda batches: _batches(_fill(batches), BLOCKS), from_arrow_schema(BLOCKS))
    ordered = blocks.repartition(*STREAM).sortWithinPartitions(*key)
    digests = ordered.mapInArrow(lambda batches: _batches(_digest(batches), DIGESTS), from_arrow_schema(DIGESTS))
    return heads.join(digests, STREAM, "left").select(
        "head.frame_id", *DIRECTION, F.coalesce("n_bytes", F.lit(0)).alias("n_bytes"),
        F.coalesce("n_gaps", F.lit(0)).alias("n_gaps"), F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("digest"),
    )
