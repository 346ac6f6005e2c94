"""Decoding raw Ethernet frames into the IP and TCP fields packet features need.

Pure column expressions over a binary column, so the same code runs on tables and streams and stays
inside Spark's generated code. Fields are big-endian. The walk covers Ethernet II with up to two VLAN
tags (0x8100, 0x88A8), IPv4 with options, IPv6 with up to four hop-by-hop (0), routing (43) or
destination-options (60) extension headers, and the TCP header. A frame that ends inside one of these
headers does not decode; other Ethernet types decode with empty IP fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VLAN_TYPES = (0x8100, 0x88A8)
ETH_IPV4 = 0x0800
ETH_IPV6 = 0x86DD
IPV6_EXTENSION_HEADERS = (0, 43, 60)
MAX_VLAN_TAGS = 2
MAX_IPV6_EXTENSIONS = 4
TCP = 6
UDP = 17

DECODED_COLUMNS = ("frame_len", "ip_version", "ip_proto", "ip_len", "tcp_flags", "decode_ok")


def _bytes(frame: Column, offset: Column, n: int) -> Column:
    """Unsigned big-endian integer of ``n`` bytes at 0-based ``offset``; null past the end."""
    return F.conv(F.hex(F.substring(frame, offset + F.lit(1), F.lit(n))), 16, 10).cast("int")


def _u8(frame: Column, offset: Column) -> Column:
    return _bytes(frame, offset, 1)


def _u16(frame: Column, offset: Column) -> Column:
    return _bytes(frame, offset, 2)


def _tcp_fits(length: Column, frame: Column, p: Column) -> Column:
    """The TCP header at ``p`` lies inside the frame: flags readable and data offset x 4 bytes."""
    doff = F.shiftright(_u8(frame, p + F.lit(12)), 4) * F.lit(4)
    return (length >= p + F.lit(14)) & (length >= p + doff)


def _transport_columns(frame: Column, is4: Column, is6: Column) -> list[Column]:
    """Ends, protocol, header and payload length of a TCP or UDP packet; null for other frames."""
    c = F.col
    at = F.when(is4, c("_tcp4_at")).when(is6, c("_cur"))
    first_part = F.coalesce(~is4, F.lit(True)) | (_u16(frame, c("_o") + 6).bitwiseAND(0x1FFF) == 0)
    protocol = F.when(is4, c("_p4")).when(is6, c("_nh"))
    found = first_part & ((protocol == TCP) | ((protocol == UDP) & (c("_fl") >= at + 8)))
    header = F.when(protocol == TCP, F.shiftright(_u8(frame, at + 12), 4) * 4).otherwise(8)
    # What the IP length field counts beyond the headers before the transport header.
    inside = F.when(is4, _u16(frame, c("_o") + 2) - c("_ihl")).otherwise(_u16(frame, c("_o") + 4) - (at - c("_o") - 40))

    def address(v4: int, v6: int) -> Column:
        dotted = F.concat_ws(".", *[_u8(frame, c("_o") + v4 + i) for i in range(4)])
        return F.when(is4, dotted).otherwise(F.lower(F.hex(F.substring(frame, c("_o") + v6 + 1, F.lit(16)))))

    fields = {
        "src_ip": address(12, 8), "src_port": _u16(frame, at), "dst_ip": address(16, 24), "dst_port": _u16(frame, at + 2),
        "transport": protocol, "header_len": header, "payload_len": F.greatest(F.lit(0), inside - header),
        "payload_at": at + header,
        "tcp_seq": F.when(protocol == TCP, F.conv(F.hex(F.substring(frame, at + 5, F.lit(4))), 16, 10).cast("bigint")),
    }
    return [F.when(found, column).alias(name) for name, column in fields.items()]


def decode_frames(df: DataFrame, frame_col: str = "frame", transport: bool = False) -> DataFrame:
    """Append frame_len, ip_version, ip_proto, ip_len, tcp_flags and decode_ok.

    With ``transport`` also src_ip, src_port, dst_ip, dst_port, transport (6 or 17), header_len,
    payload_len, payload_at (its 0-based place in the frame) and tcp_seq of frames that hold a whole TCP or
    UDP header; IPv6 addresses are 32 hex digits.

    decode_ok is false for a null frame, a frame under 14 bytes and one that ends inside a header
    named above; IP and TCP fields are then null.
    """
    frame = F.col(frame_col)
    L = F.octet_length(frame)
    c = F.col
    staged = (
        df.withColumn("_fl", L)
        .withColumn("_t0", F.when(c("_fl") >= 14, _u16(frame, F.lit(12))))
        .withColumn("_v1", F.coalesce(c("_t0").isin(*VLAN_TYPES), F.lit(False)))
        .withColumn("_t1", F.when(c("_v1") & (c("_fl") >= 18), _u16(frame, F.lit(16))))
        .withColumn("_v2", c("_v1") & F.coalesce(c("_t1").isin(*VLAN_TYPES), F.lit(False)))
        .withColumn("_t2", F.when(c("_v2") & (c("_fl") >= 22), _u16(frame, F.lit(20))))
        .withColumn(
            "_eth_ok",
            frame.isNotNull()
            & F.coalesce(c("_fl") >= 14, F.lit(False))
            & (~c("_v1") | (c("_fl") >= 18))
            & (~c("_v2") | (c("_fl") >= 22)),
        )
        .withColumn("_etype", F.when(c("_v2"), c("_t2")).when(c("_v1"), c("_t1")).otherwise(c("_t0")))
        .withColumn("_o", F.lit(14) + F.when(c("_v1"), 4).otherwise(0) + F.when(c("_v2"), 4).otherwise(0))
        .withColumn("_is4", c("_eth_ok") & (c("_etype") == ETH_IPV4))
        .withColumn("_is6", c("_eth_ok") & (c("_etype") == ETH_IPV6))
    )
    # IPv4: version nibble 4, header length = low nibble x 4 >= 20, protocol at byte 9.
    b0 = _u8(frame, c("_o"))
    staged = (
        staged.withColumn("_b0", F.when(c("_is4"), b0))
        .withColumn("_ihl", F.col("_b0").bitwiseAND(15) * 4)
        .withColumn(
            "_v4_ok",
            (c("_fl") >= c("_o") + 20)
            & (F.shiftright(c("_b0"), 4) == 4)
            & (c("_ihl") >= 20)
            & (c("_fl") >= c("_o") + c("_ihl")),
        )
        .withColumn("_p4", F.when(c("_is4") & c("_v4_ok"), _u8(frame, c("_o") + 9)))
        .withColumn(
            "_tcp4",
            c("_is4")
            & c("_v4_ok")
            & (c("_p4") == TCP)
            & (_u16(frame, c("_o") + 6).bitwiseAND(0x1FFF) == 0),
        )
        .withColumn("_tcp4_at", c("_o") + c("_ihl"))
        .withColumn("_tcp4_ok", ~F.coalesce(c("_tcp4"), F.lit(False)) | _tcp_fits(c("_fl"), frame, c("_tcp4_at")))
    )
    # IPv6: 40-byte fixed header, next header at byte 6, then a bounded walk of extension headers.
    # The walk is one ``aggregate`` over a fixed number of steps, so the expression stays small.
    staged = (
        staged.withColumn("_v6_fixed", c("_fl") >= c("_o") + 40)
        .withColumn("_nh0", F.when(c("_is6") & c("_v6_fixed"), _u8(frame, c("_o") + 6)))
    )

    def step(acc: Column, _i: Column) -> Column:
        cur = acc["cur"]
        elen = (_u8(frame, cur + 1) + 1) * 8
        nxt = F.struct(
            (cur + elen).alias("cur"),
            _u8(frame, cur).alias("nh"),
            F.coalesce((c("_fl") >= cur + 2) & (c("_fl") >= cur + elen), F.lit(False)).alias("ok"),
        )
        return F.when(acc["ok"] & F.coalesce(acc["nh"].isin(*IPV6_EXTENSION_HEADERS), F.lit(False)), nxt).otherwise(acc)

    start = F.struct(
        (c("_o") + 40).alias("cur"), c("_nh0").alias("nh"), F.coalesce(c("_v6_fixed"), F.lit(False)).alias("ok")
    )
    staged = (
        staged.withColumn(
            "_walk",
            F.when(c("_is6"), F.aggregate(F.sequence(F.lit(1), F.lit(MAX_IPV6_EXTENSIONS)), start, step)),
        )
        .withColumn("_v6_ok", F.coalesce(c("_walk.ok"), F.lit(False)))
        .withColumn("_cur", c("_walk.cur"))
        .withColumn("_nh", c("_walk.nh"))
    )
    staged = staged.withColumn("_tcp6", c("_is6") & c("_v6_ok") & (c("_nh") == TCP)).withColumn(
        "_tcp6_ok", ~F.coalesce(c("_tcp6"), F.lit(False)) | _tcp_fits(c("_fl"), frame, c("_cur"))
    )
    ok = (
        c("_eth_ok")
        & (~c("_is4") | (c("_v4_ok") & c("_tcp4_ok")))
        & (~c("_is6") | (c("_v6_ok") & c("_tcp6_ok")))
    )
    staged = staged.withColumn("decode_ok", F.coalesce(ok, F.lit(False)))
    is4 = c("decode_ok") & c("_is4")
    is6 = c("decode_ok") & c("_is6")
    flags = (
        F.when(is4 & c("_tcp4"), _u8(frame, c("_tcp4_at") + 13))
        .when(is6 & c("_tcp6"), _u8(frame, c("_cur") + 13))
    )
    out = staged.select(
        *df.columns,
        c("_fl").cast("int").alias("frame_len"),
        F.when(is4, F.lit(4)).when(is6, F.lit(6)).alias("ip_version"),
        F.when(is4, c("_p4")).when(is6, c("_nh0")).alias("ip_proto"),
        F.when(is4 | is6, c("_fl") - c("_o")).cast("int").alias("ip_len"),
        flags.cast("int").alias("tcp_flags"),
        c("decode_ok"),
        *(_transport_columns(frame, is4, is6) if transport else []),
    )
    return out
