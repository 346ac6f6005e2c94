"""Packet features: one captured packet as one 19-feature flow row.

A live packet is scored as a flow of one forward packet: its lengths are the whole frame's length,
durations and rates are 0, and the forward "header length" is the number of bytes from the IPv4
header to the end of the frame (so it includes the payload, and is 0 for IPv6 and non-IP frames).
These values differ from those of recorded flows, which are measured over whole connections.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsift.schema import FEATURES

# TCP flag bits behind the four flag-count features.
TCP_FLAG_BITS = {"syn_count": 0x02, "ack_count": 0x10, "psh_count": 0x08, "rst_count": 0x04}


def packet_protocol(ip_proto: str = "ip_proto") -> Column:
    """IPv4 protocol or IPv6 fixed-header next header, 0 without an IP header."""
    return F.coalesce(F.col(ip_proto), F.lit(0)).cast("double")


def packet_length(frame_len: str = "frame_len") -> Column:
    """The whole frame length as a double."""
    return F.col(frame_len).cast("double")


def tcp_flag(mask: int, tcp_flags: str = "tcp_flags") -> Column:
    """1.0 when the flag bit is set, 0.0 otherwise and without a TCP header."""
    return F.coalesce((F.col(tcp_flags).bitwiseAND(mask) != 0).cast("double"), F.lit(0.0))


def packet_header_length(ip_version: str = "ip_version", ip_len: str = "ip_len") -> Column:
    """Bytes from the IPv4 header to the frame end; 0 for other frames."""
    return F.when(F.col(ip_version) == 4, F.col(ip_len).cast("double")).otherwise(F.lit(0.0))


def packet_feature_columns() -> list[Column]:
    """The 19 features, in model order, of a decoded packet seen as a one-packet flow."""
    length = packet_length()
    values = {
        "protocol": packet_protocol(),
        "flow_duration": F.lit(0.0),
        "fwd_packets": F.lit(1.0),
        "bwd_packets": F.lit(0.0),
        "fwd_len_max": length,
        "fwd_len_min": length,
        "fwd_len_mean": length,
        "bwd_len_max": F.lit(0.0),
        "bwd_len_min": F.lit(0.0),
        "bwd_len_mean": F.lit(0.0),
        "bytes_per_s": F.lit(0.0),
        "packets_per_s": F.lit(0.0),
        **{name: tcp_flag(mask) for name, mask in TCP_FLAG_BITS.items()},
        "fwd_header_len": packet_header_length(),
        "bwd_header_len": F.lit(0.0),
        "packet_len_mean": length,
    }
    return [values[f].alias(f) for f in FEATURES]
