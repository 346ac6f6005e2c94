"""Operators over captured packets: interface rules, decode failures and packet features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from flowsift.functions.frames import decode_frames
from flowsift.functions.packets import packet_feature_columns

# Interface names whose packets are never scored: these prefixes (the asterisk is literal) ...
EXCLUDED_IFACE_PREFIXES = ("Local Area Connection*", "Yerel Ağ Bağlantısı*")
# ... and names containing any of these substrings (virtual, tunnel and filter-driver adapters).
EXCLUDED_IFACE_KEYWORDS = (
    "WFP",
    "Npcap",
    "Kernel Debugger",
    "Pseudo-Interface",
    "Teredo",
    "IP-HTTPS",
    "6to4",
    "VirtualBox",
    "Bluetooth",
    "QoS Packet Scheduler",
    "VMware",
    "çekirdek",
    "Çekirdek",
    "Hata",
    "Driver",
    "Driver-0000",
)


def interface_allowed(
    iface: Column,
    prefixes: Sequence[str] = EXCLUDED_IFACE_PREFIXES,
    keywords: Sequence[str] = EXCLUDED_IFACE_KEYWORDS,
    only: str | None = None,
) -> Column:
    """True for an interface name that no rule excludes; exact, case-sensitive, untrimmed."""
    cond = iface.isNotNull()
    for p in prefixes:
        cond = cond & ~iface.startswith(p)
    for k in keywords:
        cond = cond & ~iface.contains(k)
    if only is not None:
        cond = cond & (iface == F.lit(only))
    return cond


def filter_interfaces(
    packets: DataFrame,
    iface_col: str = "iface",
    prefixes: Sequence[str] = EXCLUDED_IFACE_PREFIXES,
    keywords: Sequence[str] = EXCLUDED_IFACE_KEYWORDS,
    only: str | None = None,
) -> DataFrame:
    """Packets captured on interfaces that pass the name rules; all columns unchanged."""
    return packets.where(interface_allowed(F.col(iface_col), prefixes, keywords, only))


def drop_failed_packets(decoded: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Keep decodable packets. With an ``Observation``, the number of rejected packets is
    reported when the result is computed, without an extra pass."""
    if observation is not None:
        decoded = decoded.observe(
            observation,
            F.count(F.when(~F.col("decode_ok"), 1)).alias("rejected"),
            F.count(F.lit(1)).alias("seen"),
        )
    return decoded.where(F.col("decode_ok"))


def packet_features(packets: DataFrame, keys: Sequence[str] = ("packet_id",), frame_col: str = "frame") -> DataFrame:
    """Decodable packets as one-packet flows: keys and the 19 features."""
    decoded = decode_frames(packets, frame_col).where(F.col("decode_ok"))
    return decoded.select(*keys, *packet_feature_columns())


def decode_failure_report(packets: DataFrame, iface_col: str = "iface", frame_col: str = "frame") -> DataFrame:
    """Per interface: packets seen, packets that fail to decode, and null frames."""
    decoded = decode_frames(packets.select(iface_col, frame_col), frame_col)
    return decoded.groupBy(iface_col).agg(
        F.count(F.lit(1)).alias("n_packets"),
        F.count(F.when(~F.col("decode_ok"), 1)).alias("n_failed"),
        F.count(F.when(F.col(frame_col).isNull(), 1)).alias("n_null_frame"),
    )
