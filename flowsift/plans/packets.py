"""Jobs over captured packet frames: decoding, interface rules, features and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flowsift.functions import packets as pf
from flowsift.functions.frames import decode_frames as decode
from flowsift.operators import assembly, payloads, scoring
from flowsift.operators import packets as ops
from flowsift.plans.evaluation import CURRENT_BUNDLE_SQL, current_model, walk_sql
from flowsift.sources import tables


def decoded_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every captured frame with its decoded fields appended."""
    return decode(tables.packet_frames(spark, data_dir))


def decode_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """IP and TCP fields of every captured frame, repeats included."""
    return decoded_packets(spark, data_dir).select("packet_id", "frame_len", "ip_version", "ip_proto", "ip_len", "tcp_flags", "decode_ok")


def _decodable(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded_packets(spark, data_dir).where(F.col("decode_ok"))


def packet_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Protocol feature of every decodable packet."""
    return _decodable(spark, data_dir).select("packet_id", pf.packet_protocol().alias("protocol"))


def packet_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frame length copied into the four length features of every decodable packet."""
    length = pf.packet_length()
    return _decodable(spark, data_dir).select(
        "packet_id",
        length.alias("fwd_len_max"),
        length.alias("fwd_len_min"),
        length.alias("fwd_len_mean"),
        length.alias("packet_len_mean"),
    )


def tcp_flag_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """SYN, ACK, PSH and RST indicators of every decodable packet."""
    return _decodable(spark, data_dir).select(
        "packet_id", *[pf.tcp_flag(mask).alias(name) for name, mask in pf.TCP_FLAG_BITS.items()]
    )


def packet_header_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward header length (IPv4 header to frame end) of every decodable packet."""
    return _decodable(spark, data_dir).select("packet_id", pf.packet_header_length().alias("fwd_header_len"))


def packet_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decodable packet as a one-packet flow with the 19 model features."""
    return ops.packet_features(tables.packet_frames(spark, data_dir))


def drop_failed_packets(spark: SparkSession, data_dir: str, observation: Observation | None = None) -> DataFrame:
    """Decodable packets' fields. Pass an ``Observation`` to read the number of rejected packets from
    its ``get["rejected"]`` once the result has been computed."""
    kept = ops.drop_failed_packets(decoded_packets(spark, data_dir), observation)
    return kept.select("packet_id", "frame_len", "ip_version", "ip_proto", "ip_len", "tcp_flags")


def assemble_flows(spark: SparkSession, data_dir: str, unassigned: Observation | None = None) -> DataFrame:
    """The tap's frames as bidirectional flows with the features that the model was trained on."""
    return assembly.assemble_flows(tables.read_table(spark, data_dir, "tap_frames"), unassigned=unassigned)


def tcp_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, gaps and digest of what each TCP connection on the tap transferred, per direction."""
    return payloads.tcp_streams(tables.read_table(spark, data_dir, "tap_frames"))


def filter_interfaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured packets minus those from excluded interfaces."""
    return ops.filter_interfaces(tables.packet_frames(spark, data_dir))


FILTER_INTERFACES_SQL = (
    "SELECT * FROM packet_frames WHERE "
    + " AND ".join(
        [f"NOT starts_with(iface, '{p}')" for p in ops.EXCLUDED_IFACE_PREFIXES]
        + [f"NOT contains(iface, '{k}')" for k in ops.EXCLUDED_IFACE_KEYWORDS]
    )
)


def decode_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packets seen, failed and null per capture interface."""
    return ops.decode_failure_report(tables.packet_frames(spark, data_dir))


def score_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decodable packet scored as a one-packet flow: packet_id, iface, prediction."""
    model = current_model(spark, data_dir)
    flows = ops.packet_features(tables.packet_frames(spark, data_dir), keys=("packet_id", "iface"))
    return scoring.score_flows(flows, model, keys=["packet_id", "iface"]).select("packet_id", "iface", "prediction")



# ---------------------------------------------------------------- the same decoding stated in SQL


def _u8(o: str) -> str:
    return f"(CASE WHEN ({o}) < fl THEN ('0x' || substr(hx, 2 * ({o}) + 1, 2))::INTEGER END)"


def _u16(o: str) -> str:
    return f"(CASE WHEN ({o}) + 1 < fl THEN ('0x' || substr(hx, 2 * ({o}) + 1, 4))::INTEGER END)"


def _tcp_fits(p: str) -> str:
    return f"(fl >= ({p}) + 14 AND fl >= ({p}) + ({_u8(f'({p}) + 12')} >> 4) * 4)"


def _ipv6_steps(n: int) -> str:
    steps = []
    for i in range(n):
        ext = f"(ok{i} AND coalesce(nh{i} IN (0, 43, 60), false))"
        elen = f"(({_u8(f'cur{i} + 1')} + 1) * 8)"
        steps.append(
            f"""w{i + 1} AS (SELECT *,
        CASE WHEN {ext} THEN coalesce(fl >= cur{i} + 2 AND fl >= cur{i} + {elen}, false) ELSE ok{i} END AS ok{i + 1},
        CASE WHEN {ext} THEN {_u8(f'cur{i}')} ELSE nh{i} END AS nh{i + 1},
        CASE WHEN {ext} THEN cur{i} + {elen} ELSE cur{i} END AS cur{i + 1}
    FROM w{i})"""
        )
    return ",\n".join(steps)


# Frames decoded as in decode_frames, one CTE per step: ``decoded`` holds every packet_frames row
# with packet_id, iface, frame_len, ip_version, ip_proto, ip_len, tcp_flags and decode_ok.
DECODED_FRAMES_CTE = f"""
f0 AS (SELECT packet_id, iface, frame, octet_length(frame) AS fl, hex(frame) AS hx FROM packet_frames),
f1 AS (SELECT *, CASE WHEN fl >= 14 THEN {_u16('12')} END AS t0 FROM f0),
f2 AS (SELECT *, coalesce(t0 IN (33024, 34984), false) AS v1 FROM f1),
f3 AS (SELECT *, CASE WHEN v1 AND fl >= 18 THEN {_u16('16')} END AS t1 FROM f2),
f4 AS (SELECT *, v1 AND coalesce(t1 IN (33024, 34984), false) AS v2 FROM f3),
f5 AS (SELECT *, CASE WHEN v2 AND fl >= 22 THEN {_u16('20')} END AS t2 FROM f4),
f6 AS (SELECT *,
        frame IS NOT NULL AND coalesce(fl >= 14, false) AND (NOT v1 OR fl >= 18) AND (NOT v2 OR fl >= 22) AS eth_ok,
        CASE WHEN v2 THEN t2 WHEN v1 THEN t1 ELSE t0 END AS etype,
        14 + CASE WHEN v1 THEN 4 ELSE 0 END + CASE WHEN v2 THEN 4 ELSE 0 END AS o
    FROM f5),
f7 AS (SELECT *, coalesce(eth_ok AND etype = 2048, false) AS is4, coalesce(eth_ok AND etype = 34525, false) AS is6 FROM f6),
f8 AS (SELECT *, CASE WHEN is4 THEN {_u8('o')} END AS b0 FROM f7),
f9 AS (SELECT *, (b0 & 15) * 4 AS ihl FROM f8),
f10 AS (SELECT *, coalesce(fl >= o + 20 AND (b0 >> 4) = 4 AND ihl >= 20 AND fl >= o + ihl, false) AS v4_ok FROM f9),
f11 AS (SELECT *, CASE WHEN is4 AND v4_ok THEN {_u8('o + 9')} END AS p4,
               CASE WHEN is4 AND v4_ok THEN {_u16('o + 6')} & 8191 END AS frag FROM f10),
f12 AS (SELECT *, coalesce(is4 AND v4_ok AND p4 = 6 AND frag = 0, false) AS tcp4, o + ihl AS tcp4_at FROM f11),
w0 AS (SELECT *, is6 AND coalesce(fl >= o + 40, false) AS ok0,
              CASE WHEN is6 AND coalesce(fl >= o + 40, false) THEN {_u8('o + 6')} END AS nh0, o + 40 AS cur0
       FROM f12),
{_ipv6_steps(4)},
g AS (SELECT *, nh0 AS p6, coalesce(is6 AND ok4 AND nh4 = 6, false) AS tcp6 FROM w4),
h AS (SELECT *,
        coalesce(eth_ok
                 AND (NOT is4 OR (v4_ok AND (NOT tcp4 OR coalesce({_tcp_fits('tcp4_at')}, false))))
                 AND (NOT is6 OR (ok4 AND (NOT tcp6 OR coalesce({_tcp_fits('cur4')}, false)))), false) AS decode_ok
    FROM g),
decoded AS (SELECT packet_id, iface,
        CAST(fl AS INTEGER) AS frame_len,
        CASE WHEN decode_ok AND is4 THEN 4 WHEN decode_ok AND is6 THEN 6 END AS ip_version,
        CASE WHEN decode_ok AND is4 THEN p4 WHEN decode_ok AND is6 THEN p6 END AS ip_proto,
        CAST(CASE WHEN decode_ok AND (is4 OR is6) THEN fl - o END AS INTEGER) AS ip_len,
        CASE WHEN decode_ok AND is4 AND tcp4 THEN {_u8('tcp4_at + 13')}
             WHEN decode_ok AND is6 AND tcp6 THEN {_u8('cur4 + 13')} END AS tcp_flags,
        decode_ok,
        frame IS NULL AS frame_is_null
    FROM h)"""

DECODE_FRAMES_SQL = f"""WITH {DECODED_FRAMES_CTE}
SELECT packet_id, frame_len, ip_version, ip_proto, ip_len, tcp_flags, decode_ok FROM decoded"""

DROP_FAILED_PACKETS_SQL = f"""WITH {DECODED_FRAMES_CTE}
SELECT packet_id, frame_len, ip_version, ip_proto, ip_len, tcp_flags FROM decoded WHERE decode_ok"""

DECODE_FAILURE_REPORT_SQL = f"""WITH {DECODED_FRAMES_CTE}
SELECT iface, count(*) AS n_packets, count(*) FILTER (WHERE NOT decode_ok) AS n_failed,
       count(*) FILTER (WHERE frame_is_null) AS n_null_frame
FROM decoded GROUP BY iface"""

PACKET_FEATURES_SELECT = """
    coalesce(ip_proto, 0)::DOUBLE AS protocol, 0.0::DOUBLE AS flow_duration, 1.0::DOUBLE AS fwd_packets, 0.0::DOUBLE AS bwd_packets,
    frame_len::DOUBLE AS fwd_len_max, frame_len::DOUBLE AS fwd_len_min, frame_len::DOUBLE AS fwd_len_mean,
    0.0::DOUBLE AS bwd_len_max, 0.0::DOUBLE AS bwd_len_min, 0.0::DOUBLE AS bwd_len_mean, 0.0::DOUBLE AS bytes_per_s, 0.0::DOUBLE AS packets_per_s,
    CASE WHEN coalesce(tcp_flags & 2, 0) <> 0 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS syn_count,
    CASE WHEN coalesce(tcp_flags & 16, 0) <> 0 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS ack_count,
    CASE WHEN coalesce(tcp_flags & 8, 0) <> 0 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS psh_count,
    CASE WHEN coalesce(tcp_flags & 4, 0) <> 0 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS rst_count,
    CASE WHEN ip_version = 4 THEN ip_len::DOUBLE ELSE 0.0::DOUBLE END AS fwd_header_len, 0.0::DOUBLE AS bwd_header_len,
    frame_len::DOUBLE AS packet_len_mean"""

PACKET_FEATURES_SQL = f"""WITH {DECODED_FRAMES_CTE}
SELECT packet_id, {PACKET_FEATURES_SELECT} FROM decoded WHERE decode_ok"""

PACKET_PROTOCOL_SQL = f"""WITH {DECODED_FRAMES_CTE}
SELECT packet_id, coalesce(ip_proto, 0)::DOUBLE AS protocol FROM decoded WHERE decode_ok"""

PACKET_LENGTHS_SQL = f"""WITH {DECODED_FRAMES_CTE}
SELECT packet_id, frame_len::DOUBLE AS fwd_len_max, frame_len::DOUBLE AS fwd_len_min,
       frame_len::DOUBLE AS fwd_len_mean, frame_len::DOUBLE AS packet_len_mean FROM decoded WHERE decode_ok"""

TCP_FLAG_INDICATORS_SQL = f"""WITH {DECODED_FRAMES_CTE}
SELECT packet_id,
       CASE WHEN coalesce(tcp_flags & 2, 0) <> 0 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS syn_count,
       CASE WHEN coalesce(tcp_flags & 16, 0) <> 0 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS ack_count,
       CASE WHEN coalesce(tcp_flags & 8, 0) <> 0 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS psh_count,
       CASE WHEN coalesce(tcp_flags & 4, 0) <> 0 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS rst_count
FROM decoded WHERE decode_ok"""

PACKET_HEADER_LENGTH_SQL = f"""WITH {DECODED_FRAMES_CTE}
SELECT packet_id, CASE WHEN ip_version = 4 THEN ip_len::DOUBLE ELSE 0.0::DOUBLE END AS fwd_header_len
FROM decoded WHERE decode_ok"""


def _scored_packets_sql(where: str) -> str:
    return f"""WITH RECURSIVE {DECODED_FRAMES_CTE},
feat AS (SELECT packet_id, iface, {PACKET_FEATURES_SELECT} FROM decoded WHERE decode_ok AND {where}),
inp AS (SELECT DISTINCT packet_id AS k, {", ".join(FEATURE_NAMES)} FROM feat), {walk_sql(CURRENT_BUNDLE_SQL)}"""


FEATURE_NAMES = (
    "protocol", "flow_duration", "fwd_packets", "bwd_packets", "fwd_len_max", "fwd_len_min", "fwd_len_mean",
    "bwd_len_max", "bwd_len_min", "bwd_len_mean", "bytes_per_s", "packets_per_s", "syn_count", "ack_count",
    "psh_count", "rst_count", "fwd_header_len", "bwd_header_len", "packet_len_mean",
)

IFACE_ALLOWED_SQL = " AND ".join(
    [f"NOT starts_with(iface, '{p}')" for p in ops.EXCLUDED_IFACE_PREFIXES]
    + [f"NOT contains(iface, '{k}')" for k in ops.EXCLUDED_IFACE_KEYWORDS]
)

SCORE_PACKETS_SQL = _scored_packets_sql("true") + """
SELECT feat.packet_id, feat.iface, p.prediction FROM feat JOIN predicted p ON p.k = feat.packet_id"""

DETECT_PACKET_STREAM_SQL = _scored_packets_sql(IFACE_ALLOWED_SQL) + f"""
SELECT feat.packet_id, feat.iface, p.prediction, {", ".join("feat." + f for f in FEATURE_NAMES)}
FROM feat JOIN predicted p ON p.k = feat.packet_id"""

PACKET_DETECTIONS_PER_INTERFACE_SQL = _scored_packets_sql(IFACE_ALLOWED_SQL) + """
SELECT feat.iface, p.prediction, count(*) AS n FROM feat JOIN predicted p ON p.k = feat.packet_id
GROUP BY feat.iface, p.prediction"""
