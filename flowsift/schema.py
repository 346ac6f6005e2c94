"""Column names, label lists and Spark schemas shared by every flowsift job."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 model features, in the order the classifier consumes them.
FEATURES: tuple[str, ...] = (
    "protocol",
    "flow_duration",
    "fwd_packets",
    "bwd_packets",
    "fwd_len_max",
    "fwd_len_min",
    "fwd_len_mean",
    "bwd_len_max",
    "bwd_len_min",
    "bwd_len_mean",
    "bytes_per_s",
    "packets_per_s",
    "syn_count",
    "ack_count",
    "psh_count",
    "rst_count",
    "fwd_header_len",
    "bwd_header_len",
    "packet_len_mean",
)

# Header names of the same 19 features in the original flow-export CSVs, in model order.
CSV_FEATURE_NAMES: tuple[str, ...] = (
    "Protocol",
    "Flow Duration",
    "Total Fwd Packets",
    "Total Backward Packets",
    "Fwd Packet Length Max",
    "Fwd Packet Length Min",
    "Fwd Packet Length Mean",
    "Bwd Packet Length Max",
    "Bwd Packet Length Min",
    "Bwd Packet Length Mean",
    "Flow Bytes/s",
    "Flow Packets/s",
    "SYN Flag Count",
    "ACK Flag Count",
    "PSH Flag Count",
    "RST Flag Count",
    "Fwd Header Length",
    "Bwd Header Length",
    "Packet Length Mean",
)

# Shorter display names used by the detection log; features not listed keep their CSV name.
DISPLAY_NAMES: dict[str, str] = {
    "Total Backward Packets": "Total Bwd Packets",
    "Fwd Packet Length Max": "Fwd Packet Len Max",
    "Fwd Packet Length Min": "Fwd Packet Len Min",
    "Fwd Packet Length Mean": "Fwd Packet Len Mean",
    "Bwd Packet Length Max": "Bwd Packet Len Max",
    "Bwd Packet Length Min": "Bwd Packet Len Min",
    "Bwd Packet Length Mean": "Bwd Packet Len Mean",
    "Fwd Header Length": "Fwd Header Len",
    "Bwd Header Length": "Bwd Header Len",
    "Packet Length Mean": "Packet Len Mean",
}

# The 12 traffic classes the classifier is trained on, in display order (counters, quotas).
DISPLAY_LABELS: tuple[str, ...] = (
    "BENIGN",
    "DoS Hulk",
    "PortScan",
    "DDoS",
    "DoS GoldenEye",
    "FTP-Patator",
    "SSH-Patator",
    "DoS slowloris",
    "DoS Slowhttptest",
    "Bot",
    "Infiltration",
    "Heartbleed",
)

# Class-id order: Unicode code-point sort of the allowed labels.
ALLOWED_LABELS: tuple[str, ...] = tuple(sorted(DISPLAY_LABELS))

BENIGN = "BENIGN"  # the class of flows that are no attack

LABEL = "label"
PREDICTION = "prediction"

# Non-feature columns of a raw flow export, as landed from the network tap.
RAW_KEY_COLUMNS: tuple[str, ...] = (
    "record_id",
    "source_file",
    "flow_key",
    "src_ip",
    "src_port",
    "dst_ip",
    "dst_port",
    "started_at",
)
UNUSED_METRICS: tuple[str, ...] = ("flow_iat_mean", "init_win_fwd", "active_mean")

RAW_COLUMNS: tuple[str, ...] = RAW_KEY_COLUMNS + FEATURES + UNUSED_METRICS + (LABEL,)

FEATURE_FIELDS = [T.StructField(f, T.DoubleType(), True) for f in FEATURES]

RAW_FLOW_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("flow_key", T.StringType(), True),
        T.StructField("src_ip", T.StringType(), True),
        T.StructField("src_port", T.IntegerType(), True),
        T.StructField("dst_ip", T.StringType(), True),
        T.StructField("dst_port", T.IntegerType(), True),
        T.StructField("started_at", T.TimestampNTZType(), True),
    ]
    + FEATURE_FIELDS
    + [T.StructField(m, T.DoubleType(), True) for m in UNUSED_METRICS]
    + [T.StructField(LABEL, T.StringType(), True)]
)

# An inbox line or holdout row: the 19 features and an optional label.
LABELLED_FEATURE_SCHEMA = T.StructType(FEATURE_FIELDS + [T.StructField(LABEL, T.StringType(), True)])
FEATURE_SCHEMA = T.StructType(list(FEATURE_FIELDS))

INBOX_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType(), True),
        T.StructField("batch_file", T.StringType(), True),
        T.StructField("landed_at", T.TimestampNTZType(), True),
    ]
    + FEATURE_FIELDS
    + [T.StructField(LABEL, T.StringType(), True)]
)

PACKET_SCHEMA = T.StructType(
    [
        T.StructField("packet_id", T.LongType(), True),
        T.StructField("sensor", T.StringType(), True),
        T.StructField("iface", T.StringType(), True),
        T.StructField("captured_at", T.TimestampNTZType(), True),
        T.StructField("capture_file", T.StringType(), True),
        T.StructField("frame", T.BinaryType(), True),
    ]
)
