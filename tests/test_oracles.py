"""Jobs with an exact SQL statement of their result agree with DuckDB on the test tables."""

from __future__ import annotations

import pytest

from conftest import data_dir, duck, normalize
from flowsift.plans import evaluation, flows, packets, streams, training

CASES = {
    "training_class_counts": (flows.training_class_counts, flows.TRAINING_CLASS_COUNTS_SQL),
    "corpus_quality_report": (flows.corpus_quality_report, flows.CORPUS_QUALITY_REPORT_SQL),
    "quarantine_bad_rows": (flows.quarantine_bad_rows, flows.QUARANTINE_BAD_ROWS_SQL),
    "prepare_labelled_flows": (flows.prepare_labelled_flows, flows.PREPARE_LABELLED_FLOWS_SQL),
    "fit_label_vocabulary": (flows.fit_label_vocabulary, flows.FIT_LABEL_VOCABULARY_SQL),
    "label_distribution": (flows.label_distribution, flows.LABEL_DISTRIBUTION_SQL),
    "fit_scaler": (flows.fit_scaler, flows.FIT_SCALER_SQL),
    "standardize": (flows.standardize, flows.STANDARDIZE_SQL),
    "encode_labels": (flows.encode_labels, flows.ENCODE_LABELS_SQL),
    "assign_row_ids": (flows.assign_row_ids, flows.ASSIGN_ROW_IDS_SQL),
    "take_per_label": (flows.take_per_label, flows.TAKE_PER_LABEL_SQL),
    "replay_to_inbox": (flows.replay_to_inbox, flows.REPLAY_TO_INBOX_SQL),
    "append_batches": (flows.append_batches, flows.APPEND_BATCHES_SQL),
    "feature_importance": (evaluation.feature_importance, evaluation.FEATURE_IMPORTANCE_SQL),
    "predict_class": (evaluation.predict_class, evaluation.PREDICT_CLASS_SQL),
    "decode_labels": (evaluation.decode_labels, evaluation.DECODE_LABELS_SQL),
    "filter_interfaces": (packets.filter_interfaces, packets.FILTER_INTERFACES_SQL),
    "class_margins": (evaluation.class_margins, evaluation.CLASS_MARGINS_SQL),
    "compare_bundle_versions": (evaluation.compare_bundle_versions, evaluation.COMPARE_BUNDLE_VERSIONS_SQL),
    "score_flow_table": (evaluation.score_flow_table, evaluation.SCORE_FLOW_TABLE_SQL),
    "detection_counts": (evaluation.detection_counts, evaluation.DETECTION_COUNTS_SQL),
    "confusion_matrix": (evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    "classification_report": (evaluation.classification_report, evaluation.CLASSIFICATION_REPORT_SQL),
    "support_vs_f1": (evaluation.support_vs_f1, evaluation.SUPPORT_VS_F1_SQL),
    "class_support": (evaluation.class_support, evaluation.CLASS_SUPPORT_SQL),
    "report_summary": (evaluation.report_summary, evaluation.REPORT_SUMMARY_SQL),
    "alert_thresholds": (evaluation.alert_thresholds, evaluation.ALERT_THRESHOLDS_SQL),
    "attack_incidents": (evaluation.attack_incidents, evaluation.ATTACK_INCIDENTS_SQL),
    "flows_during_incidents": (evaluation.flows_during_incidents, evaluation.FLOWS_DURING_INCIDENTS_SQL),
    "preceding_contact": (evaluation.preceding_contact, evaluation.PRECEDING_CONTACT_SQL),
    "sensor_outages": (streams.sensor_outages, streams.SENSOR_OUTAGES_SQL),
    "scoring_drift": (evaluation.scoring_drift, evaluation.SCORING_DRIFT_SQL),
    "misclassified_flows": (evaluation.misclassified_flows, evaluation.MISCLASSIFIED_FLOWS_SQL),
    "save_load_bundle": (evaluation.save_load_bundle, evaluation.SAVE_LOAD_BUNDLE_SQL),
    "nullify_non_finite": (flows.nullify_non_finite, flows.NULLIFY_NON_FINITE_SQL),
    "drop_incomplete": (flows.drop_incomplete, flows.DROP_INCOMPLETE_SQL),
    "filter_labels": (flows.filter_labels, flows.FILTER_LABELS_SQL),
    "select_features": (flows.select_features, flows.SELECT_FEATURES_SQL),
    "strip_labels": (flows.strip_labels, flows.STRIP_LABELS_SQL),
    "decode_frames": (packets.decode_frames, packets.DECODE_FRAMES_SQL),
    "drop_failed_packets": (packets.drop_failed_packets, packets.DROP_FAILED_PACKETS_SQL),
    "decode_failure_report": (packets.decode_failure_report, packets.DECODE_FAILURE_REPORT_SQL),
    "packet_features": (packets.packet_features, packets.PACKET_FEATURES_SQL),
    "packet_protocol": (packets.packet_protocol, packets.PACKET_PROTOCOL_SQL),
    "packet_lengths": (packets.packet_lengths, packets.PACKET_LENGTHS_SQL),
    "tcp_flag_indicators": (packets.tcp_flag_indicators, packets.TCP_FLAG_INDICATORS_SQL),
    "packet_header_length": (packets.packet_header_length, packets.PACKET_HEADER_LENGTH_SQL),
    "score_packets": (packets.score_packets, packets.SCORE_PACKETS_SQL),
    "detect_packet_stream": (streams.detect_packet_stream, packets.DETECT_PACKET_STREAM_SQL),
    "packet_detections_per_interface": (streams.packet_detections_per_interface, packets.PACKET_DETECTIONS_PER_INTERFACE_SQL),
    "read_packet_stream": (streams.read_packet_stream, streams.READ_PACKET_STREAM_SQL),
    "detect_flow_stream": (streams.detect_flow_stream, streams.DETECT_FLOW_STREAM_SQL),
    "running_detection_counts": (streams.running_detection_counts, streams.RUNNING_DETECTION_COUNTS_SQL),
    "first_round_root_splits": (training.first_round_root_splits, training.FIRST_ROUND_ROOT_SPLITS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    got = normalize(tuple(r) for r in job(spark, data_dir(scale)).collect())
    expected = normalize(duck(scale).sql(sql).fetchall())
    assert got == expected


def test_flagship_counts_add_up(spark):
    d = data_dir("sf0.01")
    pool = {r["label"]: r["n_rows"] for r in flows.training_class_counts(spark, d).collect()}
    holdout = flows.stratified_holdout(spark, d)
    held = {r["label"]: r["count"] for r in holdout.groupBy("label").count().collect()}
    clean = flows.clean_flows(spark, d).count()
    assert sum(pool.values()) + sum(held.values()) == clean
    for label, n in pool.items():
        total = n + held.get(label, 0)
        assert held.get(label, 0) == (total // 5 if total >= 5 else 0)
