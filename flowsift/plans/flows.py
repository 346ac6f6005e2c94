"""Jobs over the labelled flow exports: cleaning, vocabulary, scaler, splits and replays.

Each job takes the Spark session and the folder holding the Parquet tables and returns a DataFrame.
The ``*_SQL`` constants state the same results in plain SQL over the same tables; the test suite
runs them in DuckDB and compares.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsift.operators import aggregates, clean, sampling, suspects
from flowsift.operators.ids import with_global_position
from flowsift.operators.joins import flag_matches, value_key_columns
from flowsift.operators.setops import append_batches as ordered_union
from flowsift.schema import DISPLAY_LABELS, FEATURES, LABEL
from flowsift.session import new_run_dir, saved
from flowsift.sources import bundle as bundles
from flowsift.sources import tables
from flowsift.sources.flowfiles import append_to_inbox, write_table

_ALLOWED_SQL = ", ".join("'" + lab + "'" for lab in DISPLAY_LABELS)
_PRESENT_SQL = " AND ".join(
    [f"{c} IS NOT NULL" for c in ("record_id", "source_file", "flow_key", "src_ip", "src_port", "dst_ip", "dst_port", "started_at", "label")]
    + [f"coalesce(isfinite({c}), false)" for c in FEATURES + ("flow_iat_mean", "init_win_fwd", "active_mean")]
)

# Clean records as a SQL common table expression: complete, allowed label, one row per record id.
CLEAN_RECORDS_SQL = f"""clean AS (
    SELECT DISTINCT * FROM flow_records
    WHERE {_PRESENT_SQL} AND label IN ({_ALLOWED_SQL})
)"""


def clean_flows(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Clean flow records of a data folder, optionally only ``columns`` of them."""
    return clean.clean_records(tables.flow_records(spark, data_dir), columns=columns)


def nullify_non_finite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw flow records with NaN and infinities turned into null in every floating column."""
    return clean.nullify_non_finite(tables.flow_records(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw flow records with no missing value in any column; repeats stay."""
    return clean.drop_incomplete(tables.flow_records(spark, data_dir))


def filter_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw flow records whose label is exactly one of the 12 allowed classes."""
    return clean.filter_labels(tables.flow_records(spark, data_dir))


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 19 model features and the label of every raw flow record."""
    return clean.select_features(tables.flow_records(spark, data_dir), with_label=True)


def rename_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flow record's features under the detection log's display names."""
    return clean.rename_features(tables.flow_records(spark, data_dir).select("record_id", *FEATURES), "display")


def strip_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbox lines without label or prediction columns."""
    return clean.strip_labels(tables.flow_inbox(spark, data_dir))


def corpus_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: rows, repeated rows, and incomplete, disallowed and clean records."""
    return clean.corpus_quality_report(tables.flow_records(spark, data_dir))


CORPUS_QUALITY_REPORT_SQL = f"""
WITH per_record AS (
    SELECT source_file, record_id, count(*) AS copies,
           bool_or(NOT ({_PRESENT_SQL})) AS incomplete,
           bool_or(label IS NULL OR label NOT IN ({_ALLOWED_SQL})) AS disallowed
    FROM flow_records GROUP BY source_file, record_id
)
SELECT source_file,
       CAST(sum(copies) AS BIGINT) AS n_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS n_repeated,
       CAST(count(*) FILTER (WHERE incomplete) AS BIGINT) AS n_incomplete,
       CAST(count(*) FILTER (WHERE NOT incomplete AND disallowed) AS BIGINT) AS n_disallowed,
       CAST(count(*) FILTER (WHERE NOT incomplete AND NOT disallowed) AS BIGINT) AS n_clean
FROM per_record GROUP BY source_file
"""


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that cleaning removes, with the reason; written beside the clean table.

    The classified records are checkpointed once; the clean and quarantine tables are both written
    from that copy, and the quarantine table is read back.
    """
    run = new_run_dir(spark, "quarantine")
    classified = clean.classify_records(tables.flow_records(spark, data_dir)).checkpoint(eager=True)
    write_table(classified.where(F.col("reason").isNull()).drop("reason"), f"{run}/clean")
    write_table(
        classified.where(F.col("reason").isNotNull()).select("record_id", "source_file", LABEL, "reason"),
        f"{run}/quarantine",
    )
    return spark.read.parquet(f"{run}/quarantine")


QUARANTINE_BAD_ROWS_SQL = f"""
SELECT DISTINCT record_id, source_file, label,
       CASE WHEN NOT ({_PRESENT_SQL}) THEN 'incomplete' ELSE 'disallowed_label' END AS reason
FROM flow_records
WHERE NOT ({_PRESENT_SQL}) OR label NOT IN ({_ALLOWED_SQL})
"""


def encode_with_vocabulary(df: DataFrame, vocab: DataFrame, label: str = LABEL, out: str = "label_id") -> DataFrame:
    """Look up each label's id in a (label_id, label) vocabulary; an unseen label fails the job.

    The vocabulary has one row per class and is inlined as a literal map.
    """
    pairs = [(r["label"], int(r["label_id"])) for r in vocab.limit(100_001).collect()]
    if len(pairs) > 100_000:
        raise ValueError("label vocabulary too large to inline")
    mapping = F.create_map(*[x for lab, i in pairs for x in (F.lit(lab), F.lit(i))])
    found = mapping[F.col(label)]
    return df.withColumn(
        out,
        F.when(found.isNull(), F.raise_error(F.concat(F.lit("label not in vocabulary: "), F.coalesce(F.col(label), F.lit("NULL")))))
        .otherwise(found)
        .cast("int"),
    )


def prepare_labelled_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled training table: record id, 19 features, label and label id; written once."""
    cleaned = clean_flows(spark, data_dir, ["record_id", *FEATURES, LABEL])
    run = new_run_dir(spark, "labelled")
    write_table(cleaned, f"{run}/clean")
    stored = spark.read.parquet(f"{run}/clean")
    vocab = aggregates.fit_label_vocabulary(stored)
    write_table(encode_with_vocabulary(stored, vocab), f"{run}/labelled")
    return spark.read.parquet(f"{run}/labelled")


PREPARE_LABELLED_FLOWS_SQL = f"""
WITH {CLEAN_RECORDS_SQL},
vocab AS (SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS label_id
          FROM (SELECT DISTINCT label FROM clean))
SELECT record_id, {", ".join(FEATURES)}, label, label_id FROM clean JOIN vocab USING (label)
"""


def fit_label_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clean labels in code-point order, numbered from 0."""
    return aggregates.fit_label_vocabulary(clean_flows(spark, data_dir, ["record_id", LABEL]))


FIT_LABEL_VOCABULARY_SQL = f"""
WITH {CLEAN_RECORDS_SQL}
SELECT CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS label_id, label
FROM (SELECT DISTINCT label FROM clean)
"""


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows per label, largest first."""
    return aggregates.label_distribution(clean_flows(spark, data_dir, ["record_id", LABEL]))


LABEL_DISTRIBUTION_SQL = f"""
WITH {CLEAN_RECORDS_SQL}
SELECT label, count(*) AS n_rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, label) AS INTEGER) AS rank
FROM clean GROUP BY label
"""


def training_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training flows per class left after cleaning and the 20% per-label holdout."""
    return aggregates.training_class_counts(clean_flows(spark, data_dir, ["record_id", LABEL]))


TRAINING_CLASS_COUNTS_SQL = f"""
WITH {CLEAN_RECORDS_SQL}
SELECT label, count(*) - CASE WHEN count(*) >= 5 THEN floor(count(*) / 5) ELSE 0 END AS n_rows
FROM clean GROUP BY label
"""


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population standard deviation of each feature over all clean rows."""
    return aggregates.fit_scaler(saved(clean_flows(spark, data_dir, ["record_id", *FEATURES]), "clean-features"))


FIT_SCALER_SQL = f"""
WITH {CLEAN_RECORDS_SQL}
SELECT CAST(i - 1 AS INTEGER) AS feature_idx, f AS feature, avg(v) AS mean,
       CASE WHEN stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS scale
FROM (
    SELECT unnest(range(1, {len(FEATURES) + 1})) AS i,
           unnest([{", ".join("'" + f + "'" for f in FEATURES)}]) AS f,
           unnest([{", ".join(FEATURES)}]) AS v
    FROM clean
) GROUP BY i, f
"""


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with features as z-scores under the current bundle's scaler."""
    scaler = bundles.bundle_from_tables(spark, data_dir).scaler
    return aggregates.standardize(clean_flows(spark, data_dir, ["record_id", *FEATURES]), scaler, keep=["record_id"])


STANDARDIZE_SQL = f"""
WITH {CLEAN_RECORDS_SQL},
s AS (SELECT * FROM bundle_scaler WHERE bundle_id = (SELECT max(bundle_id) FROM bundle_scaler))
SELECT record_id, {", ".join(f"({f} - (SELECT mean FROM s WHERE feature_idx = {i})) / (SELECT scale FROM s WHERE feature_idx = {i}) AS {f}" for i, f in enumerate(FEATURES))}
FROM clean
"""


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label id of every clean record under the current bundle's vocabulary."""
    vocab = bundles.bundle_from_tables(spark, data_dir).labels.select(F.col("class_id").alias("label_id"), LABEL)
    return encode_with_vocabulary(clean_flows(spark, data_dir, ["record_id", LABEL]), vocab)


ENCODE_LABELS_SQL = f"""
WITH {CLEAN_RECORDS_SQL}
SELECT record_id, label, class_id AS label_id FROM clean
JOIN (SELECT * FROM bundle_labels WHERE bundle_id = (SELECT max(bundle_id) FROM bundle_labels)) USING (label)
"""


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive row ids from 0 over all raw records in record-id order, stored once."""
    raw = tables.flow_records(spark, data_dir).select("record_id")
    return with_global_position(raw, ["record_id"], name="row_id").select("row_id", "record_id")


ASSIGN_ROW_IDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY record_id) - 1 AS BIGINT) AS row_id, record_id FROM flow_records
"""


def shuffle_rows(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A seeded random permutation of the clean records: (record_id, position)."""
    return sampling.shuffle_rows(clean_flows(spark, data_dir, ["record_id"]), seed=seed)


def stratified_holdout(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Exactly floor(20%) of each label's clean rows, chosen by a seeded hash."""
    return sampling.stratified_holdout(saved(clean_flows(spark, data_dir, ["record_id", LABEL]), "clean"), seed=seed)


TAKE_PER_LABEL_QUOTAS = {lab: (100 if lab == "BENIGN" else 0 if lab == "DoS Hulk" else 10) for lab in DISPLAY_LABELS}


def take_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first rows of each label by record id under per-label quotas (BENIGN 100, DoS Hulk 0,
    others 10)."""
    picked = sampling.take_per_label(clean_flows(spark, data_dir, ["record_id", LABEL]), TAKE_PER_LABEL_QUOTAS)
    return picked.select("position", F.col("rank").cast("int"), "record_id", LABEL)


TAKE_PER_LABEL_SQL = f"""
WITH {CLEAN_RECORDS_SQL},
q AS (SELECT * FROM (VALUES {", ".join(f"({i}, '{lab}', {TAKE_PER_LABEL_QUOTAS[lab]})" for i, lab in enumerate(DISPLAY_LABELS))}) t(position, label, quota)),
ranked AS (SELECT record_id, label, row_number() OVER (PARTITION BY label ORDER BY record_id) AS rank FROM clean)
SELECT CAST(q.position AS INTEGER) AS position, CAST(rank AS INTEGER) AS rank, record_id, label
FROM ranked JOIN q USING (label) WHERE rank <= q.quota
"""

REPLAY_QUOTA = 25


def replay_batch(spark: SparkSession, data_dir: str, quota: int = REPLAY_QUOTA) -> DataFrame:
    """A replay selection: up to ``quota`` clean rows per label by record id, labels in display
    order, numbered 1.. as ``replay_pos``; features only."""
    cleaned = clean_flows(spark, data_dir, ["record_id", LABEL, *FEATURES])
    picked = sampling.take_per_label(cleaned, {lab: quota for lab in DISPLAY_LABELS})
    # The selection holds at most 12 x quota rows; a global order over it is tiny.
    pos = F.row_number().over(Window.orderBy("position", "rank")).cast("bigint")
    return picked.select(pos.alias("replay_pos"), *FEATURES)


def replay_to_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay known flows into a new inbox (labels stripped) and return the appended batch."""
    batch = replay_batch(spark, data_dir)
    inbox = new_run_dir(spark, "replay-inbox")
    append_to_inbox(batch, inbox, order_by="replay_pos", keep=["replay_pos"])
    return spark.read.parquet(inbox).select("replay_pos", *FEATURES)


REPLAY_TO_INBOX_SQL = f"""
WITH {CLEAN_RECORDS_SQL},
ranked AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY record_id) AS rank FROM clean),
pos AS (SELECT * FROM (VALUES {", ".join(f"({i}, '{lab}')" for i, lab in enumerate(DISPLAY_LABELS))}) t(position, label))
SELECT CAST(row_number() OVER (ORDER BY position, rank) AS BIGINT) AS replay_pos, {", ".join(FEATURES)}
FROM ranked JOIN pos USING (label) WHERE rank <= {REPLAY_QUOTA}
"""


def shuffle_replay_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replay batch in a fresh random order, renumbered from 1 as ``seq``.

    The caller gives no seed: one is drawn on the driver for this call, and the order is a hash of
    it, so a recomputed partition (after a lost executor) keeps the same order within the run.
    """
    seed = secrets.randbits(62)
    batch = replay_batch(spark, data_dir).withColumn("_r", sampling.seeded_hash(seed, "replay", "replay_pos"))
    # The batch holds at most 12 x quota rows, so one ordering window over it stays small.
    order = Window.orderBy("_r", "replay_pos")
    return batch.select(F.row_number().over(order).cast("bigint").alias("seq"), "replay_pos", *FEATURES)


def assign_splits(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Holdout (20% per label), then a 70/30 stratified train/validation split of the rest.

    The split table is written once; the holdout's features and label are written as CSV with a
    header into a new holdout version. Returns (record_id, label, split).
    """
    from flowsift.plans.training import split_clean_flows

    run = new_run_dir(spark, "splits")
    splits = split_clean_flows(spark, data_dir, run, seed=seed)
    return splits.select("record_id", LABEL, "split")


def append_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbox lines as one ordered union of batches: batch_no, seq, entry_id, features."""
    inbox = tables.flow_inbox(spark, data_dir)
    return ordered_union(inbox, batch_col="batch_file", order_col="entry_id").select(
        "batch_no", "seq", "entry_id", *FEATURES
    )


APPEND_BATCHES_SQL = f"""
SELECT CAST(dense_rank() OVER (ORDER BY batch_file) - 1 AS INTEGER) AS batch_no,
       CAST(row_number() OVER (ORDER BY batch_file, entry_id) AS BIGINT) AS seq,
       entry_id, {", ".join(FEATURES)}
FROM flow_inbox
"""


def scan_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct targets per source, hour and day; the days come from the stored hourly sketches."""
    return suspects.scan_suspects(saved(suspects.hourly_targets(tables.flow_records(spark, data_dir)), "hourly-targets"))


def beacon_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How regularly each pair of hosts talks."""
    return suspects.beacon_pairs(tables.flow_records(spark, data_dir))


BEACON_PAIRS_SQL = """
WITH contacts AS (SELECT DISTINCT src_ip, dst_ip, started_at FROM flow_records
                  WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL AND started_at IS NOT NULL),
gaps AS (SELECT src_ip, dst_ip, epoch_us(started_at)
                - lag(epoch_us(started_at)) OVER (PARTITION BY src_ip, dst_ip ORDER BY started_at) AS gap FROM contacts),
medians AS (SELECT src_ip, dst_ip, count(gap) AS n, median(gap) AS mid FROM gaps GROUP BY ALL HAVING count(gap) > 1)
SELECT src_ip, dst_ip, n + 1 AS n_contacts, mid / 1e6 AS interval_s,
       count(*) FILTER (WHERE abs(gap - mid) <= mid / 8) / n AS regular_share
FROM gaps JOIN medians USING (src_ip, dst_ip) GROUP BY src_ip, dst_ip, n, mid
"""


def holdout_leakage(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Per label: training-pool rows after the seeded 20% holdout, and how many of them equal a
    holdout row on the 19 features and label (the copies an identity purge leaves in training).

    The holdout's distinct value keys are joined to the pool; each pool row is counted once.
    """
    cleaned = saved(clean_flows(spark, data_dir, ["record_id", *FEATURES, LABEL]), "clean")
    held = sampling.in_holdout(cleaned, seed=seed)
    marked = flag_matches(cleaned.where(~held), cleaned.where(held), value_key_columns(), "_leak")
    return marked.groupBy(LABEL).agg(
        F.count(F.lit(1)).alias("pool_rows"),
        F.count(F.when(F.col("_leak"), 1)).alias("leaked_rows"),
    )


_DOUBLE_COLUMNS = FEATURES + ("flow_iat_mean", "init_win_fwd", "active_mean")
_ALL_COLUMNS = ("record_id", "source_file", "flow_key", "src_ip", "src_port", "dst_ip", "dst_port", "started_at") + _DOUBLE_COLUMNS + ("label",)

NULLIFY_NON_FINITE_SQL = "SELECT " + ", ".join(
    f"CASE WHEN isfinite({c}) THEN {c} END AS {c}" if c in _DOUBLE_COLUMNS else c for c in _ALL_COLUMNS
) + " FROM flow_records"

DROP_INCOMPLETE_SQL = f"SELECT * FROM flow_records WHERE {_PRESENT_SQL}"

FILTER_LABELS_SQL = f"SELECT * FROM flow_records WHERE label IN ({_ALLOWED_SQL})"

SELECT_FEATURES_SQL = f"SELECT {", ".join(FEATURES)}, label FROM flow_records"

STRIP_LABELS_SQL = f"SELECT entry_id, batch_file, landed_at, {", ".join(FEATURES)} FROM flow_inbox"

