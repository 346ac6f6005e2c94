"""Jobs that score flows with a deployed bundle and evaluate the predictions.

The bundle is compiled once per job on the driver (it is small and its size is checked); scoring is
a narrow projection over the flows, and every report is an aggregation over the scored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsift.functions.times import hour_start
from flowsift.functions.trees import CompiledModel, compile_bundle
from flowsift.functions.values import finite_or_null
from flowsift.operators import aggregates, incidents, metrics, scoring, suspects, traces
from flowsift.operators.ids import with_running_sums
from flowsift.operators.neighbours import nearest_points
from flowsift.plans.flows import CLEAN_RECORDS_SQL, clean_flows, encode_with_vocabulary
from flowsift.schema import BENIGN, DISPLAY_LABELS, FEATURES, LABEL, PREDICTION
from flowsift.session import new_run_dir, saved
from flowsift.sources import bundle as bundles
from flowsift.sources import tables
from flowsift.sources.flowfiles import read_holdout


def current_model(spark: SparkSession, data_dir: str, bundle_id: int | None = None) -> CompiledModel:
    """The data folder's bundle (the newest version by default), compiled for scoring."""
    return compile_bundle(bundles.bundle_from_tables(spark, data_dir, bundle_id))


def score_flow_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One detection per raw flow record (repeats and dirty rows included): record id,
    prediction, unscaled features."""
    model = current_model(spark, data_dir)
    return scoring.score_flows(tables.flow_records(spark, data_dir), model, keys=["record_id"])


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning class id of every inbox line."""
    model = current_model(spark, data_dir)
    inbox = tables.flow_inbox(spark, data_dir).select("entry_id", *FEATURES)
    return scoring.predict_class(inbox, model).select("entry_id", F.col("class_id").cast("int"))


def class_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class margin of every inbox line: (entry_id, class_id, margin)."""
    model = current_model(spark, data_dir)
    return scoring.class_margins(tables.flow_inbox(spark, data_dir), model, keys=["entry_id"])


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class id of every inbox line turned back into its label."""
    model = current_model(spark, data_dir)
    ids = scoring.predict_class(tables.flow_inbox(spark, data_dir).select("entry_id", *FEATURES), model)
    return scoring.decode_labels(ids, model).select("entry_id", F.col("class_id").cast("int"), LABEL)


def save_load_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the current bundle as a new version, load the newest version back, score the inbox."""
    root = new_run_dir(spark, "bundles")
    bundles.save_bundle(bundles.bundle_from_tables(spark, data_dir), root)
    model = compile_bundle(bundles.load_bundle(spark, root))
    inbox = tables.flow_inbox(spark, data_dir)
    return scoring.score_flows(inbox, model, keys=["entry_id"]).select("entry_id", PREDICTION)


def compare_bundle_versions(spark: SparkSession, data_dir: str, old: int = 1, new: int | None = None) -> DataFrame:
    """How inbox predictions move from bundle ``old`` to bundle ``new`` (the newest by default)."""
    old_model = current_model(spark, data_dir, old)
    new_model = current_model(spark, data_dir, new)
    inbox = tables.flow_inbox(spark, data_dir).select("entry_id", *FEATURES)
    # Both models score the same scan in one narrow projection; only the pair counts shuffle.
    a = scoring.predict_class(inbox, old_model, out="_old")
    b = scoring.predict_class(a, new_model, out="_new")
    pairs = b.select(
        scoring.class_label(old_model, F.col("_old")).alias("old_prediction"),
        scoring.class_label(new_model, F.col("_new")).alias("new_prediction"),
    )
    return pairs.groupBy("old_prediction", "new_prediction").agg(F.count(F.lit(1)).alias("n"))


def scoring_drift(spark: SparkSession, data_dir: str, old: int = 1, new: int | None = None) -> DataFrame:
    """Per hour of arrival and label: the share of inbox lines that the new and the old bundle
    predict as that label. One scan scores both; one aggregation with a row per hour counts."""
    models = current_model(spark, data_dir, new), current_model(spark, data_dir, old)
    labels = sorted({*models[0].labels, *models[1].labels})
    scored = tables.flow_inbox(spark, data_dir).select("landed_at", *FEATURES)
    for model, out in zip(models, ("_new", "_old"), strict=True):
        scored = scoring.predict_class(scored, model, out=out)
    hour = hour_start(F.col("landed_at"))
    named = [scoring.class_label(m, F.col(c)).alias(c) for m, c in zip(models, ("_new", "_old"), strict=True)]
    counts = [F.count_if(F.col(c) == lab).alias(f"{c}{i}") for i, lab in enumerate(labels) for c in ("_new", "_old")]
    hours = scored.select(hour.alias("hour"), *named).groupBy("hour").agg(F.count(F.lit(1)).alias("n_lines"), *counts)
    share = lambda name: F.col(name) / F.col("n_lines")
    rows = [
        F.struct(F.lit(lab).alias("label"), share(f"_new{i}").alias("current_share"), share(f"_old{i}").alias("previous_share"))
        for i, lab in enumerate(labels)
    ]
    filled = hours.select("hour", "n_lines", F.inline(F.array(*rows)))
    return filled.select("hour", "label", "n_lines", "current_share", "previous_share")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model feature: how far the queued flows have moved from the clean labelled ones.

    ``drift`` is the largest difference between the two sets' shares of values up to any x, from exact
    counts of distinct values; null, NaN and infinite inbox values are counted as missing and left out.
    """
    def counted(df: DataFrame, name: str) -> DataFrame:
        values = [F.struct(F.lit(i).alias("feature_idx"), finite_or_null(F.col(f)).alias("x")) for i, f in enumerate(FEATURES)]
        other = "_inbox" if name == "_clean" else "_clean"
        counts = df.select(F.inline(F.array(*values))).groupBy("feature_idx", "x").agg(F.count(F.lit(1)).alias(name))
        return counts.withColumn(other, F.lit(0).cast("bigint"))

    clean = counted(clean_flows(spark, data_dir, ["record_id", *FEATURES]), "_clean")
    both = clean.unionByName(counted(tables.flow_inbox(spark, data_dir), "_inbox"))
    both = saved(both.groupBy("feature_idx", "x").agg(F.sum("_clean").alias("_clean"), F.sum("_inbox").alias("_inbox")), "values")
    present = F.col("x").isNotNull()
    totals = both.groupBy("feature_idx").agg(
        *[F.sum(F.when(present, F.col(c))).alias(f"{c}_all") for c in ("_clean", "_inbox")],
        F.sum(F.when(~present, F.col("_inbox"))).alias("n_missing"),
    )
    sums = with_running_sums(both.where(present), ["x"], ["_clean", "_inbox"], group="feature_idx")
    share = lambda c: F.col(f"{c}_cum") / F.nullif(F.col(f"{c}_all"), F.lit(0))
    drift = sums.join(F.broadcast(totals), "feature_idx").groupBy("feature_idx").agg(
        F.max(F.abs(share("_clean") - share("_inbox"))).alias("drift")
    )
    names = spark.createDataFrame(list(enumerate(FEATURES)), "feature_idx int, feature string")
    # One row per feature on every side.
    return names.join(F.broadcast(totals), "feature_idx", "left").join(F.broadcast(drift), "feature_idx", "left").select(
        "feature_idx", "feature", "drift", F.coalesce("n_missing", F.lit(0)).cast("bigint").alias("n_missing")
    )


def feature_importance(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Top features of the current bundle by number of splits that use them."""
    b = bundles.bundle_from_tables(spark, data_dir)
    return feature_importance_of(b, top)


def feature_importance_of(b: bundles.Bundle, top: int = 20) -> DataFrame:
    """Features of a bundle ranked by the number of splits that use them, top ``top``."""
    counts = b.trees.where(F.col("feature_idx").isNotNull()).groupBy("feature_idx").agg(
        F.count(F.lit(1)).alias("n_splits")
    )
    # At most one row per feature: the un-partitioned ranking window sees 19 rows.
    ranked = counts.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("n_splits"), F.col("feature_idx"))).cast("int")
    ).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(b.scaler.select("feature_idx", "feature")), "feature_idx", "left").select(
        "feature_idx", "feature", "n_splits", "rank"
    )


FEATURE_IMPORTANCE_SQL = """
WITH b AS (SELECT max(bundle_id) AS id FROM bundle_trees),
c AS (SELECT feature_idx, count(*) AS n_splits FROM bundle_trees, b
      WHERE bundle_id = b.id AND feature_idx IS NOT NULL GROUP BY feature_idx),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY n_splits DESC, feature_idx) AS INTEGER) AS rank FROM c)
SELECT r.feature_idx, s.feature, r.n_splits, r.rank FROM r, b
JOIN bundle_scaler s ON s.bundle_id = b.id AND s.feature_idx = r.feature_idx
WHERE r.rank <= 20
"""


def evaluation_rows(spark: SparkSession, data_dir: str, model: CompiledModel) -> DataFrame:
    """Clean labelled flows with the bundle's prediction: record id, label, prediction, file, host."""
    cleaned = clean_flows(spark, data_dir, ["record_id", LABEL, "source_file", "dst_ip", *FEATURES])
    return scoring.predict_labels(cleaned, model, keys=["record_id", LABEL, "source_file", "dst_ip"])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense class-by-class counts of actual against predicted labels (144 rows)."""
    model = current_model(spark, data_dir)
    rows = evaluation_rows(spark, data_dir, model)
    return metrics.confusion_matrix(rows, model.labels).select("actual", "predicted", "n")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class over the clean labelled flows."""
    model = current_model(spark, data_dir)
    rows = evaluation_rows(spark, data_dir, model)
    return metrics.classification_report(rows, model.labels).select(LABEL, "precision", "recall", "f1", "support")


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, macro average and support-weighted average rows of the report."""
    model = current_model(spark, data_dir)
    return metrics.report_summary(evaluation_rows(spark, data_dir, model), model.labels)


def class_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluation rows per true class in class-id order."""
    model = current_model(spark, data_dir)
    return metrics.class_support(clean_flows(spark, data_dir, ["record_id", LABEL]), model.labels, model.class_ids)


def support_vs_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support beside F1 per class."""
    model = current_model(spark, data_dir)
    rows = evaluation_rows(spark, data_dir, model)
    return metrics.classification_report(rows, model.labels).select(LABEL, "support", "f1")


def alert_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per attack class, the lead over BENIGN an alert needs so that at most 0.1% of benign flows raise
    it, and the share of that class's flows which still do."""
    model = current_model(spark, data_dir)
    scored = scoring.with_margins(clean_flows(spark, data_dir, ["record_id", *FEATURES, LABEL]), model)
    leads = saved(metrics.alert_leads(scored, model.labels), "leads")
    return metrics.alert_thresholds(leads, model.labels)


def attack_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows predicted as attacks, rolled up into incidents per attacked host and class."""
    model = current_model(spark, data_dir)
    columns = ["record_id", "src_ip", "dst_ip", "started_at"]
    attacks = scoring.predict_labels(tables.flow_records(spark, data_dir), model, keys=columns).where(F.col(PREDICTION) != BENIGN)
    return incidents.attack_incidents(attacks.dropDuplicates(["record_id"]))


def flows_during_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All traffic of every attacked host while an incident on it lasted."""
    found = saved(attack_incidents(spark, data_dir), "incidents")
    columns = ["record_id", "src_ip", "dst_ip", "started_at", "flow_duration"]
    flows = tables.flow_records(spark, data_dir).select(*columns).dropDuplicates(["record_id"])
    return incidents.flows_during_incidents(found, flows)


def _detected_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flow once, with its ends, start and predicted class."""
    model = current_model(spark, data_dir)
    columns = ["record_id", "src_ip", "dst_ip", "started_at"]
    return scoring.predict_labels(tables.flow_records(spark, data_dir), model, keys=columns).dropDuplicates(["record_id"])


def attack_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts that were scanned, then had passwords guessed, then were infiltrated, with the times of each step."""
    return traces.attack_stages(_detected_flows(spark, data_dir))


def preceding_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every detected attack the flow by which its source contacted another host just before."""
    return traces.preceding_contacts(saved(_detected_flows(spark, data_dir), "detected-flows"))


def heavy_subnets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The narrowest source subnets that each send at least 1% of all detected attack flows."""
    return suspects.heavy_subnets(_detected_flows(spark, data_dir))


def explain_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three features per detected attack that speak most for it."""
    return scoring.explain_attacks(tables.flow_records(spark, data_dir), current_model(spark, data_dir))


def flow_points(spark: SparkSession, data_dir: str, bundle_id: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(id, x) of the queued and of the clean labelled flows: 19 z-values, with 0 for a missing one."""
    scaler = bundles.bundle_from_tables(spark, data_dir, bundle_id).scaler.orderBy("feature_idx").collect()  # a row per feature
    z = [finite_or_null((F.col(s["feature"]) - s["mean"]) / s["scale"]) for s in scaler]
    x = F.array(*[F.coalesce(v, F.lit(0.0)) for v in z]).alias("x")
    inbox, clean = tables.flow_inbox(spark, data_dir), clean_flows(spark, data_dir, ["record_id", *FEATURES])
    return inbox.select(F.col("entry_id").alias("id"), x), clean.select(F.col("record_id").alias("id"), x)


def unfamiliar_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every queued flow is from the nearest flow the model was trained on, and which one that is.

    Flows far from all others are new kinds of traffic, worth labelling next. The distance may be up to 10%
    above the smallest one.
    """
    found = nearest_points(*flow_points(spark, data_dir))
    return found.select(F.col("id").alias("entry_id"), "distance", F.col("nearest").alias("record_id"))


def misclassified_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean labelled flow whose prediction differs from its label."""
    model = current_model(spark, data_dir)
    rows = evaluation_rows(spark, data_dir, model)
    return rows.where(F.col(LABEL) != F.col(PREDICTION)).select("record_id", LABEL, PREDICTION, "source_file", "dst_ip")


def detection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions per display label over every raw flow record, zero-filled."""
    return aggregates.detection_counts(score_flow_table(spark, data_dir))



def evaluate_holdout_folder(
    spark: SparkSession, holdout_root: str, model: CompiledModel, split: str = "holdout"
) -> DataFrame:
    """Re-read the current holdout, encode its labels (an unseen label fails the job), score it
    and report per-class metrics marked with ``split``."""
    holdout = read_holdout(spark, holdout_root)
    known = F.coalesce(F.col(LABEL).isin(model.labels), F.lit(False))
    # Asked for on its own: a report that never reads the label ids would not compute their check.
    if unseen := holdout.where(~known).select(LABEL).first():
        raise ValueError(f"label not in vocabulary: {unseen[LABEL]}")
    vocab = spark.createDataFrame(list(zip(model.class_ids, model.labels)), "label_id int, label string")
    encoded = encode_with_vocabulary(holdout, vocab)
    scored = scoring.predict_labels(encoded, model, keys=[LABEL, "label_id"])
    report = metrics.classification_report(scored, model.labels)
    return report.select(F.lit(split).alias("split"), LABEL, "precision", "recall", "f1", "support")


# The tree walk stated in SQL, over any input ``inp(k, <19 features>)`` with a unique key ``k``:
# every row starts at node 0 of every tree of the chosen bundle, follows default_left on a missing
# z and z < threshold otherwise; a class margin is the sum of the leaves reached. ``margins`` has
# (k, class_id, margin) for every class of the vocabulary, ``predicted`` the winning class (largest
# margin, lowest class id on ties) and its label.
def walk_sql(bundle: str) -> str:
    """SQL common table expressions that score ``inp`` with the trees of bundle ``bundle``."""
    return f"""
s AS (SELECT * FROM bundle_scaler WHERE bundle_id = {bundle}),
t AS (SELECT * FROM bundle_trees WHERE bundle_id = {bundle}),
v AS (SELECT * FROM bundle_labels WHERE bundle_id = {bundle}),
x AS (UNPIVOT (SELECT * FROM inp) ON {", ".join(FEATURES)} INTO NAME feature VALUE xv),
z AS (SELECT x.k, s.feature_idx,
             CASE WHEN isfinite((x.xv - s.mean) / s.scale) THEN (x.xv - s.mean) / s.scale END AS z
      FROM x JOIN s USING (feature)),
walk(k, tree_round, class_id, node_id) AS (
    SELECT k, tree_round, class_id, 0 FROM inp, (SELECT DISTINCT tree_round, class_id FROM t)
    UNION ALL
    SELECT w.k, w.tree_round, w.class_id,
           CASE WHEN z.z IS NULL THEN (CASE WHEN n.default_left THEN n.left_id ELSE n.right_id END)
                WHEN z.z < n.threshold THEN n.left_id ELSE n.right_id END
    FROM walk w
    JOIN t n ON n.tree_round = w.tree_round AND n.class_id = w.class_id AND n.node_id = w.node_id
    LEFT JOIN z ON z.k = w.k AND z.feature_idx = n.feature_idx
    WHERE n.leaf IS NULL
),
leaves AS (SELECT w.k, w.class_id, sum(n.leaf) AS margin FROM walk w
           JOIN t n ON n.tree_round = w.tree_round AND n.class_id = w.class_id AND n.node_id = w.node_id
           WHERE n.leaf IS NOT NULL GROUP BY w.k, w.class_id),
margins AS (SELECT inp.k, v.class_id, coalesce(l.margin, 0.0) AS margin
            FROM inp CROSS JOIN v LEFT JOIN leaves l ON l.k = inp.k AND l.class_id = v.class_id),
ranked AS (SELECT k, class_id, row_number() OVER (PARTITION BY k ORDER BY margin DESC, class_id) AS r FROM margins),
predicted AS (SELECT r.k, r.class_id, v.label AS prediction FROM ranked r JOIN v USING (class_id) WHERE r.r = 1)"""


CURRENT_BUNDLE_SQL = "(SELECT max(bundle_id) FROM bundle_labels)"
_INBOX_INPUT = f"inp AS (SELECT entry_id AS k, {", ".join(FEATURES)} FROM flow_inbox)"

PREDICT_CLASS_SQL = f"""
WITH RECURSIVE {_INBOX_INPUT}, {walk_sql(CURRENT_BUNDLE_SQL)}
SELECT k AS entry_id, CAST(class_id AS INTEGER) AS class_id FROM predicted
"""

DECODE_LABELS_SQL = f"""
WITH RECURSIVE {_INBOX_INPUT}, {walk_sql(CURRENT_BUNDLE_SQL)}
SELECT k AS entry_id, CAST(class_id AS INTEGER) AS class_id, prediction AS label FROM predicted
"""

CLASS_MARGINS_SQL = f"""
WITH RECURSIVE {_INBOX_INPUT}, {walk_sql(CURRENT_BUNDLE_SQL)}
SELECT k AS entry_id, CAST(class_id AS INTEGER) AS class_id, margin FROM margins
"""

COMPARE_BUNDLE_VERSIONS_SQL = f"""
WITH RECURSIVE {_INBOX_INPUT},
old AS (WITH RECURSIVE {walk_sql("1")} SELECT k, prediction FROM predicted),
new AS (WITH RECURSIVE {walk_sql(CURRENT_BUNDLE_SQL)} SELECT k, prediction FROM predicted)
SELECT old.prediction AS old_prediction, new.prediction AS new_prediction, count(*) AS n
FROM old JOIN new USING (k) GROUP BY 1, 2
"""

SCORE_FLOW_TABLE_SQL = f"""
WITH RECURSIVE inp AS (SELECT DISTINCT record_id AS k, {", ".join(FEATURES)} FROM flow_records), {walk_sql(CURRENT_BUNDLE_SQL)}
SELECT r.record_id, p.prediction, {", ".join("r." + f for f in FEATURES)}
FROM flow_records r JOIN predicted p ON p.k = r.record_id
"""

DETECTION_COUNTS_SQL = f"""
WITH RECURSIVE inp AS (SELECT DISTINCT record_id AS k, {", ".join(FEATURES)} FROM flow_records), {walk_sql(CURRENT_BUNDLE_SQL)},
pos AS (SELECT * FROM (VALUES {", ".join(f"({i}, '{lab}')" for i, lab in enumerate(DISPLAY_LABELS))}) d(position, label)),
scored AS (SELECT p.prediction FROM flow_records r JOIN predicted p ON p.k = r.record_id)
SELECT CAST(pos.position AS INTEGER) AS position, pos.label, CAST(count(scored.prediction) AS BIGINT) AS n
FROM pos LEFT JOIN scored ON scored.prediction = pos.label GROUP BY pos.position, pos.label
"""

# Evaluation rows: clean records scored with the current bundle.
_EVAL_SQL = f"""WITH RECURSIVE {CLEAN_RECORDS_SQL},
inp AS (SELECT record_id AS k, {", ".join(FEATURES)} FROM clean), {walk_sql(CURRENT_BUNDLE_SQL)},
ev AS (SELECT c.record_id, c.label AS actual, p.prediction AS predicted, c.source_file, c.dst_ip
       FROM clean c JOIN predicted p ON p.k = c.record_id),
cls AS (SELECT class_id, label FROM v),
stats AS (
    SELECT cls.class_id, cls.label,
           (SELECT count(*) FROM ev WHERE ev.actual = cls.label AND ev.predicted = cls.label) AS tp,
           (SELECT count(*) FROM ev WHERE ev.actual = cls.label) AS support,
           (SELECT count(*) FROM ev WHERE ev.predicted = cls.label) AS n_pred
    FROM cls),
report AS (
    SELECT class_id, label, tp, support, n_pred,
           CASE WHEN n_pred = 0 THEN 0.0 ELSE tp / n_pred END AS precision,
           CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall
    FROM stats),
report_f1 AS (
    SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
    FROM report)"""

CONFUSION_MATRIX_SQL = f"""{_EVAL_SQL}
SELECT a.label AS actual, p.label AS predicted,
       CAST((SELECT count(*) FROM ev WHERE ev.actual = a.label AND ev.predicted = p.label) AS BIGINT) AS n
FROM cls a CROSS JOIN cls p
"""

CLASSIFICATION_REPORT_SQL = f"""{_EVAL_SQL}
SELECT label, precision, recall, f1, CAST(support AS BIGINT) AS support FROM report_f1
"""

SUPPORT_VS_F1_SQL = f"""{_EVAL_SQL}
SELECT label, CAST(support AS BIGINT) AS support, f1 FROM report_f1
"""

CLASS_SUPPORT_SQL = f"""{_EVAL_SQL}
SELECT CAST(class_id AS INTEGER) AS class_id, label, CAST(support AS BIGINT) AS support FROM report_f1
"""

REPORT_SUMMARY_SQL = f"""{_EVAL_SQL}
SELECT 'accuracy' AS name, CAST(NULL AS DOUBLE) AS precision, CAST(NULL AS DOUBLE) AS recall,
       (SELECT count(*) FROM ev WHERE actual = predicted) / (SELECT count(*) FROM ev) AS f1,
       (SELECT count(*) FROM ev) AS support
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), (SELECT count(*) FROM ev)
FROM report_f1 WHERE support > 0 OR n_pred > 0
UNION ALL
SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), (SELECT count(*) FROM ev)
FROM report_f1
"""

ALERT_THRESHOLDS_SQL = f"""WITH RECURSIVE {CLEAN_RECORDS_SQL},
inp AS (SELECT record_id AS k, {", ".join(FEATURES)} FROM clean), {walk_sql(CURRENT_BUNDLE_SQL)},
named AS (SELECT m.k, v.label AS alert, m.margin FROM margins m JOIN v USING (class_id)),
leads AS (SELECT c.label, a.alert, round(a.margin - b.margin, 6) AS lead
          FROM named a JOIN named b ON b.k = a.k AND b.alert = 'BENIGN' JOIN clean c ON c.record_id = a.k
          WHERE a.alert <> 'BENIGN'),
benign AS (SELECT alert, lead, rank() OVER (PARTITION BY alert ORDER BY lead DESC) - 1 AS above,
                  count(*) OVER (PARTITION BY alert) AS n FROM leads WHERE label = 'BENIGN'),
cut AS (SELECT alert, min(lead) AS threshold, max(above) AS false_alarms FROM benign WHERE above * 1000 <= n GROUP BY alert)
SELECT v.label, cut.threshold, coalesce(any_value(cut.false_alarms), 0) AS false_alarms, count(l.lead) AS support,
       CASE WHEN cut.threshold IS NOT NULL
            THEN coalesce(count(*) FILTER (WHERE l.lead > cut.threshold) / nullif(count(l.lead), 0), 0.0) END AS recall
FROM v LEFT JOIN cut ON cut.alert = v.label LEFT JOIN leads l ON l.alert = v.label AND l.label = v.label
WHERE v.label <> 'BENIGN' GROUP BY v.label, cut.threshold
"""

ATTACK_INCIDENTS_SQL = f"""WITH RECURSIVE one AS (SELECT DISTINCT * FROM flow_records),
inp AS (SELECT record_id AS k, {", ".join(FEATURES)} FROM one), {walk_sql(CURRENT_BUNDLE_SQL)},
attacks AS (SELECT one.dst_ip, one.src_ip, one.started_at, p.prediction
            FROM one JOIN predicted p ON p.k = one.record_id WHERE p.prediction <> 'BENIGN'),
marked AS (SELECT *, CASE WHEN started_at - lag(started_at) OVER w > INTERVAL 10 MINUTE THEN 1 ELSE 0 END AS opens
           FROM attacks WINDOW w AS (PARTITION BY dst_ip, prediction, started_at IS NULL ORDER BY started_at)),
runs AS (SELECT *, sum(opens) OVER (PARTITION BY dst_ip, prediction, started_at IS NULL ORDER BY started_at) AS run FROM marked)
SELECT dst_ip, prediction, min(started_at) AS first_at, max(started_at) AS last_at, count(*) AS n_flows,
       count(DISTINCT src_ip) AS n_sources
FROM runs GROUP BY dst_ip, prediction, started_at IS NULL, run
"""

FLOWS_DURING_INCIDENTS_SQL = f"""WITH flows AS (
    SELECT DISTINCT record_id, src_ip, dst_ip, started_at,
           CASE WHEN isfinite(flow_duration) AND flow_duration > 0 THEN flow_duration ELSE 0 END AS lasts FROM flow_records)
SELECT i.dst_ip, i.prediction, i.first_at, i.last_at, f.record_id
FROM ({ATTACK_INCIDENTS_SQL}) i JOIN flows f ON (f.src_ip = i.dst_ip OR f.dst_ip = i.dst_ip)
 AND f.started_at <= i.last_at AND f.started_at + to_microseconds(CAST(floor(f.lasts) AS BIGINT)) >= i.first_at
"""

# The latest earlier flow of an attack's source to another host.
PRECEDING_CONTACT_SQL = f"""WITH RECURSIVE one AS (SELECT DISTINCT * FROM flow_records),
inp AS (SELECT record_id AS k, {", ".join(FEATURES)} FROM one), {walk_sql(CURRENT_BUNDLE_SQL)},
attacks AS (SELECT one.* FROM one JOIN predicted p ON p.k = one.record_id WHERE p.prediction <> 'BENIGN')
SELECT a.record_id, b.record_id, b.dst_ip, b.started_at FROM attacks a
LEFT JOIN one b ON b.src_ip = a.src_ip AND b.dst_ip <> a.dst_ip AND b.started_at < a.started_at
QUALIFY row_number() OVER (PARTITION BY a.record_id ORDER BY b.started_at DESC NULLS LAST, b.record_id DESC) = 1
"""


# Shares over every hour with lines and every label of either bundle.
SCORING_DRIFT_SQL = f"""WITH RECURSIVE {_INBOX_INPUT},
new AS (WITH RECURSIVE {walk_sql(CURRENT_BUNDLE_SQL)} SELECT k, prediction FROM predicted),
old AS (WITH RECURSIVE {walk_sql("1")} SELECT k, prediction FROM predicted),
lines AS (SELECT date_trunc('hour', i.landed_at) AS hour, new.prediction AS p_new, old.prediction AS p_old
          FROM flow_inbox i JOIN new ON new.k = i.entry_id JOIN old ON old.k = i.entry_id),
names AS (SELECT DISTINCT label FROM bundle_labels WHERE bundle_id IN (1, {CURRENT_BUNDLE_SQL}))
SELECT hour, label, count(*) AS n_lines, count(*) FILTER (WHERE p_new = label) / count(*) AS current_share,
       count(*) FILTER (WHERE p_old = label) / count(*) AS previous_share
FROM lines CROSS JOIN names GROUP BY hour, label
"""

MISCLASSIFIED_FLOWS_SQL = f"""{_EVAL_SQL}
SELECT record_id, actual AS label, predicted AS prediction, source_file, dst_ip FROM ev WHERE actual <> predicted
"""


SAVE_LOAD_BUNDLE_SQL = f"""
WITH RECURSIVE {_INBOX_INPUT}, {walk_sql(CURRENT_BUNDLE_SQL)}
SELECT k AS entry_id, prediction FROM predicted
"""
