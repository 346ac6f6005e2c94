"""Training jobs: splits, bin cuts, root-split check, the boosted-tree trainer and retraining.

Retraining runs the whole pipeline: clean the exports, hold out 20% per label (written as
CSV), purge rows equal to holdout rows from a copy of the exports, fit the scaler on all clean rows,
split the rest 70/30, fit the model on the scaled training split, save a new bundle version and
write the validation report, confusion matrix and feature importance. The running scorer's bundle
and the inbox are not touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsift.functions.trees import compile_bundle
from flowsift.operators import aggregates, boosting, metrics, sampling, scoring
from flowsift.operators.joins import exclude_by_value, value_key_columns
from flowsift.plans.evaluation import evaluate_holdout_folder, feature_importance_of
from flowsift.plans.flows import CLEAN_RECORDS_SQL, clean_flows, encode_with_vocabulary
from flowsift.schema import FEATURES, LABEL
from flowsift.session import checkpoint_root, new_run_dir
from flowsift.sources import bundle as bundles
from flowsift.sources import tables
from flowsift.sources.flowfiles import read_holdout, write_holdout, write_residual_corpus, write_table


def split_clean_flows(spark: SparkSession, data_dir: str, run: str, seed: int = 42) -> DataFrame:
    """Clean, hold out 20% per label, split the rest 70/30; store the splits once.

    Writes ``run/clean`` (record id, features, label), ``run/splits`` (the same with the split) and the
    holdout's features and label as a new version below ``run/holdout``. Returns the stored splits.
    """
    write_table(clean_flows(spark, data_dir, ["record_id", *FEATURES, LABEL]), f"{run}/clean")
    write_table(sampling.assign_splits(spark.read.parquet(f"{run}/clean"), seed=seed), f"{run}/splits")
    splits = spark.read.parquet(f"{run}/splits")
    write_holdout(splits.where(F.col("split") == "holdout"), f"{run}/holdout")
    return splits


def labelled_clean(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Clean rows with label ids in code-point order, and that vocabulary (one row per class)."""
    cleaned = clean_flows(spark, data_dir, ["record_id", *FEATURES, LABEL])
    vocab_rows = _vocab_table(aggregates.fit_label_vocabulary(cleaned))
    vocab = spark.createDataFrame(vocab_rows, "label_id int, label string")
    return encode_with_vocabulary(cleaned, vocab), vocab


def feature_bin_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 255 quantile cuts per feature over the clean rows."""
    return boosting.feature_bin_cuts(clean_flows(spark, data_dir, ["record_id", *FEATURES]), FEATURES)


def first_round_root_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best first-round root split per class from exact gradient sums over all clean rows."""
    rows, vocab = labelled_clean(spark, data_dir)
    k = len(vocab.collect())
    best = boosting.first_round_root_splits(rows, FEATURES, k)
    return best.join(vocab.withColumnRenamed("label_id", "class_id"), "class_id").select(
        LABEL, "feature_idx", "cut", "gain"
    )


def _vocab_table(vocab: DataFrame) -> list[tuple[int, str]]:
    return sorted((int(r["label_id"]), r[LABEL]) for r in vocab.limit(100_001).collect())


def fit_on_splits(
    spark: SparkSession, data_dir: str, run: str, params: boosting.BoostParams = boosting.BoostParams()
) -> tuple[bundles.Bundle, boosting.TrainedEnsemble, DataFrame]:
    """Splits, scaler, vocabulary and a trained ensemble, packaged as a bundle.

    Returns the bundle, the ensemble (with its loss curve) and the stored split table.
    """
    splits = split_clean_flows(spark, data_dir, run, seed=params.seed)
    scaler = aggregates.fit_scaler(splits)
    write_table(scaler, f"{run}/scaler")
    scaler = spark.read.parquet(f"{run}/scaler")
    vocab_rows = _vocab_table(aggregates.fit_label_vocabulary(splits))
    vocab = spark.createDataFrame(vocab_rows, "label_id int, label string")
    train_rows = aggregates.standardize(
        encode_with_vocabulary(splits.where(F.col("split") == "train"), vocab),
        scaler,
        keep=["record_id", "label_id"],
    )
    ensemble = boosting.train(train_rows, FEATURES, len(vocab_rows), params, binned_path=f"{run}/binned")
    trees = spark.createDataFrame(ensemble.trees, boosting.TREE_SCHEMA)
    labels = spark.createDataFrame(vocab_rows, "class_id int, label string")
    return bundles.Bundle(labels=labels, scaler=scaler, trees=trees), ensemble, splits


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trained ensemble, one row per tree node (bundle_trees layout)."""
    bundle, _, _ = fit_on_splits(spark, data_dir, new_run_dir(spark, "train"))
    return bundle.trees


def training_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training log loss after each boosting round."""
    _, ensemble, _ = fit_on_splits(spark, data_dir, new_run_dir(spark, "train"))
    return spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(ensemble.losses)], "round int, logloss double")


def bundle_store(spark: SparkSession) -> str:
    """The folder in which all retraining runs of a checkpoint root save their bundle versions."""
    return f"{checkpoint_root(spark).rstrip('/')}/flowsift/bundles"


def retrain(
    spark: SparkSession, data_dir: str, run: str, params: boosting.BoostParams = boosting.BoostParams(),
    store: str | None = None,
) -> dict:
    """The full retraining pipeline; returns the paths it wrote and the saved bundle version.

    The bundle becomes the next version in ``store`` (by default the one all runs share). A running
    scorer keeps the version it has loaded; one that starts later takes the new one.
    """
    store = store or bundle_store(spark)
    bundle, ensemble, splits = fit_on_splits(spark, data_dir, run, params)
    raw = tables.flow_records(spark, data_dir)
    holdout = read_holdout(spark, f"{run}/holdout")
    write_residual_corpus(exclude_by_value(raw, holdout, value_key_columns()), f"{run}/residual_exports")
    version = bundles.save_bundle(bundle, store, metadata={"rounds": params.rounds, "losses": ensemble.losses})
    model = compile_bundle(bundles.load_bundle(spark, store, version))
    validation = splits.where(F.col("split") == "validation")
    scored = scoring.predict_labels(validation, model, keys=["record_id", LABEL])
    write_table(scored, f"{run}/validation_predictions")
    scored = spark.read.parquet(f"{run}/validation_predictions")
    write_table(metrics.classification_report(scored, model.labels), f"{run}/validation_report")
    write_table(metrics.confusion_matrix(scored, model.labels), f"{run}/confusion_matrix")
    write_table(feature_importance_of(bundle), f"{run}/feature_importance")
    return {"run": run, "version": version, "model": model}


def retrain_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain from the exports and return the validation report of the new bundle."""
    run = new_run_dir(spark, "retrain")
    retrain(spark, data_dir, run)
    report = spark.read.parquet(f"{run}/validation_report")
    return report.select(LABEL, "precision", "recall", "f1", "support")


def evaluate_retrained_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain, then score the written holdout with the new bundle: per-class holdout metrics."""
    run = new_run_dir(spark, "retrain")
    out = retrain(spark, data_dir, run)
    return evaluate_holdout_folder(spark, f"{run}/holdout", out["model"])


def _root_split_sql() -> str:
    feature_rows = ", ".join(f"({i}, '{f}')" for i, f in enumerate(FEATURES))
    score = "(sign({g}) * greatest(abs({g}) - 0.1, 0.0)) * (sign({g}) * greatest(abs({g}) - 0.1, 0.0)) / ({h} + 1.0)"

    def s(g: str, h: str) -> str:
        return score.format(g=g, h=h)

    return f"""WITH {CLEAN_RECORDS_SQL},
vocab AS (SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS class_id FROM (SELECT DISTINCT label FROM clean)),
k AS (SELECT count(*) AS n_classes FROM vocab),
fi AS (SELECT * FROM (VALUES {feature_rows}) t(feature_idx, feature)),
long AS (SELECT fi.feature_idx, u.x, v.class_id
         FROM (UNPIVOT (SELECT record_id, label, {", ".join(FEATURES)} FROM clean) ON {", ".join(FEATURES)} INTO NAME feature VALUE x) u
         JOIN fi USING (feature) JOIN vocab v USING (label)),
vals AS (SELECT feature_idx, x, count(*) AS n FROM long GROUP BY feature_idx, x),
cls AS (SELECT feature_idx, x, class_id, count(*) AS c FROM long GROUP BY feature_idx, x, class_id),
grid AS (SELECT vals.feature_idx, vals.x, vals.n, vocab.class_id, coalesce(cls.c, 0) AS c
         FROM vals CROSS JOIN vocab LEFT JOIN cls USING (feature_idx, x, class_id)),
cum AS (SELECT *,
          sum(n) OVER (PARTITION BY feature_idx, class_id ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS n_left,
          sum(c) OVER (PARTITION BY feature_idx, class_id ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS c_left,
          sum(n) OVER (PARTITION BY feature_idx, class_id) AS n_all,
          sum(c) OVER (PARTITION BY feature_idx, class_id) AS c_all
        FROM grid),
terms AS (SELECT feature_idx, x, class_id,
            (1.0 / n_classes) * coalesce(n_left, 0) - coalesce(c_left, 0) AS gl,
            greatest(2.0 * (1.0 / n_classes) * (1.0 - 1.0 / n_classes), 1e-16) * coalesce(n_left, 0) AS hl,
            (1.0 / n_classes) * n_all - c_all AS gt,
            greatest(2.0 * (1.0 / n_classes) * (1.0 - 1.0 / n_classes), 1e-16) * n_all AS ht
          FROM cum, k),
gains AS (SELECT feature_idx, x, class_id,
            {s("gl", "hl")} + {s("gt - gl", "ht - hl")} - {s("gt", "ht")} AS gain
          FROM terms),
best AS (SELECT class_id, feature_idx, x, gain,
           row_number() OVER (PARTITION BY class_id ORDER BY gain DESC, feature_idx, x) AS r
         FROM gains WHERE gain > 0)
SELECT v.label, CAST(b.feature_idx AS INTEGER) AS feature_idx, b.x AS cut, coalesce(b.gain, 0.0) AS gain
FROM vocab v LEFT JOIN (SELECT * FROM best WHERE r = 1) b USING (class_id)"""


FIRST_ROUND_ROOT_SPLITS_SQL = _root_split_sql()
