"""Scoring flows with a model bundle: margins, predicted class ids and labels.

Scoring is narrow: no shuffle, one pass, and a bad row (null, NaN or infinite features) is scored
along its trees' default branches instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from flowsift.functions.trees import (
    CompiledModel,
    argmax_class,
    class_label,
    margin_columns,
    margins_numpy,
    model_arrays,
    z_columns,
)
from flowsift.operators.clean import strip_labels
from flowsift.schema import BENIGN, FEATURES, PREDICTION

Method = Literal["arrow", "expression"]


def with_margins(df: DataFrame, model: CompiledModel, method: Method = "arrow") -> DataFrame:
    """Append one margin column per class, ``_m0`` .. ``_m{K-1}`` in vocabulary order.

    Models of every size are evaluated over Arrow batches; a caller may ask for expressions instead.
    """
    if method == "expression":
        zs = z_columns(model)
        staged = df.select("*", *zs)
        return staged.select(*[F.col(c) for c in df.columns], *margin_columns(model))
    return _arrow_margins(df, model)


def _arrow_margins(df: DataFrame, model: CompiledModel) -> DataFrame:
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(model_arrays(model))
    features = list(model.features)
    k = model.n_classes
    out_schema = T.StructType(
        list(df.schema.fields) + [T.StructField(f"_m{i}", T.DoubleType(), False) for i in range(k)]
    )

    def score(batches):
        m = shared.value
        for batch in batches:
            cols = [batch.column(batch.schema.get_field_index(name)) for name in features]
            x = (
                np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.float64) for c in cols])
                if batch.num_rows
                else np.zeros((0, len(features)))
            )
            margins = margins_numpy(m, x)
            arrays = list(batch.columns) + [pa.array(margins[:, i], type=pa.float64()) for i in range(k)]
            yield pa.RecordBatch.from_arrays(arrays, schema=out_schema_arrow)

    out_schema_arrow = to_arrow_schema(out_schema)
    return df.mapInArrow(score, out_schema)


def predict_class(
    df: DataFrame, model: CompiledModel, method: Method = "arrow", out: str = "class_id"
) -> DataFrame:
    """Append ``out``: the id of the class with the largest margin, lowest id on ties."""
    scored = with_margins(df, model, method)
    margin_cols = [f"_m{i}" for i in range(model.n_classes)]
    return scored.withColumn(out, argmax_class(model)).drop(*margin_cols)


def class_margins(
    df: DataFrame, model: CompiledModel, keys: Sequence[str], method: Method = "arrow"
) -> DataFrame:
    """Long form: one row per input row and class with (keys..., class_id, margin)."""
    scored = with_margins(df.select(*keys, *model.features), model, method)
    pairs = F.array(
        *[
            F.struct(F.lit(int(c)).alias("class_id"), F.col(f"_m{i}").alias("margin"))
            for i, c in enumerate(model.class_ids)
        ]
    )
    return scored.select(*keys, F.inline(pairs))


def decode_labels(df: DataFrame, model: CompiledModel, id_col: str = "class_id", out: str = "label") -> DataFrame:
    """Turn class ids into vocabulary labels with a literal map; no join."""
    return df.withColumn(out, class_label(model, F.col(id_col)))


def score_flows(
    df: DataFrame,
    model: CompiledModel,
    keys: Sequence[str] = (),
    method: Method = "arrow",
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Detections: keys, ``prediction`` (a label), then the unscaled features as they came in.

    Any label or earlier prediction column is dropped first; an empty input gives an empty output.
    """
    flows = strip_labels(df).select(*keys, *[F.col(f).cast("double").alias(f) for f in features])
    scored = predict_class(flows, model, method, out="_class")
    return scored.select(*keys, class_label(model, F.col("_class")).alias(PREDICTION), *features)


def predict_labels(df: DataFrame, model: CompiledModel, keys: Sequence[str], method: Method = "arrow") -> DataFrame:
    """``keys`` (which may include a true label) and the predicted label as ``prediction``."""
    flows = df.select(*keys, *[F.col(f).cast("double").alias(f"_x_{f}") for f in model.features])
    renamed = flows.toDF(*keys, *model.features)
    scored = predict_class(renamed, model, method, out="_class")
    return scored.select(*keys, class_label(model, F.col("_class")).alias(PREDICTION))


def explain_attacks(df: DataFrame, model: CompiledModel, key: str = "record_id", top: int = 3) -> DataFrame:
    """(key, prediction, rank, feature, weight): what speaks most for each flow that is predicted as an attack.

    A feature's weight is how much of the predicted class's lead over BENIGN is lost when that feature alone
    takes its training mean. Up to ``top`` features with a weight above 0, rounded to 6 decimals, are named per
    flow. Flows that repeat a key count once.
    """
    shared = df.sparkSession.sparkContext.broadcast((model_arrays(model), list(model.labels)))
    flows = df.select(key, *[F.col(f).cast("double").alias(f) for f in model.features])
    schema = T.StructType([flows.schema[key], T.StructField(PREDICTION, T.StringType()), T.StructField("weights", T.ArrayType(T.DoubleType()))])
    fields = to_arrow_schema(schema)

    def weigh(batches):
        arrays, labels = shared.value
        benign = labels.index(BENIGN)
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.float64) for c in batch.columns[1:]])
            margins = margins_numpy(arrays, x)
            attacks = np.flatnonzero(margins.argmax(axis=1) != benign)
            x, margins, rows = x[attacks], margins[attacks], np.arange(attacks.size)
            best = margins.argmax(axis=1)
            weights = np.empty_like(x)
            for i, mean in enumerate(arrays["means"]):
                changed = x.copy()
                changed[:, i] = mean
                other = margins_numpy(arrays, changed)
                weights[:, i] = margins[rows, best] - margins[:, benign] - (other[rows, best] - other[:, benign])
            columns = [batch.column(0).take(pa.array(attacks)), [labels[b] for b in best], list(weights)]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields, strict=True)], schema=fields)

    names = F.array(*[F.lit(name) for name in model.features])
    # Sorted upwards: the heaviest first, then the lower feature.
    entries = F.transform("weights", lambda w, i: F.struct((-F.round(w, 6)).alias("less"), i.alias("i")))
    heaviest = F.slice(F.array_sort(F.filter(entries, lambda e: e["less"] < 0)), 1, top)
    explained = flows.mapInArrow(weigh, schema).dropDuplicates([key]).select(key, PREDICTION, F.posexplode(heaviest).alias("at", "entry"))
    return explained.select(
        key, PREDICTION, (F.col("at") + 1).alias("rank"), F.get(names, F.col("entry.i")).alias("feature"), (-F.col("entry.less")).alias("weight")
    )
