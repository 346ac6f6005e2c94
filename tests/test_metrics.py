"""Evaluation tables, scaler statistics and label lookups on small hand-made inputs."""

from __future__ import annotations

import pytest

from conftest import data_dir
from flowsift.plans.flows import encode_with_vocabulary
from flowsift.sources import tables


def test_unseen_label_fails(spark):
    vocab = spark.createDataFrame([(0, "A")], "label_id int, label string")
    df = spark.createDataFrame([("A",), ("Z",)], "label string")
    with pytest.raises(Exception):
        encode_with_vocabulary(df, vocab).collect()
