"""The command-line runner resolves a job by name and writes its result."""

from __future__ import annotations

import pytest

from conftest import data_dir
from flowsift.__main__ import main


def test_cli_writes_result(spark, tmp_path):
    out = str(tmp_path / "counts")
    main(["flows.training_class_counts", data_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_cli_rejects_unknown_job(spark):
    with pytest.raises(SystemExit):
        main(["flows.no_such_job", data_dir("sf0.001")])
