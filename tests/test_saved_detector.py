"""A saved detector scores new traces without training."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tracewise.plans import detection


def test_saved_detector_scores_without_training(spark, data_dir, monkeypatch):
    root = f"{data_dir}/sf0.001"
    rows = detection.detector_rows_of(spark, root)
    run = detection.fit_detector(spark, rows)
    threshold = detection.save_threshold(run)

    def no_training(*_args, **_options):
        raise AssertionError("trained again")

    monkeypatch.setattr(detection, "fit_detector", no_training)
    fitted = {r["trace_id"]: r["probability"] for r in run.scored.collect()}
    again = detection.score_with_saved(spark, run.folder, rows).collect()
    assert {r["trace_id"]: r["probability"] for r in again} == pytest.approx(fitted, abs=1e-12)
    assert all(r["flagged"] == (r["probability"] >= threshold) for r in again)

    new = detection.score_new_traces_job(spark, root, run.folder)
    assert new.columns == ["trace_id", "probability", "flagged"]
    scores = {r["trace_id"]: r["probability"] for r in new.collect()}
    resent = spark.read.parquet(f"{root}/trace_resends.parquet").where("not is_error and not is_timeout")
    assert scores and scores.keys() <= {r["trace_id"] for r in resent.select("trace_id").collect()}
    assert new.where(F.col("flagged") != (F.col("probability") >= threshold)).isEmpty()


def test_missing_detector_is_an_error(spark, data_dir, tmp_path):
    with pytest.raises(AnalysisException):
        detection.score_new_traces_job(spark, f"{data_dir}/sf0.001", str(tmp_path / "none"))
