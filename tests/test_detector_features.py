"""Detector features: no row moves for them, texts are cut once, and a long lexicon counts the same."""

from __future__ import annotations

import pytest

from helpers import conformed_rows
from tracewise.operators import detector as H
from tracewise.plans import detection

# Made-up answers and lexicon.
ANSWERS = ["reportedly so, reportedly", "it is supposedly so", "plain answer", None, ""]
LEXICON = [("reportedly",), ("supposedly",), ("reportedly",), (None,)]


def _rows(spark):
    return conformed_rows(spark, [{"trace_id": i, "prompt": "is it so", "response": text} for i, text in enumerate(ANSWERS)])


def test_features_need_no_shuffle_and_cut_each_text_once(spark):
    rows = H.detector_rows(H.detector_features(_rows(spark), spark.createDataFrame(LEXICON, "token string")))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("regexp_extract_all") == 2


@pytest.mark.parametrize("most_inline", [0, 1, 2])
def test_hedges_are_counted_alike_for_short_and_long_lexicons(spark, most_inline):
    tokens = H.tokenised(_rows(spark), "trace_id")
    got = H.with_hedge_count(tokens, spark.createDataFrame(LEXICON, "token string"), most_inline)
    assert {r.trace_id: r.hedge_count for r in got.collect()} == {0: 2, 1: 1, 2: 0, 3: 0, 4: 0}


def test_the_split_reads_stored_features_instead_of_texts(spark, data_dir, monkeypatch):
    plans, split = [], detection.P.stratified_split

    def watched(rows, *more):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return split(rows, *more)

    monkeypatch.setattr(detection.P, "stratified_split", watched)
    assert detection.standardize_features_job(spark, f"{data_dir}/sf0.001").count() > 0
    assert len(plans) == 1 and "regexp_extract_all" not in plans[0]
