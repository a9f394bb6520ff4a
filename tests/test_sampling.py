"""Seeded samples and splits: exact sizes, independence of partitioning, seeds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tracewise.operators import sampling as P
from tracewise.plans.snapshot import conformed_snapshot


def _ids(df):
    return sorted(r.trace_id for r in df.select("trace_id").collect())


def test_eval_sample_size_and_stability(spark, data_dir):
    conformed = conformed_snapshot(spark, f"{data_dir}/sf0.01")
    ok = conformed.where(F.col("status") == "ok").count()
    a = P.eval_sample(conformed, n=5000, seed=1234)
    b = P.eval_sample(conformed.repartition(13), n=5000, seed=1234)
    assert a.count() == 5000 and _ids(a) == _ids(b)
    c = P.eval_sample(conformed, n=5000, seed=99)
    assert _ids(c) != _ids(a)
    assert P.eval_sample(conformed, n=10 * ok).count() == ok
    assert P.eval_sample(conformed, n=0).count() == 0


def test_daily_sample_per_day(spark, data_dir):
    conformed = conformed_snapshot(spark, f"{data_dir}/odd")
    per_day = conformed.groupBy("date").count().collect()
    got = {r.date: r["count"] for r in P.daily_sample(conformed, per_day=50).groupBy("date").count().collect()}
    assert got == {r.date: min(50, r["count"]) for r in per_day}
    full = P.daily_sample(conformed, per_day=10**6)
    assert full.count() == conformed.count()


def test_stratified_split_counts(spark):
    rows = spark.range(1, 1001).select(F.col("id").alias("trace_id"),
                                       (F.col("id") % 7 == 0).alias("is_hallucination"))
    split = P.stratified_split(rows, 0.3, 1234)
    got = {(r.is_hallucination, r.split): r["count"] for r in split.groupBy("is_hallucination", "split").count().collect()}
    n_pos, n_neg = 142, 858
    assert got[(True, "test")] == math.floor(0.3 * n_pos + 0.5)
    assert got[(False, "test")] == math.floor(0.3 * n_neg + 0.5)
    again = P.stratified_split(rows.repartition(5), 0.3, 1234).where(F.col("split") == "test")
    assert _ids(again) == _ids(split.where(F.col("split") == "test"))


def test_score_sample_bounded(spark):
    rows = spark.range(1, 501).select(F.col("id").alias("trace_id"), (F.col("id") / 500.0).alias("score"),
                                      (F.col("id") % 3 == 0).alias("label"))
    assert P.score_sample(rows, 100).count() == 100
    assert P.score_sample(rows, 10_000).count() == 500
