"""Detector quality by segment, calibrated scores and drift by group, against plain Python and single reports."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_frames_match
from tracewise.operators import calibration
from tracewise.operators import drift as D
from tracewise.operators import metrics as M


def isotonic(scores: list[float], labels: list[bool]) -> dict[float, float]:
    """Non-decreasing least-squares fit by merging neighbours that fall."""
    blocks: list[list] = []
    for s in sorted(set(scores)):
        hits = [y for x, y in zip(scores, labels) if x == s]
        blocks.append([sum(hits), len(hits), [s]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return {s: hit / n for hit, n, members in blocks for s in members}


def test_calibration_is_the_isotonic_fit(spark):
    rng = random.Random(4)
    scores = [round(rng.random(), 2) for _ in range(400)]
    labels = [rng.random() < s ** 2 for s in scores]
    train = spark.createDataFrame(list(zip(scores, labels)), "probability double, is_hallucination boolean").repartition(5)
    steps = calibration.fit_calibration(train)
    fit = isotonic(scores, labels)
    asked = sorted(fit) + [-1.0, 0.0049, 0.3333, 0.777, 2.0]
    got = calibration.calibrate(spark.createDataFrame([(x,) for x in asked], "probability double"), steps).collect()
    assert len(got) == len(asked)
    for r in got:
        below = [s for s in fit if s <= r["probability"]]
        assert r["calibrated"] == pytest.approx(fit[max(below) if below else min(fit)], abs=1e-12)


def test_calibration_with_one_score(spark):
    train = spark.createDataFrame([(0.5, True), (0.5, False)], "probability double, is_hallucination boolean")
    got = calibration.calibrate(train, calibration.fit_calibration(train)).collect()
    assert [r["calibrated"] for r in got] == [0.5, 0.5]


def test_segments_equal_the_metrics_of_their_rows(spark):
    rng = random.Random(9)
    rows = [(round(rng.random(), 1), round(rng.random(), 2), rng.random() < 0.3, rng.choice(["a", "b"]), rng.choice(["x", "y", None])) for _ in range(300)]
    rows += [(0.4, 0.2, False, "clean", "x")] * 3
    df = spark.createDataFrame(rows, "p double, h double, label boolean, model string, topic string")
    got = {(r["scorer"], r["dimension"], r["value"]): r for r in M.quality_by_segment(df, {"clf": "p", "rule": "h"}, ["model", "topic"]).collect()}
    assert len(got) == 2 * (1 + 3 + 3)
    for (scorer, dimension, value), r in got.items():
        column = "p" if scorer == "clf" else "h"
        whole = M.score_counts(df, column)
        part = whole if dimension == "all" else M.score_counts(df.where(F.col(dimension).eqNullSafe(value)), column)
        best = M.best_f1_threshold(whole).first()["threshold"]
        at, quality = M.threshold_metrics(part, best).first(), M.auc_and_ap(part).first()
        assert (r["threshold"], r["positives"], r["n"]) == (best, quality["positives"], quality["positives"] + quality["negatives"])
        assert [r["precision"], r["recall"], r["f1"], r["auc"], r["ap"]] == pytest.approx(
            [at["precision"], at["recall"], at["f1"], quality["auc"], quality["ap"]])


def test_drift_by_group_equals_the_timeline_of_each_group(spark):
    """A group that starts late has its own baseline, and a null group counts."""
    rng = random.Random(2)
    first = {"a": 0, "b": 7, None: 3, "one day": 9}
    rows = [(g, dt.date(2025, 1, 1) + dt.timedelta(days=d), rng.gauss(d / 9, 1)) for g, start in first.items()
            for d in range(start, 10 if g == "one day" else 14) for _ in range(40)]
    df = spark.createDataFrame(rows, "tenant string, date date, score double")
    got = D.grouped_timeline(df, ["tenant"]).toPandas()
    assert len(got) == 14 + 7 + 11 + 1
    for g in first:
        own = df.where(F.col("tenant").eqNullSafe(g))
        expected = D.drift_timeline(own, D.baseline_window(own)).toPandas()
        mine = got[got["tenant"].isna() if g is None else got["tenant"] == g].drop(columns="tenant")
        assert_frames_match(mine, expected, ["date"])


@pytest.mark.parametrize("columns", [40, 256])
def test_lanczos_finds_eigenvectors_also_after_starting_again(columns):
    """Eigenvalues lie close together, and one matrix has fewer of them than are asked for."""
    rng = np.random.default_rng(3)
    q, _ = np.linalg.qr(rng.standard_normal((300, 300)))
    values = 1 / np.arange(1, 301.0)
    matrix = (q * values) @ q.T
    theta, found, _ = D.block_lanczos(lambda v: matrix @ v, rng.standard_normal((300, 8)), 4, 1e-10, 200, columns)
    assert theta == pytest.approx(values[:4], rel=1e-9)
    assert np.abs(np.sum(found * q[:, :4], axis=0)) == pytest.approx(1, abs=1e-9)
    low = (q[:, :2] * [2.0, 1.0]) @ q[:, :2].T
    theta, _, rounds = D.block_lanczos(lambda v: low @ v, rng.standard_normal((300, 8)), 4, 1e-10, 20)
    assert theta == pytest.approx([2, 1, 0, 0], abs=1e-9) and rounds <= 3
