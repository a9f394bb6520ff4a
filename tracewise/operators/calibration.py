"""Detector scores turned into probabilities that match how often answers are hallucinated.

The detector is fitted with balanced classes, so its scores are too high as
probabilities.  Isotonic regression finds the non-decreasing step function that is
closest to the labels; it needs only the counts per distinct score.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewise.operators.metrics import score_counts


def fit_calibration(train: DataFrame, score: str = "probability", label: str = "is_hallucination") -> DataFrame:
    """(start, calibrated): from each score on, the calibrated probability up to the next start."""
    total = F.col("pos") + F.col("neg")
    counts = score_counts(train, score, label).select("t", (F.col("pos") / total).alias("share"), total.cast("double").alias("n"))
    model = IsotonicRegression(featuresCol="t", labelCol="share", weightCol="n").fit(counts)
    steps: list[tuple[float, float]] = []
    for start, value in zip(model.boundaries.toArray().tolist(), model.predictions.toArray().tolist()):
        if not steps or value != steps[-1][1]:
            steps.append((start, value))
    return train.sparkSession.createDataFrame(steps, "start double, calibrated double").coalesce(1)


def calibrate(scored: DataFrame, steps: DataFrame, score: str = "probability") -> DataFrame:
    """``scored`` with ``calibrated``: the value of the last step that starts at or below the score.

    Scores below all steps get the first one's value.
    """
    rows = sorted(tuple(r) for r in steps.select("start", "calibrated").collect())
    places = [(float(i), value) for i, (_, value) in enumerate([rows[0], *rows])]
    cut = Bucketizer(splits=[float("-inf"), *(start for start, _ in rows), float("inf")], inputCol=score, outputCol="_step")
    values = scored.sparkSession.createDataFrame(places, "_step double, calibrated double")
    return cut.transform(scored).join(F.broadcast(values), "_step").drop("_step")
