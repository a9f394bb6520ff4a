"""Would retraining the detector every week pay?

Every week's detector learns from all earlier weeks.  All of them are fitted together
by Newton's method: in each round every task adds up the gradient and curvature that
its rows give to each later week's detector, so a round reads the rows once however
many weeks there are.  What comes back is 36 numbers per week.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.operators import metrics as M
from tracewise.operators.detector import FEATURES
from tracewise.sources.staging import Scratch, stage

MAX_ROUNDS = 200
#: A fit ends when no part of the gradient, per row, is above this.
GRADIENT_TOLERANCE = 1e-11
_SIZE = len(FEATURES) + 1


@dataclass
class WeekModel:
    """The detector that learned from all weeks before ``week``; the first coefficient is the intercept."""

    week: int
    n_train: int
    positives: int
    means: np.ndarray
    scales: np.ndarray
    coefficients: np.ndarray | None = None

    @property
    def class_weights(self) -> tuple[float, float]:
        return self.n_train / (2 * (self.n_train - self.positives)), self.n_train / (2 * self.positives)


def with_week(rows: DataFrame, first_day) -> DataFrame:
    """Add ``week``, the number of whole weeks since ``first_day``."""
    return rows.withColumn("week", F.floor(F.date_diff("date", F.lit(first_day)) / 7).cast("int"))


def training_statistics(rows: DataFrame, weeks: list[int]) -> list[WeekModel]:
    """Counts, means and population deviations over all rows before each of ``weeks``."""
    parts = [f(F.col(c).cast("double")).alias(f"{name}_{c}") for c in FEATURES for name, f in (("mean", F.avg), ("var", F.var_pop))]
    stats = rows.groupBy("week").agg(F.count(F.lit(1)).alias("n"), F.count_if("is_hallucination").alias("pos"), *parts).orderBy("week").collect()
    models = []
    for week in weeks:
        n = pos = 0
        means, squares = np.zeros(len(FEATURES)), np.zeros(len(FEATURES))
        for row in (r for r in stats if r["week"] < week):
            apart = np.array([row[f"mean_{c}"] for c in FEATURES]) - means
            squares += row["n"] * np.array([row[f"var_{c}"] for c in FEATURES]) + apart ** 2 * n * row["n"] / (n + row["n"])
            n, pos = n + row["n"], pos + row["pos"]
            means = means + apart * row["n"] / n
        scales = np.sqrt(squares / max(1, n))
        scales[scales <= 1e-12 * np.abs(means)] = 1.0
        models.append(WeekModel(week, n, pos, means, scales))
    return models


def _derivatives(rows: DataFrame, models: list[WeekModel], trials: list[np.ndarray]) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Weighted log loss with gradient and curvature of every model at its trial coefficients, from one pass over the rows."""
    upper = np.triu_indices(_SIZE)
    names = [f"s{i}" for i in range(1 + _SIZE + len(upper[0]))]

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(models), len(names)))
        for batch in batches:
            week, label = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            values = np.stack([batch.column(2 + i).to_numpy() for i in range(len(FEATURES))], 1)
            for own, model, trial in zip(sums, models, trials):
                earlier = week < model.week
                x = np.hstack([np.ones((earlier.sum(), 1)), (values[earlier] - model.means) / model.scales])
                y, margin = label[earlier], x @ trial
                weight = np.where(y > 0, model.class_weights[1], model.class_weights[0])
                p = 1 / (1 + np.exp(-np.clip(margin, -700, 700)))
                own[0] += (weight * (np.logaddexp(0, margin) - y * margin)).sum()
                own[1:1 + _SIZE] += x.T @ (weight * (p - y))
                own[1 + _SIZE:] += ((x * (weight * p * (1 - p))[:, None]).T @ x)[upper]
        yield pa.RecordBatch.from_arrays([pa.array([m.week for m in models], pa.int32()), *(pa.array(c) for c in sums.T)], names=["week", *names])

    found = {}
    schema = "week int, " + ", ".join(f"{n} double" for n in names)
    data = rows.select("week", F.col("is_hallucination").cast("double"), *(F.col(c).cast("double") for c in FEATURES))
    for row in data.mapInArrow(add_up, schema).groupBy("week").agg(*(F.sum(n).alias(n) for n in names)).collect():
        numbers = np.array(row[1:])
        curve = np.zeros((_SIZE, _SIZE))
        curve[upper] = numbers[1 + _SIZE:]
        found[row["week"]] = numbers[0], numbers[1:1 + _SIZE], np.triu(curve) + np.triu(curve, 1).T
    return found


def fit_weekly(rows: DataFrame, models: list[WeekModel], c: float = 1.0) -> None:
    """Fill in the coefficients of all models that have rows of both classes.

    Each minimises 0.5 * |w|^2 + C * sum(weight * log loss) on standardised
    features, the intercept unpenalised.  A Newton step that does not lower this is halved.
    """
    ridge = np.diag([0.0] + [1.0] * len(FEATURES))
    open_models = [m for m in models if 0 < m.positives < m.n_train]
    at = {m.week: (np.inf, np.zeros(_SIZE), np.zeros(_SIZE)) for m in open_models}  # value, coefficients, step tried from there
    for _ in range(MAX_ROUNDS):
        if not open_models:
            return
        trials = [at[m.week][1] - at[m.week][2] for m in open_models]
        found = _derivatives(rows, open_models, trials)
        still = []
        for model, trial in zip(open_models, trials):
            loss, slope, curve = found[model.week]
            value, before, step = at[model.week]
            now, slope = c * loss + trial @ ridge @ trial / 2, c * slope + ridge @ trial
            if now > value * (1 + 1e-12) and np.abs(step).max() > 1e-12:
                at[model.week] = value, before, step / 2
            else:
                model.coefficients = trial
                if np.abs(slope).max() <= GRADIENT_TOLERANCE * model.n_train:
                    continue
                at[model.week] = now, trial, np.linalg.solve(c * curve + ridge, slope)
            still.append(model)
        open_models = still
    raise RuntimeError("the weekly detectors did not converge")


def model_table(spark: SparkSession, models: list[WeekModel]) -> DataFrame:
    """One row per fitted week: coefficients, means and deviations, as they are kept for later use."""
    rows = [(m.week, m.n_train, float(m.coefficients[0]), m.coefficients[1:].tolist(), m.means.tolist(), m.scales.tolist())
            for m in models if m.coefficients is not None]
    return spark.createDataFrame(rows, "model_week int, n_train long, intercept double, coefficients array<double>, means array<double>, scales array<double>")


def _probability() -> Column:
    margin = F.col("intercept")
    for i, name in enumerate(FEATURES):
        margin = margin + F.col("coefficients")[i] * (F.col(name) - F.col("means")[i]) / F.col("scales")[i]
    return 1 / (1 + F.exp(-margin))


def detector_backtest(rows: DataFrame, first_day, first_week: int = 4, models_path: str | None = None) -> DataFrame:
    """One row per week from ``first_week`` on: how a detector trained on all earlier weeks does, beside one never retrained.

    ``rows`` are detector rows with their ``date``; weeks count from ``first_day``.
    Precision and recall are taken at the threshold that was best on the training
    rows.  Figures of a detector whose training rows lack a class are null.  The
    fitted detectors are written to ``models_path`` if given.
    """
    spark = rows.sparkSession
    with Scratch(spark, "backtest") as scratch:
        rows = scratch.stage(with_week(rows, first_day).select("week", "is_hallucination", *FEATURES), "rows")
        tested = [r["week"] for r in rows.where(F.col("week") >= first_week).select("week").distinct().orderBy("week").collect()]
        models = training_statistics(rows, sorted({first_week, *tested}))
        fit_weekly(rows, models)
        fitted = model_table(spark, models)
        if models_path:
            fitted.coalesce(1).write.mode("overwrite").parquet(models_path)
        fitted = F.broadcast(fitted)  # one row per week

        same_week = (F.col("week") == F.col("model_week")) | ((F.col("model_week") == first_week) & (F.col("week") > first_week))
        scored = rows.join(fitted, same_week).select(
            "week", (F.col("week") == F.col("model_week")).alias("fresh"), _probability().alias("score"), F.col("is_hallucination").alias("label"))
        counts = scratch.stage(M.score_counts(scored, keys=["week", "fresh"]), "test-counts")
        quality = M.auc_and_ap(counts, ["week", "fresh"])
        own = quality.where("fresh").select("week", "auc", "ap")
        frozen = quality.where((~F.col("fresh")) | (F.col("week") == first_week)).select("week", F.col("auc").alias("frozen_auc"), F.col("ap").alias("frozen_ap"))

        learned = rows.join(fitted, F.col("week") < F.col("model_week")).select(
            F.col("model_week").alias("week"), _probability().alias("score"), F.col("is_hallucination").alias("label"))
        train_counts = scratch.stage(M.score_counts(learned, keys=["week"]), "train-counts")
        at_best = M.threshold_metrics(counts.where("fresh").drop("fresh"), M.best_f1_threshold(train_counts, ["week"]), ["week"]).select("week", "precision", "recall")

        sizes = spark.createDataFrame([(m.week, m.n_train) for m in models], "week int, n_train long")
        base = rows.groupBy("week").agg(F.count(F.lit(1)).alias("n_test"), F.avg(F.col("is_hallucination").cast("double")).alias("prevalence"))
        out = sizes.join(base, "week").join(own, "week", "left").join(at_best, "week", "left").join(frozen, "week", "left")
        return stage(out.select(F.date_add(F.lit(first_day), F.col("week") * 7).alias("week_start"), "n_train", "n_test", "prevalence", "auc", "ap",
                                "precision", "recall", "frozen_auc", "frozen_ap"), "backtest").orderBy("week_start")
