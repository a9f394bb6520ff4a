"""Learning from labelled documents: bounded samples and calibrated probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewise.llm.tables import column, text_bytes


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, most: int) -> tuple[DataFrame, float]:
    """Up to ``most`` labelled documents of each class, as (label, turn, text), and the share of class 1 among all labels.

    The documents with the smallest id hashes are taken; ``turn`` is that hash.
    Other columns of ``docs`` do not matter, whatever their names.
    """
    usable = labels.select(column(id_col).alias("__id"), column(label_col).cast("int").alias("label")).filter("__id is not null and label in (0, 1)")
    counts = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    order = F.xxhash64("__id")
    picked = [usable.filter(F.col("label") == y).orderBy(order, "__id").limit(most) for y in (0, 1)]
    texts = docs.select(column(id_col).alias("__doc"), text_bytes(text_col).alias("text"))
    sample = texts.join(F.broadcast(picked[0].union(picked[1])), F.col("__doc") == F.col("__id"))
    prior = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    return sample.select("label", F.xxhash64("__id").alias("turn"), "text"), prior


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Logistic model of the rows of ``x``."""
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, prior: float, ridge: float = 0.001) -> np.ndarray:
    """Weights of a logistic regression, by Newton steps.

    Rows are weighted so that class 1 has the share ``prior``, whatever its share in the sample.
    """
    share = np.where(y == 1, prior / y.mean(), (1 - prior) / (1 - y.mean()))
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = probability(x, weights)
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        step = np.linalg.solve(curve, x.T @ (share * (y - p)) - ridge * weights)
        weights = weights + step * min(1, 5 / max(1e-9, np.abs(step).max()))
    return weights
