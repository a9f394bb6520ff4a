"""Evaluation of scorers on (score, label) tables, optionally per group of keys.

Scores are rounded to 9 decimals and counted per distinct score, so equal
scores always fall on the same side of a threshold.  Precision-recall points,
ROC AUC (ties counting half) and average precision all come from running sums
of those counts in descending score order.  The running sums are computed per
score range: ranges come from approximate quantiles of the distinct scores,
each range is summed in its own task, and per-range offsets are added back,
so no single task holds all scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracewise.sources.staging import stage

SCORE_DECIMALS = 9
# Number of score ranges the running sums are split into.
SCORE_RANGES = 256
# Bins of the probability histogram on [0, 1].
HISTOGRAM_BINS = 39


def score_counts(scored: DataFrame, score: str = "score", label: str = "label",
                 keys: Sequence[str] = ()) -> DataFrame:
    """Positive and negative rows per (keys, rounded score ``t``)."""
    return (scored.groupBy(*keys, F.round(F.col(score).cast("double"), SCORE_DECIMALS).alias("t"))
            .agg(F.count_if(F.col(label)).alias("pos"), F.count_if(~F.col(label)).alias("neg")))


def _range_of(cuts: list[float]) -> Column:
    """Number of cut points above ``t``: 0 for the highest scores."""
    if not cuts:
        return F.lit(0)
    arr = F.array(*[F.lit(float(c)) for c in cuts])
    return F.size(F.filter(arr, lambda c: c > F.col("t")))


def running_counts(counts: DataFrame, keys: Sequence[str] = (), n_ranges: int = SCORE_RANGES) -> DataFrame:
    """Add ``cum_pos`` and ``cum_neg``: rows with score >= t, per group."""
    keys = list(keys)
    probs = [i / n_ranges for i in range(1, n_ranges)]
    row = counts.agg(F.percentile_approx("t", probs, 10 * n_ranges).alias("q")).first()
    cuts = sorted(set(row["q"] or []))
    c = counts.withColumn("_rg", _range_of(cuts))
    per_range = c.groupBy(*keys, "_rg").agg(F.sum("pos").alias("_rp"), F.sum("neg").alias("_rn"))
    before = Window.partitionBy(*keys).orderBy("_rg").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(*keys, "_rg", F.coalesce(F.sum("_rp").over(before), F.lit(0)).alias("_op"),
                               F.coalesce(F.sum("_rn").over(before), F.lit(0)).alias("_on"))
    within = Window.partitionBy(*keys, "_rg").orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding, 0)
    c = (c.withColumn("_cp", F.sum("pos").over(within)).withColumn("_cn", F.sum("neg").over(within))
         .join(offsets, [*keys, "_rg"]))
    return c.select(*keys, "t", "pos", "neg", (F.col("_cp") + F.col("_op")).alias("cum_pos"),
                    (F.col("_cn") + F.col("_on")).alias("cum_neg"))


def class_totals(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """P and N per group."""
    return counts.groupBy(*keys).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))


def pr_curve(counts: DataFrame, keys: Sequence[str] = (), end_point: bool = True) -> DataFrame:
    """Precision and recall at every distinct score, plus the end point."""
    keys = list(keys)
    cum = running_counts(counts, keys).join(class_totals(counts, keys), keys) if keys else \
        running_counts(counts).crossJoin(class_totals(counts))
    curve = cum.select(*keys, F.col("t").alias("threshold"), F.col("cum_pos").cast("long").alias("tp"),
                       F.col("cum_neg").cast("long").alias("fp"),
                       (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
                       F.when(F.col("P") > 0, F.col("cum_pos") / F.col("P")).alias("recall"))
    if not end_point:
        return curve
    groups = counts.select(*keys).distinct() if keys else counts.sparkSession.range(1).select()
    end = groups.select(*keys, F.lit(None).cast("double").alias("threshold"), F.lit(0).cast("long").alias("tp"),
                        F.lit(0).cast("long").alias("fp"), F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return curve.unionByName(end)


def _f1(tp: Column, fp: Column, positives: Column) -> Column:
    """2PR / (P + R) from integer counts, so equal F1 values compare equal."""
    return F.when(tp > 0, F.lit(2.0) * tp / (tp + fp + positives)).otherwise(F.lit(0.0))


def best_f1_threshold(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Threshold with the largest F1, ties to the lowest; 0.5 when there is none."""
    keys = list(keys)
    curve = pr_curve(counts, keys, end_point=False)
    tot = class_totals(counts, keys)
    curve = curve.join(tot, keys) if keys else curve.crossJoin(tot)
    curve = curve.withColumn("f1", F.when(F.col("P") > 0, _f1(F.col("tp"), F.col("fp"), F.col("P"))))
    best = F.max_by(F.struct("threshold", "precision", "recall", "f1"),
                    F.struct(F.col("f1"), (-F.col("threshold")).alias("neg_t")))
    out = curve.groupBy(*keys).agg(best.alias("_b")) if keys else curve.agg(best.alias("_b"))
    return out.select(*keys, F.coalesce(F.col("_b.threshold"), F.lit(0.5)).alias("threshold"),
                      F.col("_b.precision").alias("precision"), F.col("_b.recall").alias("recall"),
                      F.col("_b.f1").alias("f1"))


def threshold_metrics(counts: DataFrame, threshold: DataFrame | float, keys: Sequence[str] = ()) -> DataFrame:
    """tp, fp, fn, precision, recall and F1 of score >= threshold.

    ``threshold`` is a number or a frame of keys and ``threshold``.
    """
    keys = list(keys)
    if isinstance(threshold, (int, float)):
        c = counts.withColumn("threshold", F.lit(float(threshold)))
    else:
        thr = threshold.select(*keys, "threshold")
        c = counts.join(F.broadcast(thr), keys) if keys else counts.crossJoin(F.broadcast(thr))
    above = F.col("t") >= F.col("threshold")
    agg = [F.first("threshold").alias("threshold"),
           F.sum(F.when(above, F.col("pos")).otherwise(0)).cast("long").alias("tp"),
           F.sum(F.when(above, F.col("neg")).otherwise(0)).cast("long").alias("fp"),
           F.sum(F.when(~above, F.col("pos")).otherwise(0)).cast("long").alias("fn")]
    m = c.groupBy(*keys).agg(*agg) if keys else c.agg(*agg)
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    precision = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(F.lit(0.0))
    recall = F.when(tp + fn > 0, tp / (tp + fn)).otherwise(F.lit(0.0))
    m = m.withColumn("precision", precision).withColumn("recall", recall)
    return m.withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                     F.lit(2.0) * F.col("precision") * F.col("recall")
                                     / (F.col("precision") + F.col("recall"))).otherwise(F.lit(0.0)))


def auc_and_ap(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """ROC AUC (ties half) and average precision per group from the counts."""
    keys = list(keys)
    cum = running_counts(counts, keys)
    agg = [F.sum(F.col("neg").cast("double") * (F.col("cum_pos") - F.col("pos") / 2.0)).alias("_auc_num"),
           F.sum(F.col("pos").cast("double") * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("_ap_num"),
           F.sum("pos").alias("positives"), F.sum("neg").alias("negatives")]
    s = cum.groupBy(*keys).agg(*agg) if keys else cum.agg(*agg)
    p, n = F.col("positives"), F.col("negatives")
    return s.select(*keys,
                    F.when((p > 0) & (n > 0), F.col("_auc_num") / (p.cast("double") * n)).alias("auc"),
                    F.when(p > 0, F.col("_ap_num") / p).alias("ap"),
                    p.cast("long").alias("positives"), n.cast("long").alias("negatives"))


def roc_auc(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Exact ROC AUC with ties counting half."""
    return auc_and_ap(counts, keys).select(*keys, "auc", "positives", "negatives")


def average_precision(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Average precision as a step sum without interpolation."""
    return auc_and_ap(counts, keys).select(*keys, "ap")


def quality_by_segment(scored: DataFrame, scorers: dict[str, str], dimensions: Sequence[str], label: str = "label") -> DataFrame:
    """Quality of each scorer over all rows and over the rows of every value of every dimension.

    ``scorers`` maps a scorer's name to its score column.  A scorer has one threshold,
    the one with the best F1 over all rows.  Segments are counted per distinct score
    and travel as one struct, so a null value is a segment like any other.
    """
    parts = [("all", F.lit(None).cast("string")), *((d, F.col(d).cast("string")) for d in dimensions)]
    rows = F.explode(F.array(*(F.struct(F.lit(name).alias("scorer"), F.lit(d).alias("dimension"), value.alias("value"), F.col(column).alias("score"))
                               for name, column in scorers.items() for d, value in parts))).alias("s")
    segment = F.struct("s.scorer", "s.dimension", "s.value").alias("segment")
    counts = stage(score_counts(scored.select(F.col(label).alias("label"), rows).select("label", segment, "s.score"), keys=["segment"]), "segment-counts")
    whole = counts.where("segment.dimension = 'all'").select(F.col("segment.scorer").alias("scorer"), "t", "pos", "neg")
    thresholds = best_f1_threshold(whole, ["scorer"]).select("scorer", "threshold")
    thresholds = counts.select("segment", F.col("segment.scorer").alias("scorer")).distinct().join(thresholds, "scorer")
    found = threshold_metrics(counts, thresholds, ["segment"]).join(auc_and_ap(counts, ["segment"]), "segment")
    return found.select("segment.*", (F.col("positives") + F.col("negatives")).alias("n"), "positives", "threshold",
                        "precision", "recall", "f1", "auc", "ap")


def score_histogram(scored: DataFrame, score: str = "probability", label: str = "label",
                    bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Density per class in equal bins on [0, 1]; every bin of a present class appears."""
    b = F.when(F.col(score) >= 1.0, F.lit(bins)).otherwise(F.floor(F.col(score) * bins) + 1).cast("int")
    counts = scored.groupBy(F.col(label).alias("label"), b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    classes = scored.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("_total"))
    grid = classes.crossJoin(F.broadcast(scored.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))))
    out = grid.join(counts, ["label", "bin"], "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    return out.select("label", "bin", ((F.col("bin") - 1) / float(bins)).alias("bin_low"), "n",
                      (F.col("n") / (F.col("_total") * (1.0 / bins))).alias("density")).orderBy("label", "bin")
