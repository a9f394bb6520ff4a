"""Hallucination detector jobs: features, split, fit, scores and evaluation.

A detector run records what it used: the train/test split is written as a
table in the shared work folder before fitting (the fit makes many passes
over it, and the written table cuts the lineage, so a lost executor costs a
re-read instead of a re-computation of features and split), and the report
writes the test scores, the classifier's precision-recall curve, the
coefficients and the summary row beside it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.functions.hashing import seed_tag, uniform01
from tracewise.operators import backtest, calibration
from tracewise.operators import detector as H
from tracewise.operators import metrics as M
from tracewise.operators import sampling as P
from tracewise.operators.ingest import conform_traces
from tracewise.plans.snapshot import conformed_snapshot
from tracewise.session import configure, work_path
from tracewise.sources import tables
from tracewise.sources.staging import stage

DEFAULT_SEED = 1234
TEST_SIZE = 0.3


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a result as Parquet and return it read back."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


@dataclass
class DetectorRun:
    """Everything a fitted detector run produced."""

    folder: str
    split: DataFrame          # detector rows with their split
    model: H.DetectorModel
    scored: DataFrame         # trace_id, split, probability, heuristic, label


def heuristic_rows(conformed: DataFrame, hedge_terms: DataFrame) -> DataFrame:
    """(score, label) of the rule score over every ok trace."""
    return H.heuristic_score(conformed, hedge_terms).select(
        "trace_id", "score", F.col("is_hallucination").alias("label"))


def fit_detector(spark: SparkSession, rows: DataFrame, seed: int = DEFAULT_SEED,
                 test_size: float = TEST_SIZE) -> DetectorRun:
    """Split detector rows, standardise on train, fit, and score every row."""
    folder = work_path(spark, "detector")
    rows = write_table(rows, f"{folder}/features")  # the split reads them several times
    split = write_table(P.stratified_split(rows, test_size, seed), f"{folder}/split")
    train = split.where(F.col("split") == "train")
    std = H.fit_standardizer(train)
    z = H.standardize(split, std)
    model = H.train_detector(z.where(F.col("split") == "train"), std)
    write_table(std.frame(spark), f"{folder}/standardization")
    write_table(model.coefficient_frame(spark), f"{folder}/coefficients")
    scored = z.select("trace_id", "split", model.probability().alias("probability"),
                      H.heuristic_score_column(F.col("groundedness"), F.col("hedge_count")).alias("heuristic"),
                      F.col("is_hallucination").alias("label"))
    return DetectorRun(folder, split, model, scored)


def detector_rows_of(spark: SparkSession, root: str) -> DataFrame:
    """Detector rows over all ok traces of a data root."""
    conformed = conformed_snapshot(spark, root)
    return H.detector_rows(H.detector_features(conformed, tables.read_hedge_terms(spark, root)))


def _test_counts(run: DetectorRun, seed: int) -> DataFrame:
    """Counts per scorer over the test rows: classifier, heuristic and random."""
    test = run.scored.where(F.col("split") == "test")
    scorers = test.select("trace_id", "label", F.explode(F.array(
        F.struct(F.lit("clf").alias("scorer"), F.col("probability").alias("score")),
        F.struct(F.lit("heur").alias("scorer"), F.col("heuristic").alias("score")),
        F.struct(F.lit("random").alias("scorer"),
                 uniform01(seed_tag("random", seed), F.col("trace_id")).alias("score")))).alias("s"))
    return M.score_counts(scorers.select("label", "s.scorer", "s.score"), keys=["scorer"])


def detector_report_of(run: DetectorRun, seed: int = DEFAULT_SEED) -> DataFrame:
    """Held-out summary of the classifier beside the heuristic and random scores."""
    spark = run.split.sparkSession
    counts = _test_counts(run, seed)
    counts = write_table(counts, f"{run.folder}/test_counts")
    clf = counts.where(F.col("scorer") == "clf").drop("scorer")
    best = M.best_f1_threshold(clf)
    at = M.threshold_metrics(clf, best)
    quality = M.auc_and_ap(counts, ["scorer"])
    wide = quality.groupBy().agg(
        *[F.max(F.when(F.col("scorer") == s, F.col(m))).alias(f"{s}_{m}")
          for s in ("clf", "heur", "random") for m in ("auc", "ap")],
        F.max(F.when(F.col("scorer") == "clf", F.col("positives"))).alias("_pos"),
        F.max(F.when(F.col("scorer") == "clf", F.col("negatives"))).alias("_neg"))
    sizes = run.split.groupBy().agg(F.count_if(F.col("split") == "train").alias("n_train"),
                                    F.count_if(F.col("split") == "test").alias("n_test"))
    out = sizes.crossJoin(wide).crossJoin(at.select("threshold", F.col("precision").alias("clf_precision"),
                                                    F.col("recall").alias("clf_recall"),
                                                    F.col("f1").alias("clf_f1")))
    report = out.select(
        F.col("n_train").cast("long"), F.col("n_test").cast("long"),
        (F.col("_pos") / (F.col("_pos") + F.col("_neg"))).alias("prevalence"),
        "threshold", "clf_precision", "clf_recall", "clf_f1", "clf_auc", "clf_ap", "heur_auc", "heur_ap",
        F.col("random_ap"))
    report = write_table(report, f"{run.folder}/summary")
    write_table(M.pr_curve(clf), f"{run.folder}/pr_curve")
    rule = counts.where(F.col("scorer") == "heur").drop("scorer")
    write_table(M.threshold_metrics(rule, M.best_f1_threshold(rule)), f"{run.folder}/heuristic_at_best_f1")
    write_table(run.model.coefficient_frame(spark), f"{run.folder}/coefficients")
    return report


# Jobs over a data root -------------------------------------------------------

def groundedness_job(spark: SparkSession, root: str) -> DataFrame:
    """Prompt-response token overlap per trace."""
    return H.groundedness(conformed_snapshot(spark, root))


def hedge_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Hedge tokens per response."""
    return H.hedge_count(conformed_snapshot(spark, root), tables.read_hedge_terms(spark, root))


def detector_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Six detector features per ok trace."""
    return H.detector_features(conformed_snapshot(spark, root), tables.read_hedge_terms(spark, root))


def heuristic_score_job(spark: SparkSession, root: str) -> DataFrame:
    """Rule score per ok trace."""
    return H.heuristic_score(conformed_snapshot(spark, root), tables.read_hedge_terms(spark, root))


def stratified_split_job(spark: SparkSession, root: str, test_size: float = TEST_SIZE,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """Train/test split of detector rows, class ratio kept."""
    return P.stratified_split(detector_rows_of(spark, root), test_size, seed).select(
        "trace_id", "is_hallucination", "split")


def standardize_features_job(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Z-scores of the detector features with training-split statistics."""
    folder = work_path(spark, "standardize")
    rows = write_table(detector_rows_of(spark, root), f"{folder}/features")  # the split reads them several times
    split = write_table(P.stratified_split(rows, TEST_SIZE, seed), f"{folder}/split")
    std = H.fit_standardizer(split.where(F.col("split") == "train"))
    return H.standardize(split, std).select("trace_id", "split", *[f"z_{f}" for f in H.FEATURES])


def train_detector_job(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fitted coefficients, one row per term."""
    return fit_detector(spark, detector_rows_of(spark, root), seed).model.coefficient_frame(spark).coalesce(1)


def load_detector(spark: SparkSession, folder: str) -> H.DetectorModel:
    """The detector that a run saved in ``folder``: thirteen numbers."""
    std = {r["feature"]: r for r in spark.read.parquet(f"{folder}/standardization").collect()}
    terms = {r["term"]: r for r in spark.read.parquet(f"{folder}/coefficients").collect()}
    return H.DetectorModel(H.Standardizer({f: std[f]["mean"] for f in H.FEATURES}, {f: std[f]["scale"] for f in H.FEATURES}),
                           terms["intercept"]["coefficient"], {f: terms[f]["coefficient"] for f in H.FEATURES},
                           terms["intercept"]["n_train"])


def save_threshold(run: DetectorRun) -> float:
    """The threshold with the best F1 on the test rows, stored beside the detector."""
    test = run.scored.where(F.col("split") == "test").select(F.col("probability").alias("score"), "label")
    best = M.best_f1_threshold(M.score_counts(test)).select("threshold")
    return float(write_table(best, f"{run.folder}/threshold").first()["threshold"])


def score_with_saved(spark: SparkSession, folder: str, rows: DataFrame, threshold: float | None = None) -> DataFrame:
    """Probability and flag of detector rows from the detector saved in ``folder``, without training.

    The saved threshold applies unless one is given.  Without a saved detector this fails.
    """
    model = load_detector(spark, folder)
    if threshold is None:
        threshold = spark.read.parquet(f"{folder}/threshold").first()["threshold"]
    return H.standardize(rows, model.standardizer).select("trace_id", model.probability().alias("probability")) \
        .withColumn("flagged", F.col("probability") >= F.lit(float(threshold)))


def score_traces_job(spark: SparkSession, root: str, threshold: float | None = None,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Probability and flag per detector row; threshold tuned on test rows by default."""
    run = fit_detector(spark, detector_rows_of(spark, root), seed)
    if threshold is None:
        threshold = save_threshold(run)
    return run.scored.select("trace_id", "split", "probability",
                             (F.col("probability") >= F.lit(threshold)).alias("flagged"))


def score_new_traces_job(spark: SparkSession, root: str, saved: str | None = None) -> DataFrame:
    """Probability and flag of every re-exported ok trace from the detector saved in the folder ``saved``.

    Without a folder, a first run fits a detector on the traces and saves it; the
    new rows are then scored from what that run stored.
    """
    if saved is None:
        run = fit_detector(spark, detector_rows_of(spark, root))
        save_threshold(run)
        saved = run.folder
    configure(spark)
    new = conform_traces(tables.read_resends(spark, root))
    return score_with_saved(spark, saved, H.detector_rows(H.detector_features(new, tables.read_hedge_terms(spark, root))))


def _heuristic_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts per heuristic score, stored: the metrics read them several times, the texts once."""
    rows = heuristic_rows(conformed_snapshot(spark, root), tables.read_hedge_terms(spark, root))
    return stage(M.score_counts(rows), "heuristic-counts")


def pr_curve_job(spark: SparkSession, root: str) -> DataFrame:
    """Precision-recall points of the heuristic over all ok traces."""
    return M.pr_curve(_heuristic_counts(spark, root))


def best_f1_threshold_job(spark: SparkSession, root: str) -> DataFrame:
    """Heuristic threshold with the largest F1."""
    return M.best_f1_threshold(_heuristic_counts(spark, root))


def threshold_metrics_job(spark: SparkSession, root: str, threshold: float | None = None) -> DataFrame:
    """Heuristic precision, recall and F1 at a threshold (best F1 by default)."""
    counts = _heuristic_counts(spark, root)
    thr = M.best_f1_threshold(counts) if threshold is None else float(threshold)
    return M.threshold_metrics(counts, thr).select("threshold", "tp", "fp", "fn", "precision", "recall", "f1")


def roc_auc_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC of the heuristic."""
    return M.roc_auc(_heuristic_counts(spark, root))


def average_precision_job(spark: SparkSession, root: str) -> DataFrame:
    """Average precision of the heuristic."""
    return M.average_precision(_heuristic_counts(spark, root))


def random_baseline_job(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Prevalence and the AUC and AP of seeded uniform scores over ok traces."""
    ok = conformed_snapshot(spark, root).where(F.col("status") == "ok")
    rows = ok.select(uniform01(seed_tag("random", seed), F.col("trace_id")).alias("score"),
                     F.col("is_hallucination").alias("label"))
    q = M.auc_and_ap(stage(M.score_counts(rows), "random-counts"))
    return q.select((F.col("positives") + F.col("negatives")).alias("rows"),
                    (F.col("positives") / (F.col("positives") + F.col("negatives"))).alias("prevalence"),
                    F.col("auc").alias("random_auc"), F.col("ap").alias("random_ap"))


def score_histogram_job(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Probability density per class over the test rows."""
    run = fit_detector(spark, detector_rows_of(spark, root), seed)
    return M.score_histogram(run.scored.where(F.col("split") == "test"), "probability", "label")


def detector_report_job(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Train on all detector rows and report held-out quality."""
    return detector_report_of(fit_detector(spark, detector_rows_of(spark, root), seed), seed)


def detector_by_segment_job(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Held-out quality of classifier and heuristic, overall and per model, topic and regime.

    Each scorer keeps the one threshold that is best over all test rows.
    """
    run = fit_detector(spark, detector_rows_of(spark, root), seed)
    test = run.scored.where(F.col("split") == "test").join(
        conformed_snapshot(spark, root).select("trace_id", "model", "topic", "regime"), "trace_id")
    return M.quality_by_segment(test, {"classifier": "probability", "heuristic": "heuristic"}, ["model", "topic", "regime"])


def calibrate_detector_job(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Score and calibrated probability of every detector row; the calibration is kept beside the detector."""
    run = fit_detector(spark, detector_rows_of(spark, root), seed)
    rows = write_table(run.scored.select("trace_id", "split", F.col("label").alias("is_hallucination"),
                                         F.round("probability", M.SCORE_DECIMALS).alias("probability")), f"{run.folder}/scores")
    write_table(calibration.fit_calibration(rows.where(F.col("split") == "train")), f"{run.folder}/calibration")
    return calibrated_with_saved(spark, run.folder, rows)


def calibrated_with_saved(spark: SparkSession, folder: str, scored: DataFrame) -> DataFrame:
    """``scored`` rows, new ones too, with the calibration saved beside the detector in ``folder``."""
    return calibration.calibrate(scored, spark.read.parquet(f"{folder}/calibration"))


def eval_sample_job(spark: SparkSession, root: str, n: int = 200_000, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded fixed-size sample of ok traces."""
    return P.eval_sample(conformed_snapshot(spark, root), n, seed)


def daily_sample_job(spark: SparkSession, root: str, per_day: int = 3000, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded per-day sample of responses."""
    return P.daily_sample(conformed_snapshot(spark, root), per_day, seed)


def score_sample_job(spark: SparkSession, root: str, size: int = 20_000, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded bounded sample of held-out classifier scores."""
    run = fit_detector(spark, detector_rows_of(spark, root), seed)
    test = run.scored.where(F.col("split") == "test").select("trace_id", F.col("probability").alias("score"), "label")
    return P.score_sample(test, size, seed)


def detector_backtest_job(spark: SparkSession, root: str, first_week: int = 4, folder: str | None = None) -> DataFrame:
    """Weekly retraining against a detector never retrained; the weekly detectors are kept in ``folder``."""
    conformed = conformed_snapshot(spark, root)
    first_day = conformed.agg(F.min("date")).first()[0]
    rows = detector_rows_of(spark, root).join(conformed.select("trace_id", "date"), "trace_id")
    return backtest.detector_backtest(rows, first_day, first_week, f"{folder or work_path(spark, 'backtest')}/weekly-detectors")
