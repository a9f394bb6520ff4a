"""The full observability run: fleet analytics, text drift, detector and scorecard.

One entry point takes the data root, the detector sample size and the drift
sample size per day.  It conforms the traces once, runs every stage as Spark
jobs, exports the report tables as CSV and the one-row reports as JSON, and
returns one row of headline figures.  The run records its samples, split and
per-stage wall time in its output folder.
"""

from __future__ import annotations

import json
import time
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracewise.operators import analytics as A
from tracewise.operators import detector as H
from tracewise.operators import drift as D
from tracewise.operators import sampling as P
from tracewise.operators import scorecard as V
from tracewise.operators.metrics import pr_curve
from tracewise.plans.detection import detector_report_of, fit_detector
from tracewise.plans.snapshot import conformed_snapshot
from tracewise.session import work_path
from tracewise.sources import tables
from tracewise.sources.staging import stage

CSV_ARTIFACTS = ("by_model", "by_day", "by_tenant", "by_model_day", "throughput", "drift_timeline",
                 "detector_pr", "detector_scores", "scorecard")
JSON_ARTIFACTS = ("overview", "detector_metrics", "fleet", "query_timings", "drift_summary")

MANIFEST_SCHEMA = "artifact string, format string, rows bigint"

@contextmanager
def _timed(timings: dict[str, float], name: str):
    start = time.perf_counter()
    yield
    timings[name] = time.perf_counter() - start


_CSV = {"header": True, "dateFormat": "yyyy-MM-dd", "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False, "emptyValue": '""', "nullValue": ""}
_JSON = {"dateFormat": "yyyy-MM-dd", "ignoreNullFields": False}


def export_results(results: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write report tables as CSV with a header and one-row reports as JSON.

    The schemas are kept in ``schemas`` beside the files.  Returns the manifest:
    one row per artifact with its format and the rows written, counted from the
    files read back.
    """
    spark = next(iter(results.values())).sparkSession
    for name in CSV_ARTIFACTS:
        results[name].write.mode("overwrite").options(**_CSV).csv(f"{folder}/{name}")
    for name in JSON_ARTIFACTS:
        results[name].write.mode("overwrite").options(**_JSON).json(f"{folder}/{name}")
    schemas = [(name, results[name].schema.json()) for name in CSV_ARTIFACTS + JSON_ARTIFACTS]
    spark.createDataFrame(schemas, "artifact string, schema string").coalesce(1).write.mode("overwrite").parquet(f"{folder}/schemas")
    return export_manifest(spark, folder)


def load_results(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read exported report files back with the types they were written from."""
    schemas = {r["artifact"]: T.StructType.fromJson(json.loads(r["schema"])) for r in spark.read.parquet(f"{folder}/schemas").collect()}
    out = {name: spark.read.schema(schemas[name]).options(**_CSV).csv(f"{folder}/{name}") for name in CSV_ARTIFACTS}
    return out | {name: spark.read.schema(schemas[name]).options(**_JSON).json(f"{folder}/{name}") for name in JSON_ARTIFACTS}


def run_headline(spark: SparkSession, root: str, n: int = 200_000, per_day: int = 3000, seed: int = 1234,
                 out: str | None = None) -> tuple[str, DataFrame]:
    """Run every stage, export the results, and return (folder, headline row)."""
    folder = out or work_path(spark, "headline")
    timings: dict[str, float] = {}
    res: dict[str, DataFrame] = {}
    with _timed(timings, "conform"):
        conformed = conformed_snapshot(spark, root)
    with _timed(timings, "analytics"):
        res["overview"] = stage(A.fleet_overview(conformed), "overview")
        res["throughput"] = stage(A.throughput(A.requests_per_minute(conformed)), "throughput")
        res["by_model"] = stage(A.by_model(conformed), "by-model")
        res["by_day"] = stage(A.by_day(conformed), "by-day")
        res["by_tenant"] = stage(A.by_tenant(conformed), "by-tenant")
        res["by_model_day"] = stage(A.by_model_day(conformed), "by-model-day")
    with _timed(timings, "drift"):
        sample = stage(P.daily_sample(conformed, per_day, seed), "daily-sample")
        texts = sample.select("trace_id", "date", "response")
        scores, window, _ = D.text_scores(texts, "response")
        res["drift_timeline"] = stage(D.drift_timeline(scores, window), "drift-timeline")
        res["drift_summary"] = stage(D.drift_summary(res["drift_timeline"], window), "drift-summary")
    with _timed(timings, "detector"):
        evaluated = stage(P.eval_sample(conformed, n, seed), "eval-sample")
        rows = H.detector_rows(H.detector_features(evaluated.withColumn("status", F.lit("ok")),
                                                   tables.read_hedge_terms(spark, root)))
        run = fit_detector(spark, rows, seed)
        res["detector_metrics"] = detector_report_of(run, seed)
        clf = spark.read.parquet(f"{run.folder}/test_counts").where(F.col("scorer") == "clf").drop("scorer")
        res["detector_pr"] = stage(pr_curve(clf), "detector-pr")
        test = run.scored.where(F.col("split") == "test").select("trace_id", F.col("probability").alias("score"),
                                                                 "label")
        res["detector_scores"] = stage(P.score_sample(test, 20_000, seed), "score-sample")
    with _timed(timings, "scorecard"):
        res["scorecard"] = stage(V.model_scorecard(conformed), "scorecard")
        res["fleet"] = stage(V.fleet_rollup(res["scorecard"]), "fleet")
    timing_schema = T.StructType([T.StructField(k, T.DoubleType()) for k in timings])
    res["query_timings"] = spark.createDataFrame([tuple(timings.values())], timing_schema)
    export_results(res, folder)
    o, th, ds = res["overview"], res["throughput"], res["drift_summary"]
    dm, fl = res["detector_metrics"], res["fleet"]
    head = (o.crossJoin(th.select("peak_rpm")).crossJoin(ds.select("first_alert_day", "n_alert_days"))
            .crossJoin(dm.select("clf_auc", "clf_ap", "random_ap", "clf_precision", "clf_recall", "clf_f1"))
            .crossJoin(fl.select("weighted_quality", "best_model", "worst_model"))
            .select("total_traces", "total_tokens", "total_cost", "p50_latency", "p99_latency", "error_rate",
                    "timeout_rate", "halluc_rate", "peak_rpm", "first_alert_day", "n_alert_days", "clf_auc",
                    "clf_ap", "random_ap", "clf_precision", "clf_recall", "clf_f1", "weighted_quality",
                    "best_model", "worst_model"))
    head = stage(head, "headline")
    return folder, head


def headline_report_job(spark: SparkSession, root: str, n: int = 200_000, per_day: int = 3000,
                        seed: int = 1234) -> DataFrame:
    """One row of headline figures from the full run."""
    return run_headline(spark, root, n, per_day, seed)[1]


def export_results_job(spark: SparkSession, root: str, n: int = 200_000, per_day: int = 3000,
                       seed: int = 1234) -> DataFrame:
    """Manifest of the files a full run exported."""
    folder, _ = run_headline(spark, root, n, per_day, seed)
    return export_manifest(spark, folder)


def export_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Artifact, format and rows of every exported file set, counted from disk."""
    loaded = load_results(spark, folder)
    rows = [(name, "csv" if name in CSV_ARTIFACTS else "json", loaded[name].count())
            for name in CSV_ARTIFACTS + JSON_ARTIFACTS]
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def load_results_job(spark: SparkSession, root: str, n: int = 200_000, per_day: int = 3000,
                     seed: int = 1234) -> DataFrame:
    """Exported results read back: one row per artifact with its columns."""
    folder, _ = run_headline(spark, root, n, per_day, seed)
    loaded = load_results(spark, folder)
    rows = [(name, "csv" if name in CSV_ARTIFACTS else "json", loaded[name].count(),
             [f.name for f in loaded[name].schema.fields]) for name in CSV_ARTIFACTS + JSON_ARTIFACTS]
    return spark.createDataFrame(rows, "artifact string, format string, rows bigint, columns array<string>")
