"""The nightly run: merge a re-export, score and compare with saved models, refresh the reports of the days touched.

A first run stores the trace table, the detector and the baseline state of text
drift.  Every night then loads them and fits nothing.  Both runs keep a journal, so
one that stopped goes on with its next step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.operators import analytics as A
from tracewise.operators import detector as H
from tracewise.operators import drift as D
from tracewise.plans.detection import fit_detector, save_threshold, score_with_saved, write_table
from tracewise.plans.storage import conformed_resends, first_day_cutover, ingest_traces
from tracewise.session import configure, work_path
from tracewise.sources import tables
from tracewise.sources.journal import Journal
from tracewise.sources.trace_table import merge_into, overwrite_days, read_trace_table

DETECTOR_PARTS = ("standardization", "coefficients", "threshold")
REPORT_COLUMNS = ("date", "traces", "cost_usd", "p99_ms", "error_rate", "halluc_rate", "psi", "alert", "flagged")


def store_state(spark: SparkSession, root: str, folder: str) -> None:
    """First run: trace table, detector with its threshold, and drift baseline of ``root``, kept in ``folder``."""
    configure(spark)
    journal, table = Journal(spark, f"{folder}/journal/first-run"), f"{folder}/traces"

    def build_table() -> DataFrame:
        cutover = first_day_cutover(spark, root)
        ingest_traces(spark, root, table, cutover)
        return spark.createDataFrame([(cutover,)], "cutover date")

    def fit() -> None:
        rows = H.detector_rows(H.detector_features(read_trace_table(spark, table), tables.read_hedge_terms(spark, root)))
        run = fit_detector(spark, rows)
        save_threshold(run)
        for part in DETECTOR_PARTS:
            write_table(spark.read.parquet(f"{run.folder}/{part}"), f"{folder}/detector/{part}")

    journal.once("table", build_table)
    journal.once("detector", fit)
    journal.once("drift", lambda: D.save_frozen_model(D.fit_frozen_text_model(read_trace_table(spark, table)), f"{folder}/drift"))


def day_reports(spark: SparkSession, rows: DataFrame, hedge_terms: DataFrame, folder: str) -> DataFrame:
    """Report rows of the whole days in ``rows``, from the detector and drift state saved in ``folder``."""
    state = D.load_frozen_model(spark, f"{folder}/drift")
    drift = D.frozen_timeline(D.frozen_day_counts(rows, state), state).select("date", "psi", "alert")
    scores = score_with_saved(spark, f"{folder}/detector", H.detector_rows(H.detector_features(rows, hedge_terms)))
    flagged = (scores.where("flagged").join(rows.select("trace_id", "date"), "trace_id")
               .groupBy("date").agg(F.count(F.lit(1)).alias("flagged")))
    out = A.by_day(rows).join(drift, "date", "left").join(flagged, "date", "left")
    return out.withColumn("flagged", F.coalesce("flagged", F.lit(0)).cast("long")).select(*REPORT_COLUMNS)


def refresh(spark: SparkSession, root: str, folder: str, night: str) -> DataFrame:
    """Merge the re-export of ``root`` into the stored table and refresh the report rows of the days it touches.

    ``night`` names the run.  Started again under the same name, it goes on where it
    stopped; once finished, it only returns its rows.  A day counts as touched if it
    held a re-exported trace before the merge or holds one after it.
    """
    configure(spark)
    journal, table, reports = Journal(spark, f"{folder}/journal/{night}"), f"{folder}/traces", f"{folder}/reports"
    cutover = spark.read.parquet(f"{folder}/journal/first-run/table/notes").first()[0]
    resent = tables.read_resends(spark, root).select("trace_id").distinct()

    def days_held() -> DataFrame:
        return read_trace_table(spark, table).select("trace_id", "date").join(resent, "trace_id", "left_semi").select("date").distinct()

    def merge() -> None:
        merge_into(spark, table, conformed_resends(spark, root, cutover))

    def report() -> None:
        days = [r[0] for r in touched.collect()]
        if days:
            rows = read_trace_table(spark, table).where(F.col("date").isin(days))
            fresh = write_table(day_reports(spark, rows, tables.read_hedge_terms(spark, root), folder), work_path(spark, "day-reports"))
            overwrite_days(fresh, reports, days)

    before = journal.once("days-before", days_held)
    journal.once("merge", merge)
    touched = before.union(journal.once("days-after", days_held)).distinct()
    journal.once("report", report)
    if touched.isEmpty():
        return day_reports(spark, read_trace_table(spark, table).limit(0), tables.read_hedge_terms(spark, root), folder)
    return spark.read.parquet(reports).join(F.broadcast(touched), "date", "left_semi").select(*REPORT_COLUMNS).orderBy("date")


def nightly_refresh_job(spark: SparkSession, root: str, folder: str | None = None, night: str = "first-night") -> DataFrame:
    """Store table and models of ``root``, then run one night's refresh on them."""
    folder = folder or work_path(spark, "nightly")
    store_state(spark, root, folder)
    return refresh(spark, root, folder, night)
