"""Structured Streaming jobs that keep the trace table and its views current.

Deliveries arrive as Parquet files in arrival order.  Each micro-batch is
conformed and merged into the day-partitioned trace table by ``trace_id``;
the table keeps each row's ``ingested_at``, so the latest delivery wins
whenever it arrives, exact repeats change nothing, and replaying a batch
after a failure leaves the same table.  No row is dropped for lateness.

Views derived from the table (requests per minute, the hourly cube, scored
traces, daily drift counts) are refreshed only for the days a batch changed,
by dynamic partition overwrite, so the work per batch follows the batch, not
the table.  Progress lives in the stream's checkpoint folder; a restart
resumes from the last committed batch.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tracewise.operators.ingest import conform_deliveries, default_cutover, latest_rows, regime_column
from tracewise.session import configure, work_path
from tracewise.sources.schema import RAW_SCHEMA
from tracewise.sources.staging import Scratch
from tracewise.sources.trace_table import create_empty, merge_into, overwrite_days, read_trace_table

ViewFn = Callable[[DataFrame], DataFrame]
# Delivery files merged at once: every batch looks its ids up in the whole table.
FILES_PER_BATCH = 200


def delivery_stream(spark: SparkSession, source: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Deliveries read as a stream with an explicit schema, up to ``files_per_batch`` files at once."""
    return spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def table_source(root: str, name: str = "traces") -> str:
    """Stream source for a table stored as ``<name>.parquet`` (file or folder)."""
    return os.path.join(root, f"{name}[.]parquet")


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.schema(RAW_SCHEMA).parquet(path)
        return True
    except AnalysisException:
        return False


def refresh_view(spark: SparkSession, table: str, view: str, days: list, view_fn: ViewFn) -> None:
    """Recompute a date-partitioned view for the given days from the trace table.

    A day whose view has no rows left becomes empty.
    """
    if not days:
        return
    rows = read_trace_table(spark, table).where(F.col("date").isin(days))
    with Scratch(spark, "view") as scratch:
        overwrite_days(scratch.stage(view_fn(rows), "rows"), view, days)


def _read_days(spark: SparkSession, folder: str) -> list:
    """The days recorded in ``folder``; none if it does not exist."""
    try:
        return [r[0] for r in spark.read.schema("day date").parquet(folder).distinct().collect()]
    except AnalysisException:
        return []


def _record_days(spark: SparkSession, folder: str, days: list) -> None:
    spark.createDataFrame([(d,) for d in days], "day date").coalesce(1).write.mode("append").parquet(folder)


def _move_cutover(spark: SparkSession, table: str, old, new) -> list:
    """Tag the stored days from the cutover ``new`` up to ``old`` again; returns them."""
    rows = read_trace_table(spark, table, start=new, with_version=True).where(F.col("date") < F.lit(old))
    with Scratch(spark, "cutover") as scratch:
        tagged = scratch.stage(rows.withColumn("regime", regime_column(F.col("date"), F.lit(new))), "rows")
        days = [r[0] for r in tagged.select("date").distinct().collect()]
        if days:
            overwrite_days(tagged, table, days)
    return days


def run_trace_stream(spark: SparkSession, source: str, table: str, checkpoint: str, cutover=None,
                     views: dict[str, ViewFn] | None = None, files_per_batch: int = FILES_PER_BATCH,
                     available_now: bool = True):
    """Merge a delivery stream into ``table`` and refresh ``views`` (path -> fn).

    With ``available_now`` the stream processes everything present and
    stops; otherwise it keeps running and the query handle is returned.

    Beside the checkpoint folder, ``<checkpoint>-state`` keeps what a restart needs:
    the days each batch changes, recorded before the table is touched, so that a
    repeated batch still refreshes their views; and the first request day seen,
    which sets the default cutover.  When an earlier day arrives, the cutover moves
    and the stored days in between are tagged again.
    """
    configure(spark)
    state = checkpoint.rstrip("/") + "-state"
    if not _exists(spark, table):
        create_empty(spark, table)
    views = views or {}

    def merge_batch(batch: DataFrame, epoch_id: int) -> None:
        log = f"{state}/days/{epoch_id}"
        cut = cutover
        if cutover is None:
            first = batch.agg(F.min(F.to_date("ts"))).first()[0]
            seen = min(_read_days(spark, f"{state}/first-day"), default=None)
            if first is not None and (seen is None or first < seen):
                if seen is not None:
                    _record_days(spark, log, _move_cutover(spark, table, default_cutover(seen), default_cutover(first)))
                _record_days(spark, f"{state}/first-day", [first])
                seen = first
            cut = seen and default_cutover(seen)
        conformed = conform_deliveries(latest_rows(batch), cut, keep_version=True)
        merge_into(spark, table, conformed, before_write=lambda days: _record_days(spark, log, days))
        days = _read_days(spark, log)
        for path, fn in views.items():
            refresh_view(spark, table, path, days, fn)

    writer = (delivery_stream(spark, source, files_per_batch).writeStream
              .foreachBatch(merge_batch).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_folders(spark: SparkSession, name: str, folder: str | None = None) -> tuple[str, str, str]:
    """Table, checkpoint and view folders of a stream in ``folder``, or in a fresh one of the shared work area."""
    base = folder or work_path(spark, name)
    return f"{base}/table", f"{base}/checkpoint", f"{base}/view"
