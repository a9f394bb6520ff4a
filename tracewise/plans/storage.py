"""Jobs that build and maintain the stored trace table.

``ingest_traces`` is the production entry: it conforms the delivered records
(latest delivery per trace) and writes the day-partitioned table every report
reads.  Re-exports from the system of record either replace whole days or are
merged by trace id.  Every job takes the output folder as an argument; when
none is given, a fresh folder under ``spark.checkpoint.dir`` is used.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.operators import cube
from tracewise.operators.ingest import conform_for_storage, conform_traces, default_cutover
from tracewise.plans.snapshot import conformed_snapshot, register_snapshot
from tracewise.session import configure, work_path
from tracewise.sources import tables
from tracewise.sources import archive
from tracewise.sources import trace_table as T
from tracewise.sources.schema import RAW_COLUMNS
from tracewise.sources.staging import stage
from tracewise.sources.trace_index import TraceIndex, lookup_traces

TENANT_BUCKETS = 16
#: Days that stay in the trace table when older ones are archived.
HOT_DAYS = 30


def first_day_cutover(spark: SparkSession, root: str, cutover=None):
    """The cutover to use for a data root: given, or its first request day + 40."""
    if cutover is not None:
        return cutover
    first = tables.read_traces(spark, root).agg(F.min(F.to_date("ts"))).first()[0]
    return None if first is None else default_cutover(first)


def ingest_traces(spark: SparkSession, root: str, out: str | None = None, cutover=None) -> DataFrame:
    """Conform the delivered traces of ``root`` and write the trace table to ``out``.

    The write replaces the table, so a rerun (also after a stop part-way)
    leaves exactly one run's result.  A table in the run's own work folder also
    serves the reports on ``root``; one at ``out`` does not, as later merges change it.
    """
    configure(spark)
    own = out is None
    out = out or work_path(spark, "traces")
    cut = first_day_cutover(spark, root, cutover)
    T.write_trace_table(conform_for_storage(tables.read_traces(spark, root), cut), out)
    if cutover is None and own:
        register_snapshot(spark, root, out)
    return T.read_trace_table(spark, out)


def write_traces_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the conformed traces of ``root`` as a day-partitioned data set."""
    conformed = conformed_snapshot(spark, root, with_version=True)
    out = out or work_path(spark, "written")
    T.write_trace_table(conformed, out)
    return T.read_trace_table(spark, out)


def write_traces_by_tenant_job(spark: SparkSession, root: str, buckets: int = TENANT_BUCKETS,
                               out: str | None = None) -> DataFrame:
    """Write conformed traces by day and tenant bucket; return them read back."""
    conformed = conformed_snapshot(spark, root)
    out = out or work_path(spark, "by-tenant")
    T.write_by_tenant(conformed, out, buckets)
    return T.read_by_tenant(spark, out, buckets)


def dataset_summary_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the conformed traces and report the written data set's size."""
    out = out or work_path(spark, "written")
    T.write_trace_table(conformed_snapshot(spark, root, with_version=True), out)
    return T.dataset_summary(spark, out)


def conformed_resends(spark: SparkSession, root: str, cutover) -> DataFrame:
    """The re-export conformed like the deliveries, with the trace table's cutover."""
    return conform_traces(tables.read_resends(spark, root).select(*RAW_COLUMNS), cutover, keep_version=True)


def replace_days_job(spark: SparkSession, root: str, out: str | None = None, cutover=None) -> DataFrame:
    """Build the trace table, then replace the re-exported days from the re-export."""
    cut = first_day_cutover(spark, root, cutover)
    out = out or work_path(spark, "traces")
    ingest_traces(spark, root, out, cut)
    return T.replace_days(spark, out, conformed_resends(spark, root, cut))


def upsert_traces_job(spark: SparkSession, root: str, out: str | None = None, cutover=None) -> DataFrame:
    """Build the trace table, then merge the re-export into it by trace id."""
    cut = first_day_cutover(spark, root, cutover)
    out = out or work_path(spark, "traces")
    ingest_traces(spark, root, out, cut)
    return T.upsert_traces(spark, out, conformed_resends(spark, root, cut))


def ingest_traces_job(spark: SparkSession, root: str, out: str | None = None, cutover=None) -> DataFrame:
    """The trace table built from the deliveries of ``root``."""
    return ingest_traces(spark, root, out, cutover)


def tenant_report(spark: SparkSession, path: str, tenant: str, buckets: int = TENANT_BUCKETS) -> DataFrame:
    """One tenant's traces from the tenant-bucketed layout (reads one bucket only)."""
    return T.read_by_tenant(spark, path, buckets, tenant).where(F.col("tenant") == tenant)


def archive_old_days_job(spark: SparkSession, root: str, hot_days: int = HOT_DAYS, folder: str | None = None) -> DataFrame:
    """Build the trace table and move its old days to an archive beside it."""
    folder = folder or work_path(spark, "tiers")
    ingest_traces(spark, root, f"{folder}/hot")
    return archive.archive_old_days(spark, f"{folder}/hot", f"{folder}/cold", hot_days)


def lookup_traces_job(spark: SparkSession, root: str, ids: DataFrame | None = None, folder: str | None = None) -> DataFrame:
    """Build and index the trace table, replace the re-exported days, and look traces up by id.

    Without ``ids(trace_id)`` these are all traces of the re-export and all that the
    replaced days held before, so that removed ones show up as not found.
    """
    folder = folder or work_path(spark, "indexed")
    cut, table = first_day_cutover(spark, root), f"{folder}/traces"
    ingest_traces(spark, root, table, cut)
    index = TraceIndex(spark, f"{folder}/index", table).build()
    resent = conformed_resends(spark, root, cut)
    if ids is None:
        before = T.read_trace_table(spark, table).join(resent.select("date").distinct(), "date", "left_semi").select("trace_id")
        ids = stage(before.union(resent.select("trace_id")), "looked-up-ids")
    T.replace_days(spark, table, resent, index)
    return lookup_traces(index, ids)


def merge_with_cube(spark: SparkSession, table: str, path: str, updates: DataFrame) -> None:
    """Merge ``updates`` into the trace table and bring the hourly cube at ``path`` up to date.

    The days that change are noted before the table is touched and forgotten once the
    cube has them, so a run that stopped in between still refreshes them when repeated.
    """
    notes = f"{path}-open-days"

    def read_notes() -> list:
        try:
            return [r[0] for r in spark.read.schema("day date").parquet(notes).distinct().collect()]
        except AnalysisException:
            return []

    def write_notes(days: list) -> None:
        spark.createDataFrame([(d,) for d in days], "day date").coalesce(1).write.mode("overwrite").parquet(notes)

    T.merge_into(spark, table, updates, before_write=lambda days: write_notes(sorted({*days, *read_notes()})))
    days = read_notes()
    if days:
        rows = T.read_trace_table(spark, table).where(F.col("date").isin(days))
        T.overwrite_days(stage(cube.hourly_cube(rows), "cube-days"), path, days)
        write_notes([])


def cube_reports_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Store the hourly cube, bring it up to date after a re-export, and answer the dashboard from it alone."""
    folder = folder or work_path(spark, "cube")
    cut, table = first_day_cutover(spark, root), f"{folder}/traces"
    traces = ingest_traces(spark, root, table, cut)
    cube.hourly_cube(traces).write.partitionBy("date").option("compression", "zstd").parquet(f"{folder}/cube")
    merge_with_cube(spark, table, f"{folder}/cube", conformed_resends(spark, root, cut))
    return cube.cube_reports(spark.read.parquet(f"{folder}/cube"))
