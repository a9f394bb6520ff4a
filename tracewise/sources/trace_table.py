"""The stored trace table: day-partitioned, zstd-compressed, time-ordered Parquet.

Layout: one folder per request day, ``date=YYYY-MM-DD``, holding only that
day's rows, sorted by ``ts`` within every file.  Days without rows get no
folder.  The table also keeps ``ingested_at``, the delivery time of each row,
as the version that merges compare; readers see the conformed columns.

Writes go through Spark's file committer, so a stopped job leaves the previous
table (or an incomplete attempt that the rerun replaces), never a mix.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracewise.operators.ingest import latest_rows
from tracewise.sources.schema import CONFORMED_COLUMNS, CONFORMED_SCHEMA, VERSION_COLUMN
from tracewise.sources.staging import Scratch

# Upper bound of rows per written file, so no file grows with a day's volume.
MAX_RECORDS_PER_FILE = 5_000_000


def _ordered_for_write(df: DataFrame, cluster: list[str] | None = None) -> DataFrame:
    """Range-partition by (date, ts) so every task writes a contiguous time span.

    Range partitioning balances tasks by sampled row counts, so a busy day is
    split over several tasks instead of landing in one.
    """
    order = ["date"] + (cluster or []) + ["ts"]
    return df.repartitionByRange(*[F.col(c) for c in ["date", "ts"]]).sortWithinPartitions(*order)


def write_trace_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write conformed traces (with version column if present) to ``path``."""
    (_ordered_for_write(df).write.mode(mode)
     .option("compression", "zstd")
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy("date")
     .parquet(path))


STORED_SCHEMA = T.StructType(
    [f for f in CONFORMED_SCHEMA.fields if f.name != "date"]
    + [T.StructField(VERSION_COLUMN, T.TimestampNTZType(), True), T.StructField("date", T.DateType(), True)])


def create_empty(spark: SparkSession, path: str) -> None:
    """Create an empty trace table at ``path`` (no day folders yet)."""
    empty = spark.createDataFrame([], STORED_SCHEMA)
    empty.write.mode("overwrite").partitionBy("date").parquet(path)


def read_trace_table(spark: SparkSession, path: str, start=None, end=None,
                     with_version: bool = False) -> DataFrame:
    """Read a stored trace table; date bounds prune whole day folders."""
    df = spark.read.schema(STORED_SCHEMA).parquet(path)
    if start is not None:
        df = df.where(F.col("date") >= F.lit(str(start)).cast("date"))
    if end is not None:
        df = df.where(F.col("date") <= F.lit(str(end)).cast("date"))
    cols = CONFORMED_COLUMNS + ([VERSION_COLUMN] if with_version else [])
    return df.select(*cols)


def tenant_bucket(tenant: Column, buckets: int) -> Column:
    """Bucket 0..buckets-1 of a tenant name; null tenants share one bucket."""
    return F.pmod(F.xxhash64(F.coalesce(tenant, F.lit("\u0000null"))), F.lit(buckets)).cast("int")


def write_by_tenant(df: DataFrame, path: str, buckets: int) -> None:
    """Write partitioned by date, then tenant bucket, rows sorted by tenant.

    A report for one tenant filters on ``tenant_bucket`` (derived from the
    tenant with the same expression) and reads only that bucket's folders.
    """
    d = df.withColumn("tenant_bucket", tenant_bucket(F.col("tenant"), buckets))
    (d.repartitionByRange(F.col("date"), F.col("tenant_bucket"), F.col("tenant"), F.col("ts"))
     .sortWithinPartitions("date", "tenant_bucket", "tenant", "ts")
     .write.mode("overwrite").option("compression", "zstd")
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy("date", "tenant_bucket").parquet(path))


def read_by_tenant(spark: SparkSession, path: str, buckets: int, tenant: str | None = None) -> DataFrame:
    """Read the tenant-bucketed layout, optionally one tenant's bucket only."""
    df = spark.read.parquet(path)
    if tenant is not None:
        df = df.where((F.col("tenant_bucket") == tenant_bucket(F.lit(tenant), buckets))
                      & (F.col("tenant") == F.lit(tenant)))
    return df.select(*CONFORMED_COLUMNS, F.col("tenant_bucket").cast("int"))


class Places(Protocol):
    """What a merge needs from an index of the table; see ``trace_index``."""

    def places(self, ids: DataFrame) -> DataFrame: ...

    def note(self, rows: DataFrame) -> None: ...

    def settle(self, ids: DataFrame, rows: DataFrame) -> None: ...


def replace_days(spark: SparkSession, path: str, days: DataFrame, index: Places | None = None) -> DataFrame:
    """Overwrite the day folders present in ``days`` and leave every other day.

    ``days`` is conformed rows of whole request days.  A re-exported trace that
    the table still holds on another day is removed from that day, whose folder
    is rewritten as well, also when nothing is left in it.  An ``index`` tells where
    the re-exported traces are, and is kept right.
    """
    with Scratch(spark, "replace-days") as scratch:
        new = scratch.stage(days.select(*CONFORMED_COLUMNS, VERSION_COLUMN), "new")
        current = read_trace_table(spark, path, with_version=True)
        new_days = new.select("date").distinct()
        held = current if index is None else index.places(new.select("trace_id"))
        moved_days = scratch.stage(held.select("trace_id", "date").join(new_days, "date", "left_anti")
                                   .join(new.select("trace_id"), "trace_id", "left_semi").select("date").distinct(), "moved-days")
        # Kept rows of days that lose a re-exported trace, minus that trace.
        kept = (current.join(moved_days, "date", "left_semi")
                .join(new.select("trace_id"), "trace_id", "left_anti"))
        out = scratch.stage(new.unionByName(kept), "days")
        if index is not None:
            touched = current.select("trace_id", "date").join(new_days, "date", "left_semi").unionByName(new.select("trace_id", "date"))
            touched = scratch.stage(touched.distinct(), "touched")
            index.note(touched)
        overwrite_days(out, path, [r[0] for r in new_days.union(moved_days).collect()])
        if index is not None:
            index.settle(touched, new)
    return read_trace_table(spark, path)


def overwrite_days(df: DataFrame, path: str, days: list) -> None:
    """Make ``df`` the whole content of the given day folders of a date-partitioned table.

    ``df`` is read twice.  Days without rows in it are overwritten with an empty
    file, after the other days are written: a stop in between leaves a moved trace
    on both days, and repeating the merge clears the older one.
    """
    filled = {r[0] for r in df.select("date").distinct().collect()}
    (_ordered_for_write(df) if "ts" in df.columns else df).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").option("compression", "zstd") \
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy("date").parquet(path)
    empty = df.drop("date").limit(0)
    for day in sorted(set(days) - filled - {None}):
        empty.coalesce(1).write.mode("overwrite").parquet(f"{path}/date={day.isoformat()}")


def _signature() -> Column:
    """One string per row over the conformed columns; equal rows, equal strings."""
    return F.to_json(F.struct(*[F.col(c) for c in CONFORMED_COLUMNS]))


def upsert_traces(spark: SparkSession, path: str, updates: DataFrame, prefer_updates: bool = True,
                  index: Places | None = None) -> DataFrame:
    """Merge conformed rows into the stored table by ``trace_id``; return the table."""
    merge_into(spark, path, updates, prefer_updates, index=index)
    return read_trace_table(spark, path)


def stored_versions(current: DataFrame, updates: DataFrame, prefer_updates: bool = True) -> DataFrame:
    """(trace_id, old_date, tie) of the updates that are not older than what the table holds.

    Reads only ids, delivery times and days.  ``old_date`` is null for a new trace;
    ``tie`` marks rows of equal delivery time, whose content still has to be compared.
    """
    old = current.select("trace_id", F.col(VERSION_COLUMN).alias("_old"), F.col("date").alias("old_date"))
    both = updates.select("trace_id", VERSION_COLUMN).join(old, "trace_id", "left")
    tie = F.coalesce(F.col(VERSION_COLUMN) == F.col("_old"), F.lit(False))
    newer = F.col("_old").isNull() | (F.col(VERSION_COLUMN) > F.col("_old"))
    return both.where(newer | (tie & F.lit(prefer_updates))).select("trace_id", "old_date", tie.alias("tie"))


def _rows_of_winners(scratch: Scratch, updates: DataFrame, winners: DataFrame) -> DataFrame:
    """The rows of the staged ``updates`` whose ids are among ``winners``, staged as well.

    Mostly nearly all updates win.  The few that lose are then the shorter list, which
    Spark can send to every task, so rows with their texts need no shuffle.  If none
    loses, the updates themselves are the answer.
    """
    lost = scratch.stage(updates.select("trace_id").join(winners, "trace_id", "left_anti"), "lost")
    n_lost = lost.count()
    if n_lost == 0:
        return updates
    if n_lost < winners.count():
        won = updates.where("trace_id is not null").join(lost, "trace_id", "left_anti")
    else:
        won = updates.join(winners.select("trace_id"), "trace_id", "left_semi")
    return scratch.stage(won, "won")


def merge_into(spark: SparkSession, path: str, updates: DataFrame, prefer_updates: bool = True,
               before_write: Callable[[list], None] | None = None, index: Places | None = None) -> list:
    """Merge conformed rows (with ``ingested_at``) by ``trace_id``; return changed days.

    Per trace the row with the greatest ``ingested_at`` wins, and its delivery time
    is stored even if nothing else differs; on a tie the update wins when
    ``prefer_updates``.  Only day folders whose content changes are rewritten, so
    merging the same rows twice rewrites nothing the second time.  A trace whose
    day changed is removed from its old day.  ``before_write`` gets the changed
    days, at most one entry per day, before the table is touched.  With an ``index`` the
    merge finds the traces there instead of reading the ids of the whole table.
    """
    with Scratch(spark, "merge") as scratch:
        upd = scratch.stage(latest_rows(updates.select(*CONFORMED_COLUMNS, VERSION_COLUMN)), "updates")
        current = read_trace_table(spark, path, with_version=True)
        found = scratch.stage(stored_versions(current if index is None else index.places(upd), upd, prefer_updates), "found")
        winners = found.where(~F.col("tie")).select("trace_id", "old_date")
        ties = found.where("tie")
        if not ties.isEmpty():
            old = (current.join(ties.select(F.col("old_date").alias("date")).distinct(), "date", "left_semi")
                   .join(ties.select("trace_id"), "trace_id", "left_semi")
                   .select("trace_id", F.col("date").alias("old_date"), _signature().alias("_old_row")))
            differs = upd.select("trace_id", _signature().alias("_row")).join(old, "trace_id").where("_row != _old_row")
            winners = winners.union(differs.select("trace_id", "old_date"))
        winners = scratch.stage(winners, "winners")
        win_rows = _rows_of_winners(scratch, upd, winners)
        changed_days = scratch.stage(win_rows.select("date").union(winners.select("old_date").where("old_date is not null"))
                                     .distinct(), "days")
        days = sorted(r[0] for r in changed_days.collect())
        if days:
            if before_write:
                before_write(days)
            kept = (current.join(changed_days, "date", "left_semi")
                    .join(winners.select("trace_id"), "trace_id", "left_anti"))
            rows = win_rows.unionByName(scratch.stage(kept, "kept"))  # the table cannot be read while it is written
            if index is not None:
                index.note(win_rows.select("trace_id", "date"))
            overwrite_days(rows, path, days)
            if index is not None:
                index.settle(win_rows, win_rows)
    return days


def dataset_summary(spark: SparkSession, path: str) -> DataFrame:
    """Rows, days, non-empty day folders and bytes of a stored trace table.

    Byte counts come from each row's file metadata: rows are grouped by file
    first, so every file's size is counted once.
    """
    files = (spark.read.parquet(path)
             .select("date", F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s"))
             .groupBy("f").agg(F.count(F.lit(1)).alias("n"), F.first("s").alias("s"), F.first("date").alias("date")))
    return files.agg(
        F.sum("n").cast("long").alias("rows"),
        F.countDistinct("date").cast("long").alias("days"),
        F.countDistinct(F.when(F.col("n") > 0, F.col("date"))).cast("long").alias("partitions"),
        F.sum("s").cast("long").alias("bytes"),
    ).withColumn("gb", F.col("bytes") / F.lit(1e9))
