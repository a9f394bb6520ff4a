"""Which day holds each trace: an index beside the trace table.

The index is hash-partitioned by trace id and holds each trace's delivery time and
day, so merges and look-ups read a few thin parts instead of every day of the
table.  A merge first notes, without a delivery time, the days that it may put a
trace on, then changes the table, and then settles the entries.  If it stops in
between, the open notes send later readers to those days of the table itself, which
always has the last word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.sources.schema import VERSION_COLUMN
from tracewise.sources.staging import Scratch, stage
from tracewise.sources.trace_table import read_trace_table

#: Parts of the index; choose enough for a part to stay around 100 MB.
PARTS = 32
ENTRY = ["trace_id", VERSION_COLUMN, "date"]
LOOKED_UP = ["date", "ts", "model", "tenant", "status", "prompt", "response"]


class TraceIndex:
    """The index at ``path`` of the trace table at ``table``."""

    def __init__(self, spark: SparkSession, path: str, table: str, parts: int = PARTS) -> None:
        self.spark, self.path, self.table, self.parts = spark, path, table, parts

    def _part(self) -> Column:
        return F.pmod(F.xxhash64("trace_id"), F.lit(self.parts)).cast("int").alias("part")

    def _write(self, entries: DataFrame) -> None:
        (entries.select(*ENTRY, "part").repartition("part").sortWithinPartitions("part", "trace_id").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").option("compression", "zstd").partitionBy("part").parquet(self.path))

    def build(self) -> TraceIndex:
        """Index the whole table anew."""
        rows = read_trace_table(self.spark, self.table, with_version=True).select(*ENTRY, self._part())
        every_part = self.spark.range(self.parts).select(F.lit(None).cast("long").alias("trace_id"), F.lit(None).cast("timestamp_ntz").alias(VERSION_COLUMN),
                                                         F.lit(None).cast("date").alias("date"), F.col("id").cast("int").alias("part"))
        self._write(rows.union(every_part))  # a part without traces is overwritten too
        return self

    def entries(self, ids: DataFrame) -> DataFrame:
        """What the index says about the traces in ``ids(trace_id)``; reads only the parts they fall into."""
        parts = [r[0] for r in ids.select(self._part()).distinct().collect()]
        return self.spark.read.parquet(self.path).where(F.col("part").isin(parts)).join(ids.select("trace_id").distinct(), "trace_id", "left_semi")

    def places(self, ids: DataFrame) -> DataFrame:
        """(trace_id, ingested_at, date) as the table has them; traces with open notes are looked up there."""
        found = self.entries(ids)
        noted = found.where(F.col(VERSION_COLUMN).isNull()).select("trace_id").distinct()
        if noted.isEmpty():
            return found.select(*ENTRY)
        days = [r[0] for r in found.join(noted, "trace_id", "left_semi").select("date").distinct().collect()]
        rows = read_trace_table(self.spark, self.table, with_version=True).where(F.col("date").isin(days))
        return found.join(noted, "trace_id", "left_anti").select(*ENTRY).union(rows.join(noted, "trace_id", "left_semi").select(*ENTRY))

    def note(self, rows: DataFrame) -> None:
        """Note that the traces in ``rows(trace_id, date)`` may be on these days or not, before the table changes."""
        open_notes = rows.select("trace_id", F.lit(None).cast("timestamp_ntz").alias(VERSION_COLUMN), "date", self._part())
        self._rewrite(rows, open_notes, keep_all=True)

    def settle(self, ids: DataFrame, rows: DataFrame) -> None:
        """Replace all entries of ``ids(trace_id)`` by ``rows``, after the table has changed."""
        self._rewrite(ids, rows.select(*ENTRY, self._part()), keep_all=False)

    def _rewrite(self, ids: DataFrame, new: DataFrame, keep_all: bool) -> None:
        parts = [r[0] for r in ids.select(self._part()).distinct().collect()]
        if parts:
            old = self.spark.read.parquet(self.path).where(F.col("part").isin(parts)).select(*ENTRY, "part")
            with Scratch(self.spark, "index") as scratch:
                kept = old if keep_all else old.join(ids.select("trace_id"), "trace_id", "left_anti").select(*ENTRY, "part")
                self._write(scratch.stage(kept.union(new).distinct(), "parts"))


def lookup_traces(index: TraceIndex, ids: DataFrame) -> DataFrame:
    """One row per distinct id in ``ids(trace_id)``: whether the table has the trace, and its values there.

    Reads only the days on which the index expects one of the traces.
    """
    with Scratch(index.spark, "lookup") as scratch:
        wanted = scratch.stage(ids.select("trace_id").where("trace_id is not null").distinct(), "ids")
        days = [r[0] for r in index.entries(wanted).select("date").distinct().collect()]
        rows = read_trace_table(index.spark, index.table).where(F.col("date").isin(days)).select("trace_id", *LOOKED_UP, F.lit(True).alias("_found"))
        found = wanted.join(rows, "trace_id", "left").select("trace_id", F.coalesce("_found", F.lit(False)).alias("found"), *LOOKED_UP)
        return stage(found, "looked-up")
