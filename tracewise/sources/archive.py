"""A trace table in two tiers: recent days stay hot, older ones move to an archive.

Both tiers are trace tables of their own.  A move first merges the cold days into the
archive and then empties them in the hot table, keeping any row that the archive does
not hold yet.  So a move can stop anywhere: rows then stand in both tiers, which
reading them together allows for, and the next run finishes the job.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.operators.ingest import latest_delivery
from tracewise.sources.schema import CONFORMED_COLUMNS, VERSION_COLUMN
from tracewise.sources.staging import Scratch
from tracewise.sources.trace_table import create_empty, merge_into, overwrite_days, read_trace_table


def _archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive's rows; the archive is created if there is none."""
    try:
        spark.read.parquet(path).limit(0).collect()
    except AnalysisException:
        create_empty(spark, path)
    return read_trace_table(spark, path, with_version=True)


def read_tiers(spark: SparkSession, hot: str, archive: str) -> DataFrame:
    """Both tiers as one trace table, also while a move has stopped half-way.

    A trace that stands in both tiers counts once, with its latest delivery.
    """
    both = read_trace_table(spark, hot, with_version=True).unionByName(_archive(spark, archive))
    return latest_delivery(both).select(*CONFORMED_COLUMNS)


def archive_old_days(spark: SparkSession, hot: str, archive: str, hot_days: int) -> DataFrame:
    """Keep the ``hot_days`` calendar days up to the newest trace in ``hot`` and move all earlier ones to ``archive``.

    Returns ``date``, ``tier`` and ``traces`` of every day with traces.  Late traces
    of archived days are merged into the archive, where the latest delivery of a
    trace stays.  A trace whose latest delivery lies on a hot day leaves the
    archive.  A second run changes nothing.  One run at a time.
    """
    if hot_days < 1:
        raise ValueError("at least the newest day stays hot")
    table = read_trace_table(spark, hot, with_version=True)
    _archive(spark, archive)
    newest = table.agg(F.max("date")).first()[0]
    if newest is not None:
        is_cold = F.col("date") <= F.date_sub(F.lit(newest), hot_days)
        cold_days = [r[0] for r in table.where(is_cold).select("date").distinct().collect()]
        if cold_days:
            merge_into(spark, archive, table.where(is_cold))
            _clear_archived(spark, hot, archive, cold_days)
        _drop_returned(spark, hot, archive)
    tiers = [read_trace_table(spark, path).groupBy("date").agg(F.lit(tier).alias("tier"), F.count(F.lit(1)).alias("traces"))
             for path, tier in ((hot, "hot"), (archive, "cold"))]
    return tiers[0].unionByName(tiers[1]).orderBy("date")


def _clear_archived(spark: SparkSession, hot: str, archive: str, days: list) -> None:
    """Empty the given days of the hot table but for rows newer than what the archive holds."""
    held = read_trace_table(spark, archive, with_version=True).select("trace_id", F.col(VERSION_COLUMN).alias("_held"))
    rows = read_trace_table(spark, hot, with_version=True).where(F.col("date").isin(days))
    left = rows.join(held, "trace_id", "left").where(F.col("_held").isNull() | (F.col(VERSION_COLUMN) > F.col("_held"))).drop("_held")
    with Scratch(spark, "clear-archived") as scratch:
        overwrite_days(scratch.stage(left, "left"), hot, days)


def _drop_returned(spark: SparkSession, hot: str, archive: str) -> None:
    """Remove archived rows whose trace now stands on a hot day; reads ids and days only, then the days concerned."""
    stored = read_trace_table(spark, archive, with_version=True)
    returned = stored.select("trace_id", "date").join(read_trace_table(spark, hot).select("trace_id"), "trace_id", "left_semi")
    with Scratch(spark, "returned") as scratch:
        returned = scratch.stage(returned, "ids")
        days = [r[0] for r in returned.select("date").distinct().collect()]
        if days:
            kept = stored.where(F.col("date").isin(days)).join(returned.select("trace_id"), "trace_id", "left_anti")
            overwrite_days(scratch.stage(kept, "kept"), archive, days)
