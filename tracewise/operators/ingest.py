"""Turning delivered trace records into the conformed trace table.

The gateway delivers a request record at least once: exact repeats happen and
a record can be re-delivered days later with corrected values.  Rows equal in
``trace_id`` and ``ingested_at`` are equal in every column, so "latest
delivery per trace" is a well-defined choice that does not depend on order or
partitioning.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracewise.sources.schema import CONFORMED_COLUMNS, RAW_COLUMNS, VERSION_COLUMN
from tracewise.sources.staging import stage

# Latency recorded for a timed-out call, in milliseconds.
TIMEOUT_LATENCY_MS = 30000.0
# Default cutover: this many days after the earliest request day.
CUTOVER_OFFSET_DAYS = 40
# Most ids of repeatedly delivered traces that are sent to every task (16 MB).
MOST_REPEATED_IDS = 2_000_000


def latest_delivery(df: DataFrame, key: str = "trace_id", version: str = VERSION_COLUMN) -> DataFrame:
    """Keep the delivery with the greatest version per key.

    One shuffle on the key, before anything is sorted: left to itself, Spark would
    first sort whole input files by key, texts and all, to drop the few repeats in
    them, and spill.  The trace id is a random 63-bit value, so no key is hot.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return df.repartition(key).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_rows(df: DataFrame, most_repeated: int = MOST_REPEATED_IDS) -> DataFrame:
    """The rows that ``latest_delivery`` keeps, where only traces delivered repeatedly are shuffled.

    Nearly all traces are delivered once, and their rows with all their texts can stay
    where they are.  The ids of the others are found first, from the ids alone, and
    stored.  If there are more than ``most_repeated``, every row is shuffled.
    """
    repeated = stage(df.where("trace_id is not null").groupBy(F.col("trace_id").alias("_repeated")).count()
                     .where("count > 1").select("_repeated"), "repeated-ids")
    if repeated.count() > most_repeated:
        return latest_delivery(df)
    same = F.col("trace_id") == F.col("_repeated")
    once = df.where("trace_id is not null").join(F.broadcast(repeated), same, "left_anti")
    several = df.join(F.broadcast(repeated), same, "left_semi").unionByName(df.where("trace_id is null"))
    return once.unionByName(latest_delivery(several))


def dedup_traces(raw: DataFrame) -> DataFrame:
    """One row per trace_id from its latest delivery, stored columns unchanged."""
    return latest_delivery(raw.select(*RAW_COLUMNS))


def status_column(is_error: Column, is_timeout: Column) -> Column:
    """Timeout outranks error, which outranks ok."""
    return (F.when(is_timeout, F.lit("timeout"))
            .when(is_error, F.lit("error"))
            .otherwise(F.lit("ok")))


def classify_status(raw: DataFrame) -> DataFrame:
    """One status per distinct delivery, with timeout latency and labels fixed."""
    d = raw.select("trace_id", "ingested_at", "is_error", "is_timeout", "latency_ms",
                   "is_hallucination").dropDuplicates(["trace_id", "ingested_at"])
    status = status_column(F.col("is_error"), F.col("is_timeout"))
    return d.select(
        "trace_id", "ingested_at",
        status.alias("status"),
        (status == "error").alias("is_error"),
        F.col("is_timeout"),
        F.when(status == "timeout", F.lit(TIMEOUT_LATENCY_MS))
        .otherwise(F.col("latency_ms").cast("double")).alias("latency_ms"),
        (F.col("is_hallucination") & (status == "ok")).alias("is_hallucination"),
    )


def cutover_column(source: DataFrame, cutover: date | str | None) -> Column:
    """The cutover date as a column: the given date, or first request day + 40.

    The default is a scalar subquery over ``ts`` of ``source``; Spark runs it
    once per query and drops it when no output column needs the regime.
    """
    if cutover is not None:
        return F.lit(str(cutover)).cast("date")
    first_day = source.agg(F.min(F.to_date("ts"))).scalar()
    return F.date_add(first_day, CUTOVER_OFFSET_DAYS)


def regime_column(day: Column, cutover: Column) -> Column:
    """'drift' from the cutover day on, 'baseline' before it."""
    return F.when(day >= cutover, F.lit("drift")).otherwise(F.lit("baseline"))


def tag_regime(raw: DataFrame, cutover: date | str | None = None) -> DataFrame:
    """Per trace its request day and regime."""
    d = latest_delivery(raw.select("trace_id", "ts", "ingested_at")).withColumn("date", F.to_date("ts"))
    return d.select("trace_id", "date", regime_column(F.col("date"), cutover_column(raw, cutover)).alias("regime"))


def conform_deliveries(df: DataFrame, cutover: date | str | None = None,
                       keep_version: bool = False, source: DataFrame | None = None) -> DataFrame:
    """Derive the conformed columns from already de-duplicated deliveries.

    ``source`` is the table whose first request day sets the default cutover
    (the deliveries themselves when not given).
    """
    status = status_column(F.col("is_error"), F.col("is_timeout"))
    d = df.withColumn("date", F.to_date("ts")).withColumn(
        "_cutover", cutover_column(df if source is None else source, cutover))
    cols = [
        F.col("trace_id"), F.col("ts"), F.col("date"), F.col("model"), F.col("tenant"),
        F.col("user_id"), F.col("topic"), F.col("prompt"), F.col("response"),
        F.col("prompt_tokens"), F.col("completion_tokens"),
        (F.col("prompt_tokens") + F.col("completion_tokens")).alias("total_tokens"),
        F.when(status == "timeout", F.lit(TIMEOUT_LATENCY_MS))
        .otherwise(F.col("latency_ms").cast("double")).alias("latency_ms"),
        F.col("cost_usd"), F.col("n_tool_calls"),
        status.alias("status"),
        (status == "error").alias("is_error"),
        F.col("is_timeout"),
        (F.col("is_hallucination") & (status == "ok")).alias("is_hallucination"),
        regime_column(F.col("date"), F.col("_cutover")).alias("regime"),
    ]
    if keep_version:
        cols.append(F.col(VERSION_COLUMN))
    return d.select(*cols)


def conform_traces(raw: DataFrame, cutover: date | str | None = None,
                   keep_version: bool = False) -> DataFrame:
    """Conformed traces: latest delivery per trace, typed and derived columns.

    With ``keep_version`` the delivery time stays as a last column, which the
    stored trace table keeps so later merges can tell newer from older rows.
    """
    return conform_deliveries(latest_delivery(raw.select(*RAW_COLUMNS)), cutover, keep_version, source=raw)


def conform_for_storage(raw: DataFrame, cutover: date | str | None = None) -> DataFrame:
    """What ``conform_traces`` gives with the delivery time, for tables that are written whole.

    Looks for repeatedly delivered traces at once, so that the others need no shuffle.
    """
    return conform_deliveries(latest_rows(raw.select(*RAW_COLUMNS)), cutover, keep_version=True, source=raw)


def default_cutover(first_day: date) -> date:
    """The cutover used when none is given."""
    return first_day + timedelta(days=CUTOVER_OFFSET_DAYS)


def price_traces(conformed: DataFrame, prices: DataFrame, *extra: str) -> DataFrame:
    """Price every trace from the price book; unknown models get null prices.

    Columns of ``conformed`` named in ``extra`` are kept.

    The price book is a dimension with one row per model; the planner
    broadcasts it when its size estimate is under the broadcast threshold and
    falls back to a shuffle join otherwise.
    """
    p = prices.select("model", "price_in", "price_out")
    joined = conformed.select("trace_id", "model", "prompt_tokens", "completion_tokens", *extra).join(p, "model", "left")
    return joined.select(
        "trace_id", "model", "prompt_tokens", "completion_tokens", "price_in", "price_out", *extra,
        (F.col("prompt_tokens") / F.lit(1e6) * F.col("price_in")
         + F.col("completion_tokens") / F.lit(1e6) * F.col("price_out")).alias("priced_cost_usd"))


def quarantine_traces(conformed: DataFrame) -> DataFrame:
    """One row per (trace, failed row check); passing traces give no row."""
    checks = F.array(
        F.when(F.col("prompt").isNull(), F.lit("null_prompt")),
        F.when(F.col("cost_usd").isNull(), F.lit("null_cost")))
    return (conformed.where(F.col("prompt").isNull() | F.col("cost_usd").isNull())
            .select("trace_id", "date", F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("reason")))


def conformed_columns(df: DataFrame) -> DataFrame:
    """Only the conformed columns, in table order."""
    return df.select(*CONFORMED_COLUMNS)
