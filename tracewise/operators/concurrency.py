"""How many calls are in flight at once.

Starts and ends of calls are counted per microsecond.  A running sum over a whole day
would put a busy fleet's day into one task, so it is taken in two steps: over the
day's minutes, of which there are 1,440, and within each minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_US = 86_400_000_000
MINUTE_US = 60_000_000


def peak_concurrency(conformed: DataFrame) -> DataFrame:
    """Per date and model, and per date for all models (null): most calls in flight, when first, and the average.

    A call is in flight from ``ts`` up to, but not including, ``ts`` plus its latency in
    whole microseconds.  One that runs past midnight counts on every date it touches.
    Calls without a finite latency above zero are never in flight.
    """
    length = F.floor(F.col("latency_ms") * 1000).cast("long")
    usable = F.col("latency_ms").isNotNull() & ~F.isnan("latency_ms") & (F.col("latency_ms") < float("inf")) & (F.col("latency_ms") > 0)
    calls = (conformed.where(usable).select("model", F.unix_micros(F.col("ts").cast("timestamp")).alias("start"), length.alias("length"))
             .where("length > 0").withColumn("end", F.col("start") + F.col("length")))
    day = F.floor(F.col("start") / DAY_US)
    calls = calls.select("model", "start", "end", F.explode(F.sequence(day, F.floor((F.col("end") - 1) / DAY_US))).alias("day"))
    parts = calls.select("model", "day", (F.greatest("start", F.col("day") * DAY_US) - F.col("day") * DAY_US).alias("start"),
                         (F.least("end", (F.col("day") + 1) * DAY_US) - F.col("day") * DAY_US).alias("end"))
    scopes = F.explode(F.array(F.struct(F.lit(False).alias("fleet"), F.col("model").alias("name")), F.struct(F.lit(True).alias("fleet"), F.lit(None).cast("string").alias("name"))))
    edges = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), (F.col("end") - F.col("start")).alias("busy")),
                              F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("busy"))))
    events = parts.select("day", "start", "end", scopes.alias("scope")).select("day", "scope", edges.alias("e"))
    changes = (events.groupBy("day", "scope", F.floor(F.col("e.at") / MINUTE_US).alias("minute"), F.col("e.at").alias("at"))
               .agg(F.sum("e.change").alias("change"), F.sum("e.busy").alias("busy")))

    minutes = changes.groupBy("day", "scope", "minute").agg(F.sum("change").alias("total"))
    before = Window.partitionBy("day", "scope").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.select("day", "scope", "minute", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("open"))
    within = Window.partitionBy("day", "scope", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = changes.withColumn("so_far", F.sum("change").over(within)).join(minutes, ["day", "scope", "minute"])
    best = F.max(F.struct((F.col("open") + F.col("so_far")).alias("peak"), (-F.col("at")).alias("early")))
    out = running.groupBy("day", "scope").agg(best.alias("best"), F.sum("busy").alias("busy"))
    at = F.timestamp_micros(F.col("day") * DAY_US - F.col("best.early")).cast("timestamp_ntz")
    return out.select(F.date_from_unix_date(F.col("day").cast("int")).alias("date"), F.col("scope.name").alias("model"),
                      F.col("best.peak").alias("peak"), at.alias("peak_at"), (F.col("busy") / DAY_US).alias("avg_in_flight")).orderBy("date", "model")
