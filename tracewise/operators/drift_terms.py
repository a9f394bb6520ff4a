"""Which words and word pairs make a day's text differ from the baseline.

Terms are counted unhashed, once per trace.  A day is scored against the baseline by
the log-likelihood ratio of holding the term.  Terms that a day lacks can matter too,
but there are as many as the baseline has.  Their score only depends on the
baseline count and grows with it, so for each day a least count is found below which
a lacking term cannot be among the best, and only the others are ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracewise.functions.text import unigrams_and_bigrams, word_tokens
from tracewise.operators.drift import baseline_dates
from tracewise.sources.staging import Scratch, stage

#: Decimals of a score.  Scores closer than that are ties.
SCORE_DECIMALS = 6


def likelihood_ratio(day_with: Column, day_all: Column, base_with: Column, base_all: Column) -> Column:
    """2 * sum of O * ln(O / E) over the table of day or baseline by with or without the term."""
    total, holding = day_all + base_all, day_with + base_with
    cells = [(day_with, day_all, holding), (base_with, base_all, holding),
             (day_all - day_with, day_all, total - holding), (base_all - base_with, base_all, total - holding)]
    parts = [F.when(seen > 0, seen * F.log(seen * total / (row.cast("double") * column))).otherwise(F.lit(0.0)) for seen, row, column in cells]
    return F.round(2 * sum(parts[1:], parts[0]), SCORE_DECIMALS)


def _best(scored: DataFrame, k: int) -> DataFrame:
    """The k best terms of every day; each task drops the others before the shuffle."""
    order = Window.partitionBy("date").orderBy(F.col("score").desc(), "term")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def drift_drivers(traces: DataFrame, window: DataFrame, text_col: str = "response", k: int = 20) -> DataFrame:
    """Per day after the baseline, the ``k`` terms whose use differs most from it.

    ``traces`` has ``date`` and the text column, ``window`` comes from
    ``baseline_window``.  Returns ``date``, ``rank``, ``term``, ``day_share``,
    ``baseline_share`` and ``score``.  Traces without terms count in the shares.
    """
    with Scratch(traces.sparkSession, "drift-drivers") as scratch:
        base_days = baseline_dates(window).withColumn("is_base", F.lit(True))
        rows = traces.where(F.col("date").isNotNull()).join(base_days, "date", "left").select(
            F.when(F.col("is_base"), F.lit(None)).otherwise(F.col("date")).alias("date"), F.col(text_col).alias("text"))
        sizes = scratch.stage(rows.groupBy("date").agg(F.count(F.lit(1)).alias("all")), "sizes")  # the baseline has no date
        terms = rows.select("date", F.explode(F.array_distinct(unigrams_and_bigrams(word_tokens(F.col("text"))))).alias("term"))
        counts = scratch.stage(terms.groupBy("date", "term").agg(F.count(F.lit(1)).alias("with")), "counts")
        base = scratch.stage(counts.where("date is null").select("term", F.col("with").alias("base_with")), "baseline")
        base_all = sizes.agg(F.coalesce(F.max(F.when(F.col("date").isNull(), F.col("all"))), F.lit(0)).alias("base_all"))
        days = sizes.where("date is not null").crossJoin(base_all).select("date", F.col("all").alias("day_all"), "base_all")
        score = likelihood_ratio(F.col("day_with"), F.col("day_all"), F.col("base_with"), F.col("base_all"))

        present = (counts.where("date is not null").withColumnRenamed("with", "day_with").join(base, "term", "left")
                   .withColumn("base_with", F.coalesce("base_with", F.lit(0))).join(days, "date").withColumn("score", score))
        best = scratch.stage(_best(present, k), "best-present")

        # Of any k + n baseline terms, a day that holds n terms lacks k; and a lacking term must reach the day's k-th best score.
        held = counts.where("date is not null").groupBy("date").agg(F.count(F.lit(1)).alias("held"))
        bar = best.where(F.col("rank") == k).select("date", F.col("score").alias("bar"))
        steps = base.groupBy("base_with").agg(F.count(F.lit(1)).alias("terms"))
        above = Window.orderBy(F.col("base_with").desc()).rowsBetween(Window.unboundedPreceding, -1)  # one row per distinct count
        steps = steps.select("base_with", F.coalesce(F.sum("terms").over(above), F.lit(0)).alias("above"), F.lit(0).alias("day_with"))
        least = (days.join(held, "date", "left").join(bar, "date", "left").crossJoin(steps)
                 .where((F.col("above") < k + F.coalesce("held", F.lit(0))) & (score >= F.coalesce("bar", F.lit(0.0))))
                 .groupBy("date", "day_all", "base_all").agg(F.min("base_with").alias("least")))
        least = scratch.stage(least, "least")
        lowest = least.agg(F.min("least").alias("lowest"))
        frequent = base.crossJoin(lowest).where(F.col("base_with") >= F.col("lowest")).drop("lowest")
        lacking = (frequent.join(F.broadcast(least), F.col("base_with") >= F.col("least"))  # one row per day
                   .join(counts.where("date is not null").select("date", "term"), ["date", "term"], "left_anti")
                   .withColumn("day_with", F.lit(0)).withColumn("score", score))
        shares = [(F.col("day_with") / F.col("day_all")).alias("day_share"),
                  F.when(F.col("base_all") > 0, F.col("base_with") / F.col("base_all")).alias("baseline_share")]
        both = [df.select("date", "term", "score", *shares) for df in (best, lacking)]
        result = _best(both[0].unionByName(both[1]), k).select("date", "rank", "term", "day_share", "baseline_share", "score")
        return stage(result, "drift-drivers").orderBy("date", "rank")
