"""Distributed exact order statistics.

Spark's built-in ``percentile`` keeps every distinct value of a group in one
aggregation buffer, so a single large group (the whole fleet, one busy tenant)
ends up in one task.  ``exact_percentiles`` instead runs a two-level radix
select built from ordinary aggregations:

1. every value gets an order-preserving bucket (power of two and 1/64 of it);
   counts per (group, bucket) are small, so cumulative counts are cheap;
2. the buckets holding the wanted ranks are found, and only the rows of those
   buckets are counted by distinct value to read off the exact order
   statistics.

No group is ever gathered into one task: level one is a partially aggregated
count, level two touches a few buckets, each holding a narrow value range.
Interpolation follows the usual definition, position p * (n - 1) of the
ascending values.

``rank_cutoffs`` does the same for the seeded 60-bit sampling hash: it finds,
per group, the k-th smallest (hash, id) pair, so that samples and splits of
any size are plain filters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sub-buckets per power of two in the first level of the radix select.
_SUB_BUCKETS = 64
# Offset that keeps the exponent part positive for every finite double.
_EXP_OFFSET = 1100
_TOP_CODE = (2 * _EXP_OFFSET + 4) * _SUB_BUCKETS
# Bucket of rows without a value, below all others.
_NO_VALUE = -_TOP_CODE - 2


def group_key(keys: Sequence[str]) -> Column:
    """One struct column for a list of grouping columns.

    Struct equality treats null fields as equal, so a null key value forms a
    group of its own and joins back to it.
    """
    if not keys:
        return F.lit(0)
    return F.struct(*[F.col(k) for k in keys])


def order_bucket(v: Column) -> Column:
    """Order-preserving bucket of a double: sign, power of two, 1/64 step."""
    a = F.abs(v)
    e = F.floor(F.log2(a))
    m = F.floor((a / F.pow(F.lit(2.0), e) - F.lit(1.0)) * F.lit(_SUB_BUCKETS))
    mag = (e + F.lit(_EXP_OFFSET)) * F.lit(_SUB_BUCKETS) + m + F.lit(1)
    return (F.when(F.isnan(v), F.lit(_TOP_CODE + 2))
            .when(v == float("inf"), F.lit(_TOP_CODE + 1))
            .when(v == float("-inf"), F.lit(-_TOP_CODE - 1))
            .when(v > 0, mag)
            .when(v < 0, -mag)
            .otherwise(F.lit(0))).cast("long")


def _running(df: DataFrame, part: Sequence[str], order: str, count: str, end: str) -> DataFrame:
    w = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(end, F.sum(count).over(w))


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str,
                      probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Exact interpolated percentiles of ``value`` per group of ``keys``.

    Returns one row per group having at least one non-null value, with the
    group as struct column ``_g`` (see ``group_key``) and one column per name.
    Join it back to other per-group figures on ``_g``.
    """
    probs = [float(p) for p in probs]
    vals = (df.select(group_key(keys).alias("_g"), F.col(value).cast("double").alias("_v"))
            .where(F.col("_v").isNotNull())
            .withColumn("_b", order_bucket(F.col("_v"))))

    # Level one: counts per bucket, where each bucket ends in rank order and
    # the group's count, from one window over the small bucket table.
    per_bucket = vals.groupBy("_g", "_b").agg(F.count(F.lit(1)).alias("_c"))
    run = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    per_bucket = (per_bucket.withColumn("_end", F.sum("_c").over(run))
                  .withColumn("_n", F.sum("_c").over(Window.partitionBy("_g")))
                  .withColumn("_start", F.col("_end") - F.col("_c")))
    # The ranks each bucket holds: floor and ceiling of p * (n - 1) per p.
    wanted = []
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("_n") - 1)
        for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = (rank >= F.col("_start")) & (rank < F.col("_end"))
            wanted.append(F.when(hit, F.struct(F.lit(f"{side}{i}").alias("_t"),
                                               (rank - F.col("_start")).alias("_off"))))
    in_bucket = (per_bucket
                 .select("_g", "_b", "_n", F.explode(F.filter(F.array(*wanted), lambda x: x.isNotNull())).alias("_w"))
                 .select("_g", "_b", "_n", F.col("_w._t").alias("_t"), F.col("_w._off").alias("_off")))

    # Level two: distinct values with counts inside the wanted buckets only.
    per_value = (vals.join(in_bucket.select("_g", "_b"), ["_g", "_b"], "left_semi")
                 .groupBy("_g", "_b", "_v").agg(F.count(F.lit(1)).alias("_c2")))
    run2 = Window.partitionBy("_g", "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    per_value = (per_value.withColumn("_end2", F.sum("_c2").over(run2))
                 .withColumn("_start2", F.col("_end2") - F.col("_c2")))
    picked = (in_bucket.join(per_value, ["_g", "_b"])
              .where((F.col("_off") >= F.col("_start2")) & (F.col("_off") < F.col("_end2"))))

    # Interpolate between the floor and ceiling ranks, as Spark's percentile does.
    at = {t: F.max(F.when(F.col("_t") == t, F.col("_v"))).alias(t)
          for i in range(len(probs)) for t in (f"lo{i}", f"hi{i}")}
    res = picked.groupBy("_g").agg(F.max("_n").alias("_n"), *at.values())
    outs = []
    for i, (p, name) in enumerate(zip(probs, names)):
        pos = F.lit(p) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        outs.append(F.when(lo == hi, F.col(f"lo{i}"))
                    .otherwise((hi - pos) * F.col(f"lo{i}") + (pos - lo) * F.col(f"hi{i}")).alias(name))
    return res.select("_g", *outs)


def sums_with_percentiles(df: DataFrame, keys: Sequence[str], parts: dict[str, Column], value: str,
                          probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Additive figures and exact percentiles per group from two scans.

    The first scan builds one histogram per group that carries, beside the number of
    values, the sums ``parts`` of each bucket.  It yields both the group's sums and
    the few buckets that hold wanted ranks.  The second scan reads only the keys and
    the value, and keeps the rows of those buckets.  Returns ``_g``, the parts
    summed up, and the percentiles; a group without values has null percentiles.
    """
    rows = df.select("*", group_key(keys).alias("_g"), F.col(value).cast("double").alias("_v"))
    rows = rows.withColumn("_b", F.when(F.col("_v").isNotNull(), order_bucket(F.col("_v"))).otherwise(F.lit(_NO_VALUE)))
    histogram = rows.groupBy("_g", "_b").agg(F.count("_v").alias("_c"), *[part.alias(n) for n, part in parts.items()])
    group = Window.partitionBy("_g")
    running = group.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    histogram = histogram.select("_g", "_b", "_c", F.sum("_c").over(running).alias("_end"), F.sum("_c").over(group).alias("_n"),
                                 *[F.sum(n).over(group).alias(n) for n in parts])
    start = F.col("_end") - F.col("_c")
    ranks = [(f"{side}{i}", f(F.lit(float(p)) * (F.col("_n") - 1))) for i, p in enumerate(probs) for side, f in (("lo", F.floor), ("hi", F.ceil))]
    wanted = F.filter(F.array(*[F.when((rank >= start) & (rank < F.col("_end")), F.struct(F.lit(t).alias("t"), (rank - start).alias("off")))
                                for t, rank in ranks]), lambda w: w.isNotNull())
    group_row = F.struct("_n", *parts).alias("_row")
    buckets = histogram.select("_g", "_b", wanted.alias("_w"), group_row, "_n").where((F.size("_w") > 0) | (F.col("_n") == 0)).drop("_n")

    near = rows.select("_g", "_b", "_v").join(buckets, ["_g", "_b"])
    values = near.groupBy("_g", "_b", "_v").agg(F.count("_v").alias("_c"), F.first("_w").alias("_w"), F.first("_row").alias("_row"))
    values = values.withColumn("_end", F.sum("_c").over(Window.partitionBy("_g", "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)))
    here = F.transform(F.filter("_w", lambda w: (w["off"] >= F.col("_end") - F.col("_c")) & (w["off"] < F.col("_end"))), lambda w: w["t"])
    at = {t: F.max(F.when(F.array_contains(here, t), F.col("_v"))).alias(t) for t, _ in ranks}
    found = values.groupBy("_g").agg(F.first("_row").alias("_row"), *at.values()).select("_g", "_row.*", *at)
    outs = []
    for i, (p, name) in enumerate(zip(probs, names)):
        position = F.lit(float(p)) * (F.col("_n") - 1)
        low, high = F.floor(position), F.ceil(position)
        outs.append(F.when(low == high, F.col(f"lo{i}")).otherwise((high - position) * F.col(f"lo{i}") + (position - low) * F.col(f"hi{i}")).alias(name))
    return found.select("_g", *parts, *outs)


def rint_round(x: Column, places: int = 4) -> Column:
    """Round half to even at ``places`` decimals: rint(x * 10^places) / 10^places."""
    scale = float(10 ** places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def rank_cutoffs(df: DataFrame, keys: Sequence[str], hash_col: str, id_col: str,
                 wanted: DataFrame | int) -> DataFrame:
    """Per group, the k-th smallest (hash, id) pair, for k given per group.

    ``wanted`` is one k for every group, or a frame of ``_g`` (see
    ``group_key``) and ``_k``.  The hash must be a
    uniform non-negative 60-bit long, so the 2^16 top-bit buckets split every
    group evenly and the second level only ranks one bucket's rows.  Returns
    ``_g, _k, _n, _cut_h, _cut_id``; groups with k >= n get a cut above every
    row and groups with k <= 0 one below every row.
    """
    rows = df.select(group_key(keys).alias("_g"), F.col(hash_col).alias("_h"), F.col(id_col).alias("_id"))
    rows = rows.withColumn("_b", F.shiftright(F.col("_h"), 44))
    per_bucket = rows.groupBy("_g", "_b").agg(F.count(F.lit(1)).alias("_c"))
    per_bucket = (_running(per_bucket, ["_g"], "_b", "_c", "_end")
                  .withColumn("_start", F.col("_end") - F.col("_c")))
    totals = per_bucket.groupBy("_g").agg(F.sum("_c").alias("_n"))
    if isinstance(wanted, int):
        need = totals.withColumn("_k", F.least(F.lit(wanted).cast("long"), F.col("_n")))
    else:
        need = (wanted.join(totals, "_g")
                .withColumn("_k", F.least(F.col("_k").cast("long"), F.col("_n"))))
    # The bucket holding rank k - 1 (0-based) of each group with 0 < k < n.
    partial = (need.where((F.col("_k") > 0) & (F.col("_k") < F.col("_n")))
               .join(per_bucket, "_g")
               .where((F.col("_k") - 1 >= F.col("_start")) & (F.col("_k") - 1 < F.col("_end")))
               .select("_g", "_b", (F.col("_k") - 1 - F.col("_start")).alias("_off")))
    ranked = rows.join(partial.select("_g", "_b"), ["_g", "_b"], "left_semi")
    w = Window.partitionBy("_g", "_b").orderBy("_h", "_id")
    ranked = ranked.withColumn("_rn", F.row_number().over(w) - 1)
    cut = (partial.join(ranked, ["_g", "_b"]).where(F.col("_rn") == F.col("_off"))
           .select("_g", F.col("_h").alias("_cut_h"), F.col("_id").alias("_cut_id")))
    out = need.join(cut, "_g", "left")
    top = F.lit((1 << 62))
    return out.select(
        "_g", "_k", "_n",
        F.when(F.col("_k") >= F.col("_n"), top).when(F.col("_k") <= 0, F.lit(-1))
        .otherwise(F.col("_cut_h")).alias("_cut_h"),
        F.col("_cut_id"))


def within_cutoff(h: Column, ident: Column) -> Column:
    """True for rows whose (hash, id) is at or below the group's cutoff."""
    return (h < F.col("_cut_h")) | ((h == F.col("_cut_h")) & (ident <= F.col("_cut_id")))
