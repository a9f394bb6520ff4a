"""Seeded samples and splits that depend only on the seed and the trace ids.

Each row gets ``hash60(tag, trace_id)``, uniform on [0, 2^60).  A sample of k
rows per group is the k rows with the smallest (hash, trace_id); the cut is
found by ``rank_cutoffs`` without ranking a whole group in one task, and the
sample itself is a filter.  Row order, partitioning and cluster size never
change the choice, every row of a group has the same chance, and a different
seed gives an independent choice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewise.functions.hashing import hash60, seed_tag
from tracewise.functions.stats import group_key, rank_cutoffs, within_cutoff

EVAL_COLUMNS = ("trace_id", "date", "model", "topic", "prompt", "response", "prompt_tokens",
                "completion_tokens", "n_tool_calls", "latency_ms", "is_hallucination")


def smallest_per_group(df: DataFrame, keys: Sequence[str], tag: str, k_per_group: DataFrame | int,
                       id_col: str = "trace_id") -> DataFrame:
    """Rows with the k smallest (hash, id) of their group; k fixed or per group.

    ``k_per_group`` is an int or a frame of ``_g`` (group struct) and ``_k``.
    """
    hashed = df.withColumn("_h", hash60(tag, F.col(id_col)))
    cuts = rank_cutoffs(hashed, keys, "_h", id_col, k_per_group)
    keyed = hashed.withColumn("_g", group_key(keys))
    return (keyed.join(F.broadcast(cuts.select("_g", "_cut_h", "_cut_id")), "_g")
            .where(within_cutoff(F.col("_h"), F.col(id_col)))
            .drop("_g", "_h", "_cut_h", "_cut_id"))


def eval_sample(conformed: DataFrame, n: int = 200_000, seed: int = 1234) -> DataFrame:
    """Exactly min(n, ok traces) ok traces with the detector's fields."""
    ok = conformed.where(F.col("status") == "ok").select(*EVAL_COLUMNS)
    return smallest_per_group(ok, [], seed_tag("eval", seed), n)


def daily_sample(conformed: DataFrame, per_day: int = 3000, seed: int = 1234) -> DataFrame:
    """Exactly min(k, per_day) traces of every date with k traces."""
    d = conformed.select("date", "trace_id", "response")
    return smallest_per_group(d, ["date"], seed_tag("day", seed), per_day)


def stratified_split(rows: DataFrame, test_size: float = 0.3, seed: int = 1234,
                     label: str = "is_hallucination") -> DataFrame:
    """Split rows into 'test' and 'train', floor(test_size * n_c + 0.5) test rows per class."""
    wanted = (rows.groupBy(group_key([label]).alias("_g")).agg(F.count(F.lit(1)).alias("_n"))
              .select("_g", F.floor(F.lit(float(test_size)) * F.col("_n") + F.lit(0.5)).alias("_k")))
    tag = seed_tag("split", seed)
    hashed = rows.withColumn("_h", hash60(tag, F.col("trace_id")))
    cuts = rank_cutoffs(hashed, [label], "_h", "trace_id", wanted)
    keyed = hashed.withColumn("_g", group_key([label]))
    out = keyed.join(F.broadcast(cuts.select("_g", "_cut_h", "_cut_id")), "_g")
    return out.withColumn("split", F.when(within_cutoff(F.col("_h"), F.col("trace_id")), F.lit("test"))
                          .otherwise(F.lit("train"))).drop("_g", "_h", "_cut_h", "_cut_id")


def score_sample(scored_test: DataFrame, size: int = 20_000, seed: int = 1234) -> DataFrame:
    """Exactly min(size, test rows) held-out (score, label) pairs."""
    return smallest_per_group(scored_test, [], seed_tag("scores", seed), size)
