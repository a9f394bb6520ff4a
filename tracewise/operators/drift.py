"""Text drift: hashed n-grams, baseline TF-IDF, leading singular vectors, PSI and KL.

The pipeline, all on Spark:

* terms of a text are its word tokens and adjacent token pairs, hashed into
  2^18 buckets and counted within the trace's row;
* IDF is fitted on the baseline days, ``ln((1 + N) / (1 + df)) + 1``, and
  applied to every trace; weights have unit length per trace;
* the right singular vectors of the baseline weight matrix come from block
  Lanczos iteration.  The matrix stays on the executors in packed rows, one per
  trace; every round each task multiplies its rows by the newest block and
  returns its share of ``X^T X V``, which Spark sums per bucket.  Only the
  blocks, at most 2^18 by a few hundred numbers, reach the driver;
* a trace's drift score is its projection on the leading vector, rounded to
  9 decimals; baseline deciles give ten bins, and every day's bin shares are
  compared with the baseline by PSI and KL.

The bin, share, PSI and KL steps work for any numeric column.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracewise.functions.stats import exact_percentiles, group_key
from tracewise.functions.text import N_BUCKETS
from tracewise.operators.term_rows import cells_of, packed_ngrams, projected, weighted
from tracewise.sources.staging import Scratch, stage

BASELINE_FRAC = 0.4
ALERT_LEVEL = 0.25
WATCH_LEVEL = 0.10
N_BINS = 10
SHARE_FLOOR = 1e-6
SCORE_DECIMALS = 9
# Tasks that multiply the baseline matrix in each round of the search for singular vectors.
MATRIX_PARTS = 256
# Most columns of vocabulary size that this search keeps on the driver (0.5 GB).
LANCZOS_COLUMNS = 256


# Baseline days -----------------------------------------------------------------

def baseline_window(conformed: DataFrame, baseline_frac: float = BASELINE_FRAC) -> DataFrame:
    """Number the dates with data and mark the earliest max(2, floor(n * frac)).

    The numbering window runs over the distinct dates only, one row per day.
    """
    days = conformed.select("date").where(F.col("date").isNotNull()).distinct()
    ordered = Window.orderBy("date")
    days = days.select("date", (F.row_number().over(ordered) - 1).cast("int").alias("day_index"),
                       F.count(F.lit(1)).over(Window.partitionBy()).alias("_n"))
    size = F.greatest(F.lit(2), F.floor(F.col("_n") * F.lit(float(baseline_frac))))
    return days.select("date", "day_index", (F.col("day_index") < size).alias("is_baseline"))


def baseline_dates(window: DataFrame) -> DataFrame:
    """Dates of the baseline, one row each (at most one per day: broadcastable)."""
    return F.broadcast(window.where(F.col("is_baseline")).select("date"))


# Terms and TF-IDF ---------------------------------------------------------------

def hashed_ngrams(texts: DataFrame, text_col: str = "response") -> DataFrame:
    """(trace_id, bucket, count) of a text's unigrams and bigrams; ``texts`` has one row per trace."""
    return _unpacked(packed_ngrams(texts, text_col, "trace_id"), "counts", "count")


def _unpacked(packed: DataFrame, values: str, name: str) -> DataFrame:
    """One row per trace and bucket of packed rows."""
    return (packed.select("trace_id", F.explode(F.arrays_zip("buckets", values)).alias("_cell"))
            .select("trace_id", F.col("_cell.buckets").alias("bucket"), F.col(f"_cell.{values}").alias(name)))


def baseline_count(traces: DataFrame, window: DataFrame) -> int:
    """N, the number of traces on baseline dates, those without terms included."""
    return traces.join(baseline_dates(window), "date", "left_semi").count()


def fit_idf(packed: DataFrame, window: DataFrame, n_baseline: int) -> DataFrame:
    """(bucket, idf) fitted on the baseline rows of ``packed``, which has dates; at most 2^18 rows."""
    base = packed.join(baseline_dates(window), "date", "left_semi")
    df = base.select(F.explode("buckets").alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    return df.select("bucket", (F.log(F.lit(1.0 + n_baseline) / (1 + F.col("df"))) + 1).alias("idf"))


def idf_array(idf: DataFrame, n_baseline: int) -> np.ndarray:
    """IDF of every bucket as an array; buckets unseen in the baseline get df = 0."""
    return _bucket_array(idf, "idf", math.log(1.0 + n_baseline) + 1.0)


def _bucket_array(table: DataFrame, value: str, default: float = 0.0) -> np.ndarray:
    """A column of a table with at most one row per bucket, as an array over all 2^18 buckets."""
    rows, out = table.select("bucket", value).toPandas(), np.full(N_BUCKETS, default)
    out[rows["bucket"].to_numpy(np.int64)] = rows[value].to_numpy(np.float64)
    return out


def tfidf(texts: DataFrame, window: DataFrame, text_col: str = "response") -> DataFrame:
    """(trace_id, bucket, weight): count * idf, unit length per trace, with IDF fitted on the baseline."""
    packed = packed_ngrams(texts, text_col, "trace_id", "date")
    n = baseline_count(texts, window)
    return _unpacked(weighted(packed, idf_array(fit_idf(packed, window, n), n)), "weights", "weight")


# Singular vectors by block Lanczos iteration --------------------------------------

@dataclass
class Basis:
    """Right singular vectors (columns of ``vectors``, length 2^18) and values."""

    vectors: np.ndarray
    values: np.ndarray
    rounds: int


def _gram_partials(bc_vocab, bc_block):
    """Per-task share of X^T X V for packed rows.

    Bucket ids are mapped to positions in the sorted baseline vocabulary, so
    task memory follows the vocabulary, not the hash space.
    """
    def step(batches):
        vocab, v = bc_vocab.value, bc_block.value
        share = np.zeros(v.shape)
        for batch in batches:
            row, bucket, x = cells_of(batch, "weights")
            b = np.searchsorted(vocab, bucket)
            for j in range(v.shape[1]):
                s = np.bincount(row, x * v[b, j], batch.num_rows)
                share[:, j] += np.bincount(b, x * s[row], len(vocab))
        touched = np.flatnonzero(np.any(share != 0.0, axis=1))
        for part in np.array_split(touched, len(touched) // 10_000 + 1):
            ends = pa.array(np.arange(len(part) + 1) * v.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(share[part].ravel()))],
                                             names=["pos", "vec"])
    return step


def top_singular_vectors(packed: DataFrame, k: int = 8, extra: int = 8, tol: float = 1e-10,
                         max_rounds: int = 300, n_buckets: int = N_BUCKETS) -> Basis:
    """Top-k right singular vectors of the packed matrix by block Lanczos iteration.

    Each round is one Spark job that reads the matrix once: tasks return their share
    of ``X^T X V`` for a block V of ``k + extra`` vectors.  The driver keeps all
    blocks so far (vocabulary size, at most 2^18, by at most LANCZOS_COLUMNS numbers)
    and stops when every wanted vector has a residual below ``tol`` relative to its
    value; it raises an error if ``max_rounds`` are not enough.  The first column
    starts at all ones, so a non-negative matrix's leading vector is found without
    sign ambiguity; signs are fixed so each vector's largest-magnitude entry is
    positive.  Returned vectors have length ``n_buckets``.
    """
    spark = packed.sparkSession
    with Scratch(spark, "singular-vectors") as scratch:
        packed = scratch.stage(packed.select("buckets", "weights"), "packed")
        # Every task of a round sends a result as long as the vocabulary, so there are
        # only as many tasks as can run at once, however large the matrix is.
        packed = packed.coalesce(min(MATRIX_PARTS, spark.sparkContext.defaultParallelism))
        vocab = np.array(sorted(r[0] for r in packed.select(F.explode("buckets").alias("b")).distinct().collect()),
                         dtype=np.int64)
        if len(vocab) == 0:
            return Basis(np.zeros((n_buckets, k)), np.zeros(k), 0)
        start = np.random.default_rng(20240101).standard_normal((len(vocab), min(k + extra, len(vocab))))
        start[:, 0] = 1.0
        theta, found, rounds = block_lanczos(_gram_product(packed, vocab), start, k, tol, max_rounds)
    vectors, values = np.zeros((n_buckets, k)), np.zeros(k)
    largest = found[np.argmax(np.abs(found), axis=0), np.arange(found.shape[1])]
    vectors[vocab, :found.shape[1]] = found * np.where(largest < 0, -1.0, 1.0)
    values[:len(theta)] = np.sqrt(np.maximum(theta, 0.0))
    return Basis(vectors, values, rounds)


def _gram_product(packed: DataFrame, vocab: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function that multiplies a block of vectors by X^T X in one Spark job."""
    context = packed.sparkSession.sparkContext
    bc_vocab = context.broadcast(vocab)

    def product(block: np.ndarray) -> np.ndarray:
        bc = context.broadcast(block)
        part = packed.mapInArrow(_gram_partials(bc_vocab, bc), "pos long, vec array<double>")
        total = (part.groupBy("pos").agg(F.array(*[F.sum(F.col("vec")[j]) for j in range(block.shape[1])]).alias("vec"))
                 .toPandas())
        bc.unpersist()
        out = np.zeros(block.shape)
        if len(total):
            out[total["pos"].to_numpy()] = np.stack(total["vec"].to_numpy())
        return out

    return product


def block_lanczos(product: Callable[[np.ndarray], np.ndarray], start: np.ndarray, k: int, tol: float, max_rounds: int,
                  most_columns: int = LANCZOS_COLUMNS) -> tuple[np.ndarray, np.ndarray, int]:
    """The ``k`` largest eigenvalues and their vectors of a symmetric matrix without negative ones, and the rounds taken.

    The matrix is known by ``product(block)``, called once a round.  What a product
    adds to the space searched so far is the next block, made orthogonal to all
    earlier ones.  The best vectors of that space are those of the small matrix
    ``small``.  When the space has ``most_columns`` columns, the search starts again
    from its best vectors.
    """
    block, _ = np.linalg.qr(start)
    blocks: list[np.ndarray] = []
    small = np.zeros((0, 0))
    for turn in range(1, max_rounds + 1):
        blocks.append(block)
        rest = product(block)
        shares = [np.zeros((b.shape[1], block.shape[1])) for b in blocks]
        for _ in range(2):  # the second time removes what rounding has left
            for b, share in zip(blocks, shares):
                part = b.T @ rest
                rest -= b @ part
                share += part
        old, column = len(small), np.vstack(shares)
        grown = np.zeros((len(column), len(column)))
        grown[:old, :old], grown[:, old:], grown[old:, :old] = small, column, column[:old].T
        small = (grown + grown.T) / 2.0
        theta, turns = np.linalg.eigh(small)
        theta, turns = theta[::-1], turns[:, ::-1]
        new, sizes, mix = np.linalg.svd(rest, full_matrices=False)
        fresh = sizes > 1e-13 * max(theta[0], 0.0)
        residual = np.linalg.norm(sizes[:, None] * (mix @ turns[old:, :k]), axis=0)
        full = len(small) + fresh.sum() > most_columns
        done = not fresh.any() or (len(theta) >= k and np.all(residual <= tol * theta[:k]))
        if done or full:
            wanted = turns[:, :k if done else start.shape[1]]
            cuts = np.cumsum([b.shape[1] for b in blocks])[:-1]
            best = sum(b @ part for b, part in zip(blocks, np.split(wanted, cuts)))
            if done:
                return theta[:k], best, turn
            block, blocks, small = np.linalg.qr(best)[0], [], np.zeros((0, 0))
            continue
        block = new[:, fresh]
        for b in blocks:
            block = block - b @ (b.T @ block)
        block, _ = np.linalg.qr(block)
    raise RuntimeError(f"the singular vectors have not converged after {max_rounds} rounds")


def basis_frame(spark, basis: Basis, components: int | None = None) -> DataFrame:
    """(bucket, component, value) for the non-zero loadings of the basis."""
    vec = basis.vectors if components is None else basis.vectors[:, :components]
    nz_b, nz_c = np.nonzero(vec)
    pdf = pd.DataFrame({"bucket": nz_b.astype(np.int32), "component": nz_c.astype(np.int32),
                        "value": vec[nz_b, nz_c]})
    return spark.createDataFrame(pdf, "bucket int, component int, value double")


def project(packed: DataFrame, idf: np.ndarray, basis: Basis) -> DataFrame:
    """(trace_id, component, value) = weights of packed counts dotted with each vector of the basis.

    Traces without terms get 0.
    """
    return (projected(packed, idf, basis.vectors)
            .select("trace_id", F.posexplode("values").alias("component", "value")))


# Bins, shares, PSI and KL --------------------------------------------------------

def rounded(value: Column) -> Column:
    return F.round(value.cast("double"), SCORE_DECIMALS)


def bin_edges(values: DataFrame, window: DataFrame) -> list[float | None]:
    """Inner decile edges 1..9 of baseline values (exact, interpolated).

    ``values`` has ``date`` and ``value`` (already rounded).  The nine numbers
    are model state and are returned to the caller.
    """
    base = values.join(baseline_dates(window), "date", "left_semi")
    probs = [i / N_BINS for i in range(1, N_BINS)]
    names = [f"e{i}" for i in range(1, N_BINS)]
    row = exact_percentiles(base, [], "value", probs, names).first()
    if row is None:
        return [None] * (N_BINS - 1)
    return [row[n] for n in names]


def edges_frame(spark, inner: Sequence[float | None]) -> DataFrame:
    """(edge_index, edge) 0..10 with open outer edges."""
    rows = [(0, float("-inf"))] + [(i + 1, None if e is None else float(e)) for i, e in enumerate(inner)] + \
        [(N_BINS, float("inf"))]
    return spark.createDataFrame(rows, "edge_index int, edge double")


def bin_column(value: Column, inner: Sequence[float | None]) -> Column:
    """Number of inner edges at or below the value, 0 to 9."""
    edges = [e for e in inner if e is not None]
    if not edges:
        return F.lit(0)
    arr = F.array(*[F.lit(float(e)) for e in edges])
    return F.size(F.filter(arr, lambda e: e <= value)).cast("int")


def binned_distribution(values: DataFrame, window: DataFrame, inner: Sequence[float | None]) -> DataFrame:
    """(window, bin, n, share) for the baseline and every date with values."""
    spark = values.sparkSession
    b = values.select("date", bin_column(F.col("value"), inner).alias("bin"))
    base = b.join(baseline_dates(window), "date", "left_semi")
    per_day = b.groupBy(F.date_format("date", "yyyy-MM-dd").alias("window"), "bin").agg(F.count(F.lit(1)).alias("n"))
    per_base = base.groupBy("bin").agg(F.count(F.lit(1)).alias("n")).select(F.lit("baseline").alias("window"), "bin", "n")
    counts = per_day.unionByName(per_base)
    windows = (b.select(F.date_format("date", "yyyy-MM-dd").alias("window")).distinct()
               .unionByName(spark.range(1).select(F.lit("baseline").alias("window"))))
    bins = spark.range(N_BINS).select(F.col("id").cast("int").alias("bin"))
    grid = windows.crossJoin(F.broadcast(bins))
    out = grid.join(counts, ["window", "bin"], "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    total = F.sum("n").over(Window.partitionBy("window"))
    share = F.greatest(F.col("n") / F.greatest(total, F.lit(1)), F.lit(SHARE_FLOOR))
    return out.select("window", "bin", "n", share.alias("share"))


def psi_and_kl(distribution: DataFrame) -> DataFrame:
    """(date, psi, kl) of every date window against the baseline window."""
    e = distribution.where(F.col("window") == "baseline").select("bin", F.col("share").alias("e"))
    a = distribution.where(F.col("window") != "baseline").select("window", "bin", F.col("share").alias("a"))
    j = a.join(F.broadcast(e), "bin")
    ratio = F.log(F.col("a") / F.col("e"))
    return (j.groupBy("window").agg(F.sum((F.col("a") - F.col("e")) * ratio).alias("psi"),
                                    F.sum(F.col("a") * ratio).alias("kl"))
            .select(F.to_date(F.when(F.col("window") != "baseline", F.col("window"))).alias("date"), "psi", "kl"))


def grouped_psi(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """PSI and KL of every (group, date) against that group's own baseline.

    ``values`` has the ``keys``, ``date``, ``value`` (already rounded) and ``is_baseline``.
    Each group gets its own decile edges from its baseline-day values (exact,
    interpolated, via ``exact_percentiles``, which never gathers a group), so
    a group is compared only with itself.  A group with no baseline values
    has no reference distribution and gives no rows.  Returns the keys,
    ``date``, ``n`` and ``mean`` (of that group and day's values), ``psi`` and ``kl``.
    """
    probs = [i / N_BINS for i in range(1, N_BINS)]
    names = [f"e{i}" for i in range(1, N_BINS)]
    base_values = values.where("is_baseline")
    edges = exact_percentiles(base_values, keys, "value", probs, names) \
        .select("_g", F.array(*[F.col(n) for n in names]).alias("_edges"))
    keyed = values.select(group_key(keys).alias("_g"), "date", "value", "is_baseline")
    binned = keyed.join(edges, "_g").select(
        "_g", "date", "value", "is_baseline", F.size(F.filter("_edges", lambda e: e <= F.col("value"))).cast("int").alias("bin"))
    per_day = binned.groupBy("_g", "date", "bin").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("sum"),
                                                      F.first("is_baseline").alias("is_baseline"))
    per_base = (per_day.where("is_baseline")
                .groupBy("_g", "bin").agg(F.sum("n").alias("n_base")))
    all_bins = F.explode(F.sequence(F.lit(0), F.lit(N_BINS - 1))).alias("bin")
    share_floor = F.lit(SHARE_FLOOR)
    day_grid = per_day.select("_g", "date").distinct().select("_g", "date", all_bins)
    day = (day_grid.join(per_day, ["_g", "date", "bin"], "left")
           .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long")))
    day_total = F.sum("n").over(Window.partitionBy("_g", "date"))
    day = day.select("_g", "date", "bin", "n", "sum", day_total.alias("n_day"),
                     F.greatest(F.col("n") / F.greatest(day_total, F.lit(1)), share_floor).alias("a"))
    base_grid = per_base.select("_g").distinct().select("_g", all_bins)
    base = base_grid.join(per_base, ["_g", "bin"], "left").withColumn("n_base", F.coalesce(F.col("n_base"), F.lit(0)))
    base_total = F.sum("n_base").over(Window.partitionBy("_g"))
    base = base.select("_g", "bin", F.greatest(F.col("n_base") / F.greatest(base_total, F.lit(1)), share_floor)
                       .alias("e"))
    ratio = F.log(F.col("a") / F.col("e"))
    out = (day.join(base, ["_g", "bin"])
           .groupBy("_g", "date").agg(F.max("n_day").alias("n"), (F.sum("sum") / F.max("n_day")).alias("mean"),
                                      F.sum((F.col("a") - F.col("e")) * ratio).alias("psi"),
                                      F.sum(F.col("a") * ratio).alias("kl")))
    return out.select(*[F.col(f"_g.{k}").alias(k) for k in keys], "date", "n", "mean", "psi", "kl")


def grouped_timeline(scores: DataFrame, keys: Sequence[str], alert: float = ALERT_LEVEL, watch: float = WATCH_LEVEL,
                     baseline_frac: float = BASELINE_FRAC) -> DataFrame:
    """What ``drift_timeline`` says of every group of ``keys``, from the group's own rows alone.

    ``scores`` has the ``keys``, ``date`` and ``score``.  A group's baseline is the
    earliest part of the dates on which it has rows, so a group that starts late is
    held against its own first days.  A null key is a group of its own.
    """
    values = scores.where(F.col("date").isNotNull()).select(*keys, "date", rounded(F.col("score")).alias("value"))
    days = values.select(group_key(keys).alias("_own"), F.col("date").alias("_day")).distinct()
    size = F.greatest(F.lit(2), F.floor(F.count(F.lit(1)).over(Window.partitionBy("_own")) * F.lit(float(baseline_frac))))
    days = stage(days.select("_own", "_day", (F.row_number().over(Window.partitionBy("_own").orderBy("_day")) <= size)
                             .alias("is_baseline")), "group-baselines")
    marked = values.join(days, (group_key(keys) == F.col("_own")) & (F.col("date") == F.col("_day")))
    out = grouped_psi(marked.select(*keys, "date", "value", "is_baseline"), keys)
    return out.select(*keys, "date", "n", F.col("mean").alias("score_mean"), "psi", "kl", (F.col("psi") >= alert).alias("alert"),
                      ((F.col("psi") >= watch) & (F.col("psi") < alert)).alias("watch"))


def psi_from_shares(expected: Sequence[float], actual: Sequence[float]) -> float:
    """PSI of two share vectors; for checks and examples."""
    return float(sum((a - e) * math.log(a / e) for e, a in zip(expected, actual)))


# Text drift as a whole -------------------------------------------------------------

@dataclass
class TextDriftModel:
    """Frozen baseline state: IDF table, leading vector, bin edges."""

    idf: DataFrame
    leading: DataFrame
    inner_edges: list[float | None]
    n_baseline: int


def text_scores(traces: DataFrame, text_col: str, baseline_frac: float = BASELINE_FRAC):
    """Drift score per trace, the baseline window and the fitted state.

    ``traces`` needs trace_id, date and the text column.
    """
    spark = traces.sparkSession
    window = stage(baseline_window(traces, baseline_frac), "baseline-window")
    with Scratch(spark, "text-drift") as scratch:
        packed = scratch.stage(packed_ngrams(traces, text_col, "trace_id", "date"), "ngrams")
        _, _, basis, scores = _fit_text_model(packed, window)
        return stage(scores, "drift-scores"), window, basis


def _fit_text_model(packed: DataFrame, window: DataFrame, k: int = 1, extra: int = 7) -> tuple[int, DataFrame, Basis, DataFrame]:
    """N, the stored IDF table and the basis fitted on the baseline, and (trace_id, date, score) of all packed rows."""
    n = baseline_count(packed, window)
    table = stage(fit_idf(packed, window, n), "idf")
    idf = idf_array(table, n)
    basis = top_singular_vectors(weighted(packed.join(baseline_dates(window), "date", "left_semi").select("buckets", "counts"), idf), k, extra)
    return n, table, basis, _scores(packed, idf, basis.vectors[:, :1])


def _scores(packed: DataFrame, idf: np.ndarray, leading: np.ndarray) -> DataFrame:
    """(trace_id, date, score): projection of packed rows on the leading vector; 0 without terms."""
    return projected(packed, idf, leading).select("trace_id", "date", F.col("values")[0].alias("score"))


def drift_timeline(scores: DataFrame, window: DataFrame, alert: float = ALERT_LEVEL,
                   watch: float = WATCH_LEVEL) -> DataFrame:
    """Per date: n, mean score, PSI, KL and the alert and watch flags."""
    values = scores.select("date", rounded(F.col("score")).alias("value"))
    inner = bin_edges(values, window)
    dist = binned_distribution(values, window, inner)
    pk = psi_and_kl(dist)
    per_day = values.groupBy("date").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("score_mean"))
    out = per_day.join(pk, "date", "left")
    return out.select("date", "n", "score_mean", "psi", "kl", (F.col("psi") >= F.lit(alert)).alias("alert"),
                      ((F.col("psi") >= F.lit(watch)) & (F.col("psi") < F.lit(alert))).alias("watch")).orderBy("date")


def drift_summary(timeline: DataFrame, window: DataFrame, alert: float = ALERT_LEVEL) -> DataFrame:
    """Alert days, their count and first one, baseline days and the threshold."""
    alerts = timeline.agg(F.sort_array(F.collect_list(F.when(F.col("alert"), F.col("date")))).alias("alert_days"))
    base = window.agg(F.sort_array(F.collect_list(F.when(F.col("is_baseline"), F.col("date")))).alias("baseline_days"))
    return alerts.crossJoin(base).select(
        "alert_days", F.size("alert_days").cast("long").alias("n_alert_days"),
        F.try_element_at(F.col("alert_days"), F.lit(1)).alias("first_alert_day"), "baseline_days",
        F.size("baseline_days").cast("long").alias("n_baseline_days"), F.lit(float(alert)).alias("threshold"))


# Frozen baseline model for scoring arriving traces -----------------------------

@dataclass
class FrozenTextModel:
    """Baseline state fitted once and then applied unchanged to new traces.

    The IDF and leading-vector tables hold at most 2^18 rows each; the edges
    and baseline shares are ten numbers each.
    """

    text_col: str
    idf: DataFrame
    n_baseline: int
    leading: DataFrame
    inner_edges: list
    baseline_shares: list


def fit_frozen_text_model(conformed: DataFrame, text_col: str = "response",
                          baseline_frac: float = BASELINE_FRAC) -> FrozenTextModel:
    """Fit IDF, leading vector, decile edges and baseline shares on the baseline days."""
    spark = conformed.sparkSession
    traces = conformed.select("trace_id", "date", F.col(text_col))
    with Scratch(spark, "frozen-model") as scratch:
        window = scratch.stage(baseline_window(traces, baseline_frac), "baseline-window")
        packed = scratch.stage(packed_ngrams(traces, text_col, "trace_id", "date"), "ngrams")
        n, idf, basis, scores = _fit_text_model(packed, window)
        leading = stage(basis_frame(spark, basis, 1).select("bucket", "value"), "leading-vector")
        scores = scratch.stage(scores.select("date", rounded(F.col("score")).alias("value")), "drift-scores")
        inner = bin_edges(scores, window)
        dist = binned_distribution(scores, window, inner).where(F.col("window") == "baseline")
        shares = [r["share"] for r in dist.orderBy("bin").collect()]
    return FrozenTextModel(text_col, idf, n, leading, inner, shares)


def save_frozen_model(state: FrozenTextModel, folder: str) -> None:
    """Write the whole baseline state, so that a restarted stream goes on with it."""
    spark = state.idf.sparkSession
    state.idf.write.mode("overwrite").parquet(f"{folder}/idf")
    state.leading.write.mode("overwrite").parquet(f"{folder}/leading")
    numbers = [(state.text_col, state.n_baseline, [None if e is None else float(e) for e in state.inner_edges],
                [float(s) for s in state.baseline_shares])]
    spark.createDataFrame(numbers, "text_col string, n_baseline long, inner_edges array<double>, baseline_shares array<double>") \
        .coalesce(1).write.mode("overwrite").parquet(f"{folder}/numbers")


def load_frozen_model(spark, folder: str) -> FrozenTextModel | None:
    """The state saved in ``folder``; None if its last part, the numbers, is not there."""
    try:
        row = spark.read.parquet(f"{folder}/numbers").first()
    except AnalysisException:
        return None
    return FrozenTextModel(row["text_col"], spark.read.parquet(f"{folder}/idf"), row["n_baseline"],
                           spark.read.parquet(f"{folder}/leading"), list(row["inner_edges"]), list(row["baseline_shares"]))


def frozen_scores(rows: DataFrame, state: FrozenTextModel) -> DataFrame:
    """(trace_id, date, value) of new traces under the frozen baseline model."""
    packed = packed_ngrams(rows, state.text_col, "trace_id", "date")
    scores = _scores(packed, idf_array(state.idf, state.n_baseline), _bucket_array(state.leading, "value")[:, None])
    return scores.select("trace_id", "date", rounded(F.col("score")).alias("value"))


def frozen_day_counts(rows: DataFrame, state: FrozenTextModel) -> DataFrame:
    """(date, bin, n, score_sum) of the given traces, the additive per-day state."""
    s = frozen_scores(rows, state)
    return (s.groupBy("date", bin_column(F.col("value"), state.inner_edges).alias("bin"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("score_sum")))


def frozen_timeline(counts: DataFrame, state: FrozenTextModel, alert: float = ALERT_LEVEL,
                    watch: float = WATCH_LEVEL) -> DataFrame:
    """Daily n, mean score, PSI, KL and flags from per-day bin counts."""
    spark = counts.sparkSession
    days = counts.groupBy("date").agg(F.sum("n").alias("_total"), F.sum("score_sum").alias("_sum"))
    bins = spark.createDataFrame([(i, float(e)) for i, e in enumerate(state.baseline_shares)], "bin int, e double")
    grid = days.crossJoin(F.broadcast(bins))
    j = grid.join(counts.select("date", "bin", "n"), ["date", "bin"], "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0)))
    a = F.greatest(F.col("n") / F.greatest(F.col("_total"), F.lit(1)), F.lit(SHARE_FLOOR))
    ratio = F.log(a / F.col("e"))
    out = j.groupBy("date").agg(F.first("_total").alias("n"), (F.first("_sum") / F.first("_total")).alias("score_mean"),
                                F.sum((a - F.col("e")) * ratio).alias("psi"), F.sum(a * ratio).alias("kl"))
    return out.select("date", F.col("n").cast("long").alias("n"), "score_mean", "psi", "kl",
                      (F.col("psi") >= F.lit(alert)).alias("alert"),
                      ((F.col("psi") >= F.lit(watch)) & (F.col("psi") < F.lit(alert))).alias("watch")).orderBy("date")
