"""Hallucination detector: text-overlap features, a rule score and a logistic model.

Tokens here are whitespace tokens (see ``functions.text``), compared exactly:
case, accents and punctuation count, and a hyphenated hedge phrase is one
token.  All features are native array expressions evaluated inside whole-stage
code generation; the logistic model is fitted by MLlib, which aggregates
gradients across executors, and scored as a column expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.functions.text import whitespace_tokens

FEATURES = ("groundedness", "hedge_count", "resp_len", "log_completion_tokens", "log_prompt_tokens",
            "n_tool_calls")
# Weight of the hedge term in the rule score and the hedge count it saturates at.
HEDGE_WEIGHT = 0.15
HEDGE_CAP = 4
# Most lexicon tokens that are written into an expression; a longer lexicon is joined.
LEXICON_INLINE = 10_000


def tokenised(texts: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` of every trace with its tokens in ``_prompt`` and ``_response``.

    Columns made from these arrays cut a text into tokens once, however many they are.
    """
    return texts.select(*keep, whitespace_tokens(F.col("prompt")).alias("_prompt"),
                        whitespace_tokens(F.col("response")).alias("_response"))


def groundedness_column(prompt: Column, response: Column) -> Column:
    """Jaccard overlap of the distinct tokens in two arrays; 0 when both are empty."""
    shared, union = F.size(F.array_intersect(prompt, response)), F.size(F.array_union(prompt, response))
    return F.coalesce(F.try_divide(shared, union), F.lit(0.0))


def with_hedge_count(rows: DataFrame, hedge_terms: DataFrame, most_inline: int = LEXICON_INLINE) -> DataFrame:
    """Add the number of lexicon tokens, repeats included, in the array ``_response`` of each trace.

    A lexicon of up to ``most_inline`` tokens goes into the expression, so that no row
    moves.  Tokens of a longer one are matched by a join and counted per trace.
    """
    lexicon = hedge_terms.select("token").where(F.col("token").isNotNull()).distinct()
    words = [r["token"] for r in lexicon.limit(most_inline + 1).collect()]
    if len(words) <= most_inline:
        return rows.withColumn("hedge_count", F.size(F.filter("_response", lambda token: token.isin(words))))
    hits = (rows.select("trace_id", F.explode("_response").alias("token")).join(lexicon, "token")
            .groupBy("trace_id").agg(F.count(F.lit(1)).cast("int").alias("hedge_count")))
    return rows.join(hits, "trace_id", "left").withColumn("hedge_count", F.coalesce(F.col("hedge_count"), F.lit(0)))


def groundedness(conformed: DataFrame) -> DataFrame:
    """Per trace, prompt-response token overlap."""
    return tokenised(conformed, "trace_id").select(
        "trace_id", groundedness_column(F.col("_prompt"), F.col("_response")).alias("groundedness"))


def hedge_count(conformed: DataFrame, hedge_terms: DataFrame) -> DataFrame:
    """Per trace, hedge tokens in the response."""
    return with_hedge_count(tokenised(conformed, "trace_id"), hedge_terms).select("trace_id", "hedge_count")


def detector_features(conformed: DataFrame, hedge_terms: DataFrame) -> DataFrame:
    """The six detector features and the label for every ok trace."""
    ok = tokenised(conformed.where(F.col("status") == "ok"),
                   "trace_id", "prompt_tokens", "completion_tokens", "n_tool_calls", "is_hallucination")
    return with_hedge_count(ok, hedge_terms).select(
        "trace_id",
        groundedness_column(F.col("_prompt"), F.col("_response")).alias("groundedness"),
        "hedge_count",
        F.size("_response").alias("resp_len"),
        F.log1p(F.col("completion_tokens")).alias("log_completion_tokens"),
        F.log1p(F.col("prompt_tokens")).alias("log_prompt_tokens"),
        F.col("n_tool_calls").cast("int").alias("n_tool_calls"),
        "is_hallucination")


def detector_rows(features: DataFrame) -> DataFrame:
    """Feature rows with none of the six features null."""
    cond = F.lit(True)
    for f in FEATURES:
        cond = cond & F.col(f).isNotNull()
    return features.where(cond)


def heuristic_score_column(groundedness_col: Column, hedges: Column) -> Column:
    """(1 - groundedness) + 0.15 * min(hedge_count, 4), from 0 to 1.6."""
    return (F.lit(1.0) - groundedness_col) + F.lit(HEDGE_WEIGHT) * F.least(hedges, F.lit(HEDGE_CAP))


def heuristic_score(conformed: DataFrame, hedge_terms: DataFrame) -> DataFrame:
    """Rule score for every ok trace, with the label."""
    f = detector_features(conformed, hedge_terms)
    return f.select("trace_id", heuristic_score_column(F.col("groundedness"), F.col("hedge_count")).alias("score"),
                    "is_hallucination")


@dataclass(frozen=True)
class Standardizer:
    """Training-split mean and population deviation per feature."""

    means: dict[str, float]
    scales: dict[str, float]

    def z(self, feature: str) -> Column:
        return (F.col(feature) - F.lit(self.means[feature])) / F.lit(self.scales[feature])

    def frame(self, spark: SparkSession) -> DataFrame:
        rows = [(f, self.means[f], self.scales[f]) for f in FEATURES]
        return spark.createDataFrame(rows, "feature string, mean double, scale double")


def fit_standardizer(train: DataFrame) -> Standardizer:
    """Mean and population deviation of each feature over the training rows.

    A feature with deviation 0 (or undefined) is divided by 1.  The statistics
    are one aggregate row; they are kept for scoring new rows.
    """
    aggs = []
    for f in FEATURES:
        aggs += [F.avg(F.col(f).cast("double")).alias(f"m_{f}"), F.stddev_pop(F.col(f).cast("double")).alias(f"s_{f}")]
    row = train.agg(*aggs).first()
    means = {f: float(row[f"m_{f}"] or 0.0) for f in FEATURES}
    scales = {f: (float(row[f"s_{f}"]) if row[f"s_{f}"] else 1.0) for f in FEATURES}
    return Standardizer(means, scales)


def standardize(rows: DataFrame, std: Standardizer) -> DataFrame:
    """Z-scores of the six features, keeping the other columns."""
    return rows.select(*rows.columns, *[std.z(f).alias(f"z_{f}") for f in FEATURES])


@dataclass(frozen=True)
class DetectorModel:
    """Fitted detector: standardisation, intercept and one coefficient per feature."""

    standardizer: Standardizer
    intercept: float
    coefficients: dict[str, float]
    n_train: int

    def probability(self) -> Column:
        """Hallucination probability of rows carrying the z_ columns."""
        margin = F.lit(self.intercept)
        for f in FEATURES:
            margin = margin + F.lit(self.coefficients[f]) * F.col(f"z_{f}")
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))

    def coefficient_frame(self, spark: SparkSession) -> DataFrame:
        rows = [("intercept", self.intercept, self.n_train)] + [
            (f, self.coefficients[f], self.n_train) for f in FEATURES]
        return spark.createDataFrame(rows, "term string, coefficient double, n_train bigint")


def train_detector(train_z: DataFrame, std: Standardizer, c: float = 1.0, max_iter: int = 1000,
                   tol: float = 1e-10) -> DetectorModel:
    """Class-balanced, L2-penalised logistic regression on standardised features.

    Minimises 0.5 * |w|^2 + C * sum(weight * logloss) with the intercept
    unpenalised and weights n / (2 * n_class).  MLlib minimises the weighted
    mean loss plus regParam / 2 * |w|^2, so regParam = 1 / (C * sum of
    weights) = 1 / (C * n) gives the same minimiser.
    """
    counts = train_z.agg(F.count(F.lit(1)).alias("n"),
                         F.count_if(F.col("is_hallucination")).alias("pos")).first()
    n, pos = int(counts["n"]), int(counts["pos"])
    neg = n - pos
    if n == 0 or pos == 0 or neg == 0:
        raise ValueError("training split needs rows of both classes")
    w_pos, w_neg = n / (2.0 * pos), n / (2.0 * neg)
    data = train_z.select(
        *[F.col(f"z_{f}") for f in FEATURES],
        F.col("is_hallucination").cast("double").alias("label"),
        F.when(F.col("is_hallucination"), F.lit(w_pos)).otherwise(F.lit(w_neg)).alias("weight"))
    data = VectorAssembler(inputCols=[f"z_{f}" for f in FEATURES], outputCol="features").transform(data)
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                            regParam=1.0 / (c * n), elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, maxIter=max_iter, tol=tol, family="binomial")
    model = lr.fit(data)
    coefs = model.coefficients.toArray().tolist()
    return DetectorModel(std, float(model.intercept), dict(zip(FEATURES, map(float, coefs))), n)
