"""URL filtering: domain rules, and character models for the URLs that no rule covers.

Two variable-order Markov models read a URL letter by letter, one learned from
accepted and one from rejected URLs.  Each predicts a letter from up to ``order``
letters before it, and backs off to shorter contexts as far as the longer ones
are rare.  The difference of both log-likelihoods per letter decides, against a
threshold calibrated on labelled URLs that the models have not seen.

The models are a table with a row for every run of letters that the URLs hold, so
they grow with the URLs, and each URL's letters are joined to it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracewise.llm.tables import checkpointed, column

#: Longest context, in letters.
ORDER = 5
#: Share of accepted URLs that the threshold may reject.
MAX_REJECTED = 0.01

#: Words in host names that mark a URL as an example for the rejected model.
REJECTED_WORDS = ("adult", "ads", "bet", "bets", "casino", "cheap", "dating", "escort", "gambling", "loans", "lottery",
                  "pills", "poker", "porn", "replica", "sex", "spam", "tracker", "viagra", "xxx")


def url_host(url: Column) -> Column:
    """ASCII-lower-cased host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Path: after the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that covers a URL as struct(rule, verdict), or null.

    A rule is a domain and the start of a path, like ``example.org/en/``; it covers
    the domain and its subdomains.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, start = rule.partition("/")
        covers = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(covers, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _runs(urls: DataFrame, order: int) -> DataFrame:
    """A row for every letter of ``urls(text, ...)``: ``run``, the letter after its context, in place of ``text``.

    Bytes that no UTF-8 text holds stand before the text's start.
    """
    others = [column(name) for name in urls.columns if name != "text"]
    padded = urls.select(*others, F.concat(F.lit(b"\xff" * order), "text").alias("padded"))
    places = padded.select("*", F.explode(F.sequence(F.lit(1), F.length("padded") - order)).alias("at"))
    return places.select(*others, F.substring("padded", F.col("at"), F.lit(order + 1)).alias("run"))


def letter_scores(urls: DataFrame, order: int = ORDER) -> DataFrame:
    """(run, difference) for every run of letters in ``urls(text, label, held)``.

    ``difference`` is the log-likelihood of the run's last letter after the others,
    among accepted URLs (label 1) less that among rejected ones (label 0).  URLs
    that are ``held`` are not learned from.  Contexts back off by Witten-Bell-like
    smoothing.  No text is empty.
    """
    learned = [F.sum((~F.col("held") & (F.col("label") == label)).cast("long")).alias(f"n{label}") for label in (0, 1)]
    counts = checkpointed(_runs(urls, order).groupBy("run").agg(*learned))
    chances = None
    for length in range(order + 1):
        ending = F.substring("run", order + 1 - length, length + 1)
        level = counts.groupBy(ending.alias("run")).agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
        context = Window.partitionBy(F.substring("run", 1, length))
        level = level.select("run", "n0", "n1", *(F.sum(f"n{label}").over(context).alias(f"seen{label}") for label in (0, 1)))
        if chances is None:
            level = level.withColumns({"shorter0": F.lit(1 / 256), "shorter1": F.lit(1 / 256)})
        else:
            shorter = chances.select(F.col("run").alias("end"), F.col("chance0").alias("shorter0"), F.col("chance1").alias("shorter1"))
            level = level.join(shorter, F.substring("run", 2, length) == F.col("end"))
        chances = level.select("run", *(((F.col(f"n{label}") + 4 * F.col(f"shorter{label}")) / (F.col(f"seen{label}") + 4)).alias(f"chance{label}")
                                        for label in (0, 1)))
    return checkpointed(chances.select("run", (F.log("chance1") - F.log("chance0")).alias("difference")))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url_col: str = "url",
               rejected_words: Sequence[str] = REJECTED_WORDS, order: int = ORDER, max_rejected: float = MAX_REJECTED) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    ``verdict`` is ``allow`` or ``block``: that of the longest covering rule, else
    that of the models.  They learn from all pages: a URL whose host has one of
    ``rejected_words`` between dots and hyphens is a rejected example, the others
    are accepted ones.  ``score`` is the log-likelihood difference per letter,
    higher for accepted URLs, and null without a URL.

    A null URL, or one without ``://``, has an empty host and path; without a rule it
    is allowed, as are all URLs if there is no rejected example.
    """
    url = column(url_col).cast("string")
    host, path = url_host(url), url_path(url)
    words = "|".join(map(re.escape, rejected_words))
    rejected = F.col("host").rlike(f"(^|[.-])({words})([.-]|$)") if words else F.lit(False)
    parts = pages.select(column(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    parts = checkpointed(parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
                         .withColumn("row", F.monotonically_increasing_id()))
    text = F.concat("host", "path").cast("binary")
    held = F.pmod(F.xxhash64(text), F.lit(5)) == 0
    labelled = parts.filter("host != ''")
    label = F.when(rejected, 0).otherwise(1)
    letters = letter_scores(labelled.select(text.alias("text"), label.alias("label"), held.alias("held")), order)

    # Decimals add up to the same sum in any order.
    total = F.sum(F.col("difference").cast("decimal(18,14)")).cast("double")
    scores = (_runs(labelled.select("row", text.alias("text")), order).join(letters.withColumnRenamed("run", "known"), F.col("run") == F.col("known"))
              .groupBy(F.col("row").alias("of")).agg((total / F.count("*")).alias("score")))
    judged = checkpointed(parts.join(scores, F.col("row") == F.col("of"), "left").drop("row", "of"))
    tails = judged.filter((F.col("host") != "") & held).agg(
        F.percentile_approx(F.when(label == 1, F.col("score")), max_rejected, 10_000).alias("accepted"),
        F.percentile_approx(F.when(label == 0, F.col("score")), 1 - max_rejected, 10_000).alias("rejected")).first()
    least = _threshold(tails["accepted"], tails["rejected"])
    by_score = F.when(F.col("score") < least, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                         F.coalesce("found.verdict", by_score).alias("verdict"), "score")


def _threshold(accepted: float | None, rejected: float | None) -> float:
    """From the low end of accepted and the high end of rejected scores: midway where they
    are apart, else the low end of the accepted ones."""
    if rejected is None:
        return float("-inf")
    return rejected if accepted is None else min(accepted, (accepted + rejected) / 2)
