"""Exact duplicates by two passes over a bit filter of text hashes.

The first pass sets bits for every text hash and notes the bits that were set
more than once.  The second pass looks every hash up: a hash with a bit that was
set only once is unique, and its row passes straight through.  Only the other
rows shuffle, and grouping them by the full hash settles what the filter could
not.  The filter has an upper size; beyond it more rows shuffle and the result
stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracewise.llm.bit_filter import MAX_FILTER_BITS, BitFilter
from tracewise.llm.tables import checkpointed, column


def squeezed_text(text: Column) -> Column:
    """Text without ASCII white space; a null text is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), "[\\x20\\x09-\\x0D]+", "")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     max_filter_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """Group documents whose texts are equal but for ASCII white space.

    Returns one row per document: ``doc_id``, ``keep_id`` (the document that
    stays: the longest original text, then the smallest id), ``group_size``,
    ``kept`` and ``text_sha256`` of the squeezed text.

    A null text counts as empty, and empty texts form one group.  Rows that
    repeat an id count as rows of the group and are all kept or all dropped.  A
    row without an id loses every tie.  Ids can be of any type that has an order.
    An empty table gives no rows.
    """
    squeezed = squeezed_text(column(text_col))
    hashed = docs.select(column(id_col).alias("doc_id"),
                         F.coalesce(F.char_length(column(text_col)), F.lit(0)).alias("n_chars"),
                         F.sha2(squeezed, 256).alias("text_sha256"))
    hashed = checkpointed(hashed.withColumn("hash", F.xxhash64("text_sha256")))
    repeated = BitFilter.of(hashed, "hash", least=2, max_bits=max_filter_bits)
    marked = hashed.withColumn("maybe", repeated.may_hold("hash"))
    single = marked.filter(~F.col("maybe")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    rest = checkpointed(marked.filter("maybe").select("doc_id", "n_chars", "text_sha256"))
    best = F.min(F.struct((-F.col("n_chars")).alias("order"), F.col("doc_id").isNull().alias("missing"), "doc_id")).alias("best")
    groups = checkpointed(rest.groupBy("text_sha256").agg(best, F.count("*").alias("group_size"))
                          .select(F.col("text_sha256").alias("group_sha"), F.col("best.doc_id").alias("keep_id"), "group_size"))
    grouped = rest.join(groups, F.col("text_sha256") == F.col("group_sha")).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    return single.union(grouped)
