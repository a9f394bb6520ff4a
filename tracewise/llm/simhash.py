"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint is cut into segments.  Two fingerprints that differ in at most k
of 64 bits differ in at most k // segments bits of some segment, so for every
segment each fingerprint asks the segment's table for all values in a Hamming
ball of that radius.  What the table returns is checked on all 64 bits inside
the join, and union-find turns the links into groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewise.llm.components import connected_components
from tracewise.llm.tables import checkpointed, column, text_bytes

_LOW_BITS = np.uint64(0x0101010101010101)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a UTF-8 text: bits set in over half of its shingles' XXH64 hashes (seed 42).

    ASCII letters are lower-cased and words end at ASCII white space.  A text of
    fewer words than a shingle is one shingle; one without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles: Iterable[bytes] = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    # Bit i of each of the eight bytes is counted in that byte, 255 hashes at a time.
    starts = np.arange(0, len(hashes), 255)
    counts = np.stack([np.add.reduceat((hashes >> np.uint64(i)) & _LOW_BITS, starts).view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
                       for i in range(8)], axis=1)
    return int(np.packbits(2 * counts.reshape(64) > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint as signed bigint) of every document."""
    def marks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    ids = column(id_col).alias("doc_id")
    kind = docs.select(ids).schema["doc_id"].dataType.simpleString()
    return docs.select(ids, text_bytes(text_col).alias("text")).mapInArrow(marks, f"doc_id {kind}, fingerprint long")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def near_links(marks: DataFrame, max_bits: int, segments: int) -> DataFrame:
    """(a, b) for pairs of the distinct ``marks(fingerprint)`` at most ``max_bits`` apart.

    Of two fingerprints whose segment differs, only the one that has the lowest
    differing bit set asks, so a segment reports a pair once.
    """
    bounds = [64 * i // segments for i in range(segments + 1)]
    asked, stored = [], []
    for number, (low, high) in enumerate(zip(bounds, bounds[1:])):
        mask = _signed(sum(1 << b for b in range(low, high)))
        stored.append(F.struct(F.lit(number).alias("segment"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("value")))
        for size in range(max_bits // segments + 1):
            for flipped in combinations(range(low, high), size):
                first = _signed(1 << flipped[0]) if flipped else 0
                asked.append((number, mask, _signed(sum(1 << b for b in flipped)), first))
    ball = F.array(*(F.struct(*(F.lit(v).cast("long").alias(n) for n, v in zip(("segment", "mask", "flip", "first"), row))) for row in asked))
    asking = (marks.select(F.col("fingerprint").alias("a"), F.explode(ball).alias("p"))
              .filter(F.col("a").bitwiseAND(F.col("p.first")) == F.col("p.first"))
              .select("a", F.col("p.segment").cast("int").alias("at"), (F.col("p.flip") == 0).alias("same"),
                      F.col("a").bitwiseAND(F.col("p.mask")).bitwiseXOR(F.col("p.flip")).alias("ask")))
    table = marks.select(F.col("fingerprint").alias("b"), F.explode(F.array(*stored)).alias("s")).select("b", "s.segment", "s.value")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return asking.join(table, (F.col("at") == F.col("segment")) & (F.col("ask") == F.col("value")) & near
                       & (~F.col("same") | (F.col("a") < F.col("b")))).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_bits: int = 3, segments: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Fingerprints link at ``max_bits`` or fewer differing bits; ``component_id`` is
    the smallest id of a document reachable over links, itself included.  Null and
    empty texts have fingerprint zero and link like any other.  Equal fingerprints
    are compared once, however many documents share them.  Rows that repeat an id
    give repeated rows; a row without an id never names a component unless no
    other row is in it.  An empty table gives no rows.
    """
    marks = checkpointed(fingerprints(docs, id_col, text_col, shingle_words))
    lowest = checkpointed(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("low")))
    groups = checkpointed(connected_components(near_links(lowest.select("fingerprint"), max_bits, segments)))
    named = (groups.join(lowest, F.col("node") == F.col("fingerprint"))
             .groupBy("component").agg(F.min("low").alias("group_low")).withColumnRenamed("component", "group"))
    named = checkpointed(groups.join(named, F.col("component") == F.col("group")).select("node", "group_low"))
    names = checkpointed(lowest.join(named, F.col("fingerprint") == F.col("node"), "left")
                         .select(F.col("fingerprint").alias("mark"), F.coalesce("group_low", "low").alias("component_id")))
    return marks.join(names, F.col("fingerprint") == F.col("mark")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
