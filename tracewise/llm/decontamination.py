"""Benchmark passages in documents by Wu-Manber search over words.

Every run of ``window`` consecutive words of a benchmark item is a pattern, and
so is a whole item of fewer words.  For patterns of equal length a shift table
says, for the last two words read, how far the search may jump without missing
an occurrence; most word pairs stand in no pattern and allow the longest jump.
Where no jump is possible, the pair selects a bucket of patterns, their first
word narrows it, and a direct comparison confirms the occurrence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewise.llm.tables import checkpointed, column, text_bytes, words_of

#: Benchmark words searched for at once; more are searched for in further passes.
MAX_PATTERN_WORDS = 2_000_000
#: Longest piece of a benchmark item, in words, that is kept as one row.
PIECE_WORDS = 100_000

class _Patterns:
    """Shift table and buckets for patterns of one length."""

    def __init__(self, length: int, owners: dict[tuple[bytes, ...], set[str]]) -> None:
        self.length, self.longest = length, max(1, length - 1)
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[bytes, list[tuple[list[bytes], set[str]]]]] = defaultdict(lambda: defaultdict(list))
        width = min(2, length)
        for pattern, items in owners.items():
            for end in range(width, length + 1):
                block = pattern[end - width:end]
                self.shift[block] = min(self.shift.get(block, self.longest), length - end)
            self.buckets[pattern[-width:]][pattern[0]].append((list(pattern), items))
        self.buckets = {block: dict(firsts) for block, firsts in self.buckets.items()}

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """(first word's position, items) of every occurrence."""
        length, shift, longest, at = self.length, self.shift, self.longest, self.length - 1
        while at < len(words):
            block = (words[at - 1], words[at]) if length > 1 else (words[at],)
            jump = shift.get(block, longest)
            if jump:
                at += jump
                continue
            start = at - length + 1
            for pattern, items in self.buckets.get(block, {}).get(words[start], ()):
                if words[start:at + 1] == pattern:
                    yield start, items
            at += 1


class PassageSearch:
    """Finds all windows of the given ``(item, words)`` in lists of words."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int) -> None:
        owners: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, words in items:
            for start in range(max(1, len(words) - window + 1)) if words else ():
                pattern = tuple(words[start:start + window])
                owners[len(pattern)][pattern].add(item)
        self.tables = [_Patterns(length, dict(found)) for length, found in sorted(owners.items())]

    def find(self, words: list[bytes]) -> tuple[list[int], list[str]]:
        """Positions of the words inside occurrences, and the items found."""
        hit: set[int] = set()
        found: set[str] = set()
        for table in self.tables:
            for start, items in table.occurrences(words):
                hit.update(range(start, start + table.length))
                found |= items
        return sorted(hit), sorted(found)


def _pieces(benchmark: DataFrame, item_col: str, text_col: str, window: int) -> DataFrame:
    """(item, words) with long items cut into pieces that overlap, so that no window is lost."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, pieces = [], []
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = words_of(text)
                for start in range(0, max(1, len(words) - window + 1), PIECE_WORDS) if words else ():
                    items.append(item)
                    pieces.append(b" ".join(words[start:start + PIECE_WORDS + window - 1]))
            yield pa.RecordBatch.from_arrays([pa.array(items, pa.string()), pa.array(pieces, pa.binary())], names=["item", "words"])

    item = F.coalesce(column(item_col).cast("string"), F.lit("null")).alias("item")
    return benchmark.select(item, text_bytes(text_col).alias("text")).mapInArrow(cut, "item string, words binary")


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", window: int = 13,
                      words_per_hit: int = 20, max_pattern_words: int = MAX_PATTERN_WORDS) -> DataFrame:
    """How much of every document stands in benchmark items.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside
    an occurrence of ``window`` consecutive item words, or of a whole shorter
    item), ``n_items``, ``items_sha256`` (of the sorted, comma-joined item ids) and
    ``contaminated``: at least one word in ``words_per_hit`` is hit.

    A null or empty text has no words and is clean; an item without words matches
    nothing, and one without an id goes by ``null``.  Repeated items count once,
    repeated documents each give their row.  Without benchmark rows every document
    is clean.  Items of more than ``max_pattern_words`` words in all are searched
    for in several passes, so what is sent to the executors stays bounded.
    """
    spark = docs.sparkSession
    pieces = checkpointed(_pieces(benchmark, item_col, item_text_col, window).distinct()
                          .withColumn("n", F.length("words") - F.length(F.regexp_replace(F.col("words").cast("string"), " ", "")) + 1))
    total = pieces.agg(F.sum("n")).first()[0] or 0
    passes = max(1, -(-total // max_pattern_words))
    texts = docs.select(column(id_col).alias("doc_id"), text_bytes(text_col).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    found = []
    for number in range(passes):
        block = pieces.filter(F.pmod(F.xxhash64("item", "words"), F.lit(passes)) == number).select("item", "words")
        search = spark.sparkContext.broadcast(PassageSearch(((r["item"], bytes(r["words"]).split()) for r in block.toLocalIterator()), window))
        found.append(texts.mapInArrow(_finder(search), f"doc_id {id_type}, text_hash long, n_words long, hit array<int>, items array<string>"))
    if passes == 1:
        merged = found[0]
    else:
        every = found[0]
        for one in found[1:]:
            every = every.union(one)
        merged = (every.groupBy("doc_id", "text_hash")
                  .agg(F.first("n_words").alias("n_words"), F.array_distinct(F.flatten(F.collect_list("hit"))).alias("hit"),
                       F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"), F.count("*").alias("rows"))
                  .withColumn("copy", F.explode(F.sequence(F.lit(1), (F.col("rows") / passes).cast("int")))))
    n_hit = F.size("hit").cast("long")
    return merged.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                         ((n_hit > 0) & (n_hit * words_per_hit >= F.col("n_words"))).alias("contaminated"))


def _finder(search):
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = search.value.find
        for batch in batches:
            texts = batch.column(1).to_pylist()
            counts, hits, items = [], [], []
            for text in texts:
                words = words_of(text)
                hit, found = find(words)
                counts.append(len(words))
                hits.append(hit)
                items.append(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([xxhash.xxh3_64_intdigest(t) >> 1 for t in texts], pa.int64()), pa.array(counts, pa.int64()),
                 pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))],
                names=["doc_id", "text_hash", "n_words", "hit", "items"])
    return scan
