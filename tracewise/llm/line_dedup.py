"""Fuzzy duplicates among the lines of a corpus, by MinHash over character shingles.

Each distinct line gets a signature of minimum hashes, cut into bands.  Lines that
share a band are candidates; the exact Jaccard similarity of their shingle sets
decides, and union-find joins linked lines into components.  Of each component,
the line that comes first in the corpus stays.

A band can be shared by a great many lines.  They are first compared with the most
frequent of them only: changed copies resemble their original more than each other,
so this usually joins nearly all.  Then the lines left out are compared with every
line of the band that they are not joined with yet, so no link is lost and few
bands need all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewise.llm.bit_filter import BitFilter
from tracewise.llm.components import connected_components
from tracewise.llm.tables import checkpointed, column

#: Letters of text whose signatures are computed at once.
LETTERS_AT_ONCE = 1_000_000
#: Documents whose lines are numbered at once.
DOCUMENTS_AT_ONCE = 500


def comparable(line: str) -> str:
    """Lower-case line with single spaces."""
    return " ".join(line.lower().split())


def line_id(line: str) -> int:
    """Signed 64-bit hash that stands for a comparable line."""
    value = xxhash.xxh3_64_intdigest(line.encode("utf-8", "surrogatepass"))
    return value - (1 << 64) if value >> 63 else value


@lru_cache(maxsize=1_000)
def shingle_set(line: str, length: int) -> frozenset[str]:
    """Every ``length`` letters in a row; a shorter line is one shingle."""
    return frozenset([line[i:i + length] for i in range(max(1, len(line) - length + 1))])


def jaccard(a: str, b: str, length: int) -> float:
    """Jaccard similarity of both lines' shingle sets."""
    x, y = shingle_set(a, length), shingle_set(b, length)
    common = len(x & y)
    return common / (len(x) + len(y) - common)


def band_keys(lines: list[str], length: int, bands: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """For every line a row of 64-bit band keys, and the last byte of each of its minimum hashes."""
    sizes = np.array([max(len(s), length) for s in lines])
    letters = np.frombuffer("".join(s.ljust(length, "\0") for s in lines).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    ends = np.cumsum(sizes)
    shingles = np.zeros(len(letters), np.uint64)
    for ahead in range(length):
        shingles[:len(letters) - ahead] = shingles[:len(letters) - ahead] * np.uint64(0x100000001B3) + letters[ahead:]
    shingles *= np.uint64(0x9E3779B97F4A7C15)
    inside = np.ones(len(letters), bool)
    for back in range(1, length):  # no shingle starts in the last letters of a line
        inside[ends - back] = False
    hashes = (shingles[inside] >> np.uint64(32)).astype(np.uint32)
    starts = np.concatenate([[0], np.cumsum(sizes - length + 1)[:-1]])
    factors = np.random.default_rng(7).integers(0, 1 << 32, (bands, rows, 2), dtype=np.uint32)
    keys = np.empty((len(lines), bands), np.uint64)
    marks = np.empty((len(lines), bands * rows), np.uint8)
    for band in range(bands):
        key = np.full(len(lines), band + 1, np.uint64)
        for row, (factor, shift) in enumerate(factors[band]):
            least = np.minimum.reduceat(hashes * (factor | np.uint32(1)) ^ shift, starts)
            marks[:, band * rows + row] = least & np.uint32(255)
            key = (key ^ least) * np.uint64(0xBF58476D1CE4E5B9)
            key ^= key >> np.uint64(29)
        keys[:, band] = key
    return keys.view(np.int64), marks


def _lines(docs: DataFrame, id_col: str, text_col: str, length: int, bands: int, rows: int) -> DataFrame:
    """(doc_id, line_no, line_id, keys, shingles, marks) of every line that is not blank.

    The last three are there only where a task first meets the line.  They are many
    times larger than the rest, so what needs no signatures reads ``_line_ids``.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple] = []
            fresh: dict[str, int] = {}
            size = 0
            for i, (doc_id, text) in enumerate(zip(batch.column(0), batch.column(1))):
                for number, line in enumerate(text.as_py().split("\n")):
                    line = comparable(line)
                    if line:
                        size += len(line) if line not in fresh else 0
                        found.append((doc_id, number, fresh.setdefault(line, len(found))))
                if size > LETTERS_AT_ONCE or i == batch.num_rows - 1:
                    yield marked(found, fresh, batch.schema.field(0).type)
                    found, fresh, size = [], {}, 0

    def marked(found: list[tuple], fresh: dict[str, int], kind: pa.DataType) -> pa.RecordBatch:
        lines = list(fresh)
        place = {first: i for i, first in enumerate(fresh.values())}
        ids = np.array([line_id(s) for s in lines], np.int64)
        own = np.array([place[first] for _, _, first in found], np.int64)
        first = np.array([i == f for i, (_, _, f) in enumerate(found)], bool)
        keys, marks = band_keys(lines, length, bands, rows) if lines else (np.empty((0, bands), np.int64), np.empty((0, bands * rows), np.uint8))
        at = np.cumsum(first) - 1  # a line that is met again has no signature of its own
        once = lambda values: pa.array(values).take(pa.array(at, mask=~first))
        sizes = once([max(1, len(s) - length + 1) for s in lines]).cast(pa.int32())
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(lines) + 1) * bands, pa.int32()), pa.array(keys.ravel())).take(pa.array(at, mask=~first))
        return pa.RecordBatch.from_arrays(
            [pa.array([d.as_py() for d, _, _ in found], kind), pa.array([n for _, n, _ in found], pa.int32()), pa.array(ids[own]),
             lists, sizes, once([m.tobytes() for m in marks]).cast(pa.binary())], names=["doc_id", "line_no", "line_id", "keys", "shingles", "marks"])

    texts = docs.select(column(id_col).alias("doc_id"), F.coalesce(column(text_col).cast("string"), F.lit("")).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(read, f"doc_id {kind}, line_no int, line_id long, keys array<long>, shingles int, marks binary")


def _line_ids(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, line_no, line_id) of every line that is not blank."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                part = batch.slice(start, DOCUMENTS_AT_ONCE)
                found = [(i, number, line_id(line)) for i, text in enumerate(part.column(1))
                         for number, line in enumerate(map(comparable, text.as_py().split("\n"))) if line]
                at, numbers, ids = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(at, pa.int64())), pa.array(numbers, pa.int32()), pa.array(ids, pa.int64())],
                                                 names=["doc_id", "line_no", "line_id"])

    texts = docs.select(column(id_col).alias("doc_id"), F.coalesce(column(text_col).cast("string"), F.lit("")).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(read, f"doc_id {kind}, line_no int, line_id long")


def _texts_of(docs: DataFrame, text_col: str, members: DataFrame) -> DataFrame:
    """(line_id, line) of the lines in ``members(line_id)``, read from the documents again."""
    wanted = BitFilter.of(members.select("line_id").distinct(), "line_id")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                lines = list({comparable(line) for line in text.as_py().split("\n")} - {""})
                ids = np.array([line_id(s) for s in lines], np.int64)
                hit = wanted.hits(ids)
                if hit.any():
                    yield pa.RecordBatch.from_arrays([pa.array(ids[hit]), pa.array([s for s, h in zip(lines, hit) if h], pa.string())],
                                                     names=["line_id", "line"])

    texts = docs.select(F.coalesce(column(text_col).cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(read, "line_id long, line string").dropDuplicates(["line_id"])


def _plausible(pairs: DataFrame, signatures: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose lines may be similar enough, judged by their sizes and minimum hashes.

    The share of equal minimum hashes estimates the similarity.  A pair is dropped if
    its share lies five standard deviations below what is wanted.
    """
    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, y = (np.frombuffer(b"".join(batch.column(i).to_numpy(zero_copy_only=False)), np.uint8).reshape(batch.num_rows, -1) for i in (2, 3))
                count = x.shape[1]
                enough = count * similarity - 5 * np.sqrt(count * similarity * (1 - similarity))
                yield batch.select([0, 1]).filter(pa.array((x == y).sum(1) >= enough))

    left, right = (signatures.select(F.col("line_id").alias(f"{side}_id"), F.col("shingles").alias(f"{side}_size"), F.col("marks").alias(f"{side}_marks"))
                   for side in ("left", "right"))
    sizes = F.least("left_size", "right_size") >= F.lit(similarity) * F.greatest("left_size", "right_size")
    return (pairs.join(left, F.col("a") == F.col("left_id")).join(right, (F.col("b") == F.col("right_id")) & sizes)
            .select("a", "b", "left_marks", "right_marks").mapInArrow(check, "a long, b long"))


def _linked(pairs: DataFrame, signatures: DataFrame, docs: DataFrame, text_col: str, length: int, similarity: float) -> DataFrame:
    """The pairs (a, b) whose lines are similar enough; texts are fetched for plausible pairs only."""
    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = [jaccard(x, y, length) >= similarity for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield batch.select([0, 1]).filter(pa.array(same, pa.bool_()))

    pairs = checkpointed(_plausible(pairs, signatures, similarity))
    if pairs.isEmpty():
        return pairs
    texts = checkpointed(_texts_of(docs, text_col, pairs.select(F.explode(F.array("a", "b")).alias("line_id"))))
    left = texts.select(F.col("line_id").alias("left_id"), F.col("line").alias("x"))
    right = texts.select(F.col("line_id").alias("right_id"), F.col("line").alias("y"))
    return (pairs.join(left, F.col("a") == F.col("left_id")).join(right, F.col("b") == F.col("right_id"))
            .select("a", "b", "x", "y").mapInArrow(check, "a long, b long"))


def similar_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_letters: int = 5,
                  similarity: float = 0.8, bands: int = 10, rows: int = 4) -> DataFrame:
    """One row per line: ``doc_id``, ``line_no``, ``line_id``, ``component_id`` and ``kept``.

    Lines end at newlines and are compared in lower case with single spaces.  Two
    lines link if the Jaccard similarity of their sets of ``shingle_letters``
    letters in a row is at least ``similarity``.  An edit changes every shingle that
    touches it, so short shingles let a line of 50 letters link with one letter
    changed; with 8 letters it takes a line of 80.  With ten bands of four rows, a
    pair at similarity 0.8 is found with a chance of 99.5 %, and closer ones more surely.  Of
    each component the line with the smallest (document id, line number) is kept.

    Blank lines are no rows of the result: they separate and always stay.  Null
    texts have no lines.  Rows that repeat a document id count as one document,
    whose first line of a component stays in each.  Documents without an id come
    first.  An empty table gives no rows.
    """
    signatures = checkpointed(_lines(docs, id_col, text_col, shingle_letters, bands, rows).groupBy("line_id")
                              .agg(F.max(F.struct("keys", "shingles", "marks")).alias("own"), F.count("*").alias("n"),
                                   F.min(F.struct("doc_id", "line_no")).alias("first"))
                              .select("line_id", "n", "first", "own.*"))
    keys = signatures.select("line_id", "n", F.explode("keys").alias("key"))
    shared = checkpointed(keys.filter(BitFilter.of(keys, "key", least=2).may_hold("key")))
    centres = checkpointed(shared.groupBy("key").agg(F.min("line_id").alias("low"), F.max("line_id").alias("high"),
                                                     F.max(F.struct("n", "line_id")).alias("top"))
                           .filter("low < high").select(F.col("key").alias("band"), F.col("top.line_id").alias("centre")))
    members = checkpointed(shared.join(centres, F.col("key") == F.col("band")).select("band", "line_id", "centre"))

    stars = members.filter("line_id != centre").select(F.col("centre").alias("a"), F.col("line_id").alias("b")).distinct()
    links = checkpointed(_linked(stars, signatures, docs, text_col, shingle_letters, similarity))
    joined = checkpointed(connected_components(links))
    named = checkpointed(members.join(joined, F.col("line_id") == F.col("node"), "left")
                         .select("band", "line_id", "centre", F.coalesce("component", "line_id").alias("group")))
    main = named.filter("line_id = centre").select(F.col("band").alias("main_band"), F.col("group").alias("main"))
    apart = checkpointed(named.join(main, F.col("band") == F.col("main_band")).filter("group != main")
                         .select(F.col("band").alias("at"), F.col("line_id").alias("a"), F.col("group").alias("own"), "main"))
    others = (apart.join(named, (F.col("at") == F.col("band")) & (F.col("own") != F.col("group")) & (F.col("line_id") != F.col("centre"))
                         & ((F.col("group") == F.col("main")) | (F.col("a") < F.col("line_id"))))
              .select("a", F.col("line_id").alias("b")).distinct())
    components = checkpointed(connected_components(links.union(_linked(others, signatures, docs, text_col, shingle_letters, similarity))))

    own = checkpointed(signatures.select("line_id", "first")
                       .join(components, F.col("line_id") == F.col("node"), "left")
                       .select(F.col("line_id").alias("line"), "first", F.coalesce("component", "line_id").alias("component_id")))
    best = checkpointed(own.groupBy("component_id").agg(F.min("first").alias("best")).withColumnRenamed("component_id", "of"))
    kept = checkpointed(own.join(best, F.col("component_id") == F.col("of")).select("line", "component_id", "best"))
    return _line_ids(docs, id_col, text_col).join(kept, F.col("line_id") == F.col("line")).select(
        "doc_id", "line_no", "line_id", "component_id",
        (F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("line_no") == F.col("best.line_no"))).alias("kept"))
