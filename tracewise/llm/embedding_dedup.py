"""Near-duplicate vectors by a pigeonhole join over subspaces.

Unit vectors are rotated onto their main directions, which are dealt out to a few
blocks.  Two vectors within a squared distance of each other are, in some block,
within that block's share of it.  So each block joins its vectors by range: its
leading coordinates are cut into cells, and a vector also goes to the next cells
within reach.  Inside a cell, the pairs within the block's share are candidates, and
their cosine decides.

A pair is judged in one place only: in the first block that finds it, and there in the
cell of its larger coordinates.  So links can be counted on the spot.  A cell only
reports each vector's number of links and the smallest vector it reaches, never
pairs.  Large cells are split into parts, and every two parts are compared in a task
of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewise.llm.components import connected_components
from tracewise.llm.tables import checkpointed, column

#: Vectors that the rotation is fitted on; any rotation gives the same links, a fitted one finds them faster.
ROTATION_SAMPLE = 5_000
#: Vectors of a cell that one task compares with each other.
PART_ROWS = 1_500
#: Bits of a cell's number for each coordinate, and the most coordinates it may have.
CELL_BITS, MOST_COORDINATES = 10, 6


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """The vectors as rows of length one in double precision; shorter ones are filled up with zeros."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(sizes), max(sizes, default=0)))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = values
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@dataclass
class Subspaces:
    """A rotation, the columns of each block after it, and each block's reach."""

    rotation: np.ndarray
    blocks: list[np.ndarray]
    reach: np.ndarray
    coordinates: int

    @classmethod
    def fit(cls, sample: np.ndarray, squared_distance: float, blocks: int, coordinates: int) -> Subspaces:
        """Main directions of the sample, dealt out in turn; a block's share of the distance follows its spread."""
        spread, rotation = np.linalg.eigh(sample.T @ sample / max(1, len(sample)))
        spread, rotation = np.maximum(spread[::-1], 0), rotation[:, ::-1]
        dealt = [np.arange(b, len(spread), blocks) for b in range(min(blocks, len(spread)))]
        shares = np.array([spread[d].sum() for d in dealt]) + 0.1 * spread.sum() / len(dealt) + 1e-12
        return cls(rotation, dealt, np.sqrt(squared_distance * shares / shares.sum()), min(coordinates, *map(len, dealt)))

    def cells(self, rows: np.ndarray, block: int) -> np.ndarray:
        """The block's leading coordinates in steps of twice its reach."""
        return rows[:, self.blocks[block][:self.coordinates]] / (2 * self.reach[block])

    def numbers(self, cells: np.ndarray) -> np.ndarray:
        """One number for every row of whole cell coordinates."""
        return (np.clip(cells.astype(np.int64) + (1 << CELL_BITS - 1), 0, (1 << CELL_BITS) - 1) << CELL_BITS * np.arange(cells.shape[1])).sum(1)

    def places(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, block, cell) of every place a row goes to: its own cells, and those its reach upwards touches."""
        found = []
        for block in range(len(self.blocks)):
            cells = self.cells(rows, block)
            for up in range(1 << self.coordinates):
                raised = np.array([up >> i & 1 for i in range(self.coordinates)])
                there = np.floor(cells + 0.5 * (1 + 1e-9) * raised)
                new = ((there > np.floor(cells)) == raised).all(1)
                found.append((np.flatnonzero(new), np.full(new.sum(), block), self.numbers(there[new])))
        return tuple(np.concatenate(x) for x in zip(*found))


def linked_pairs(x: np.ndarray, y: np.ndarray, spaces: Subspaces, block: int, cell: int, cosine: float) -> np.ndarray:
    """For every two rows, whether they link and this block and cell are the ones to say so."""
    turned = [rows @ spaces.rotation for rows in (x, y)]

    def within(other: int) -> np.ndarray:
        a, b = (t[:, spaces.blocks[other]] for t in turned)
        apart = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T
        return apart <= spaces.reach[other] ** 2 * (1 + 1e-9) + 1e-12

    found = within(block)
    if not found.any():
        return found
    highest = [np.floor(spaces.cells(t, block)).astype(np.int64) for t in turned]
    for i in range(spaces.coordinates):
        wanted = (cell >> CELL_BITS * i & (1 << CELL_BITS) - 1) - (1 << CELL_BITS - 1)
        found &= np.maximum.outer(highest[0][:, i], highest[1][:, i]) == wanted
    for earlier in range(block):
        found &= ~within(earlier)
    return found & (x @ y.T >= cosine)


def lowest_reached(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """The smallest row that every row reaches over the pairs (a, b)."""
    low = np.arange(count)
    while True:
        before = low.copy()
        np.minimum.at(low, a, before[b])
        np.minimum.at(low, b, low[a])
        low = low[low]
        if (low == before).all():
            return low


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                    cosine: float = 0.98, blocks: int = 4, part_rows: int = PART_ROWS) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors of equal label link if their cosine is at least ``cosine``.  ``n_links``
    counts the other vectors that a vector links with directly, ``component_id`` is
    the smallest id reachable over links, itself included, and of each component the
    vector of that id is kept.

    A vector links with nothing if it is null, empty or zero, holds a null, infinite or
    undefined component, or has no label.  Shorter vectors count as filled up with
    zeros.  Equal vectors are compared once, however many rows hold them.  Rows that
    repeat an id count each; a row without an id never names a component unless no
    other row is in it.  An empty table gives no rows.
    """
    values = column(vector_col).cast("array<double>")
    fine = (column(label_col).isNotNull() & (F.size(values) > 0) & F.coalesce(F.exists(values, lambda v: v != 0), F.lit(False))
            & F.coalesce(F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False)))
    rows = checkpointed(vectors.select(column(id_col).alias("vec_id"), F.when(fine, F.xxhash64(values)).alias("hash"),
                                       F.when(fine, column(label_col)).alias("label"), F.when(fine, column(vector_col)).alias("vector")))
    usable = rows.filter("hash is not null")
    distinct = checkpointed(usable.groupBy("label", "hash", "vector").agg(F.min("vec_id").alias("low"), F.count("*").alias("copies"))
                            .withColumn("node", F.monotonically_increasing_id()))

    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    coordinates = min(MOST_COORDINATES, max(1, math.ceil(math.log2(max(1, largest / part_rows)))))
    sample = distinct.orderBy(F.xxhash64("hash"), "node").limit(ROTATION_SAMPLE).select("vector").toArrow().column(0).combine_chunks()
    width = distinct.agg(F.max(F.size("vector"))).first()[0] or 1
    fitted = np.zeros((len(sample), width))
    if len(sample):
        first = unit_rows(sample)
        fitted[:, :first.shape[1]] = first
    spaces = vectors.sparkSession.sparkContext.broadcast(Subspaces.fit(fitted, 2 - 2 * cosine, blocks, coordinates))

    def filled(part: pa.Array) -> np.ndarray:
        own = unit_rows(part)
        return np.pad(own, ((0, 0), (0, width - own.shape[1])))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, block, cell = spaces.value.places(filled(batch.column(1)) @ spaces.value.rotation)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), pa.array(block, pa.int32()), pa.array(cell)], names=["at", "block", "cell"])

    places = checkpointed(distinct.select("node", "vector").mapInArrow(place, "at long, block int, cell long")
                          .join(distinct.select("node", "label"), F.col("at") == F.col("node")).select("node", "label", "block", "cell"))
    key = ["label", "block", "cell"]
    sizes = places.groupBy(*key).agg(F.count("*").alias("size")).filter("size > 1").select(
        *(F.col(k).alias(f"of_{k}") for k in key), F.ceil(F.col("size") / part_rows).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    dealt = (places.join(sizes, [F.col(k) == F.col(f"of_{k}") for k in key]).select("node", *key, own.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
             .select("node", *key, "part", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second")))
    loaded = dealt.join(distinct.select(F.col("node").alias("of"), "vector", "copies"), F.col("node") == F.col("of")).drop("of")

    def compare(group: pa.Table) -> pa.Table:
        block, cell, first, second = (group.column(c)[0].as_py() for c in ("block", "cell", "first", "second"))
        order = np.argsort(group.column("node").to_numpy(), kind="stable")
        group = group.take(pa.array(order))
        node, part, copies = (group.column(c).to_numpy() for c in ("node", "part", "copies"))
        data = filled(group.column("vector").combine_chunks())
        left, right = np.flatnonzero(part == first), np.flatnonzero(part == second)
        found = linked_pairs(data[left], data[right], spaces.value, block, cell, cosine)
        a, b = np.nonzero(np.triu(found, 1) if first == second else found)
        a, b = left[a], right[b]
        links = np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
        hit = links > 0
        low = node[lowest_reached(a, b, len(node))]
        return pa.table({"node": node[hit], "links": links[hit].astype(np.int64), "low": low[hit]})

    found = checkpointed(loaded.groupBy(*key, "first", "second").applyInArrow(compare, "node long, links long, low long"))
    links = found.groupBy("node").agg(F.sum("links").alias("links")).withColumnRenamed("node", "linked")
    groups = connected_components(found.filter("node != low").select(F.col("node").alias("a"), F.col("low").alias("b"))).withColumnRenamed("node", "member")
    named = checkpointed(distinct.join(links, F.col("node") == F.col("linked"), "left").join(groups, F.col("node") == F.col("member"), "left")
                         .select("label", "hash", "vector", "low", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component")))
    lowest = named.groupBy("component").agg(F.min("low").alias("component_id")).withColumnRenamed("component", "of_component")
    final = checkpointed(named.join(lowest, F.col("component") == F.col("of_component")).select(
        F.col("label").alias("of_label"), F.col("hash").alias("of_hash"), F.col("vector").alias("of_vector"), "n_links", "component_id"))
    same = (F.col("hash") == F.col("of_hash")) & (F.col("label") == F.col("of_label")) & (F.col("vector") == F.col("of_vector"))
    linked = usable.join(final, same).select("vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
    alone = rows.filter("hash is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    return linked.union(alone)
