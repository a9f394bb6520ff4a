"""Connected components of a graph by distributed union-find.

Every edge is kept as (child, parent) with parent < child.  A round unites the
parents that one child has, inside the task that holds the child, and then lets
every edge jump to its parent's own parent.  Chains halve in each round, so the
number of rounds grows with the logarithm of the longest one.

A task hands on what it has united whenever its memory is full, which can leave a
child with several parents.  A join then links the others to the lowest of them.
Such a link stands between smaller nodes than the edge it replaces, so the rounds
end whatever a task can hold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracewise.llm.tables import checkpointed

#: Nodes a task keeps in memory before it hands on what it has united so far.
NODES_IN_MEMORY = 1_000_000


def _forest(parent: dict[int, int]) -> pa.RecordBatch:
    child, root = [], []
    for node in parent:
        top = _find(parent, node)
        if top != node:
            child.append(node)
            root.append(top)
    return pa.RecordBatch.from_arrays([pa.array(child, pa.int64()), pa.array(root, pa.int64())],
                                      names=["child", "parent"])


def _find(parent: dict[int, int], node: int) -> int:
    top = node
    while parent[top] != top:
        top = parent[top]
    while parent[node] != top:
        parent[node], node = top, parent[node]
    return top


def _uniting(nodes_in_memory: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that replaces the edges of a partition by forests of depth one."""
    def unite(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[int, int] = {}
        for batch in batches:
            for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                a, b = _find(parent, parent.setdefault(a, a)), _find(parent, parent.setdefault(b, b))
                if a != b:
                    parent[max(a, b)] = min(a, b)
            if len(parent) > nodes_in_memory:
                yield _forest(parent)
                parent = {}
        yield _forest(parent)

    return unite


def connected_components(edges: DataFrame, nodes_in_memory: int = NODES_IN_MEMORY) -> DataFrame:
    """(node, component) for every node of ``edges(a, b)`` that has a neighbour.

    ``a`` and ``b`` are bigint and not null; direction, repeats and loops do not
    matter.  ``component`` is the smallest node of the component.  Nodes with
    loops only are left out, and no edges give no rows.
    """
    schema = "child long, parent long"
    unite = _uniting(nodes_in_memory)
    forest = checkpointed(edges.select("a", "b").mapInArrow(unite, schema))
    while True:
        united = forest.repartition("child").mapInArrow(unite, schema)
        forest = checkpointed(united.distinct())
        lowest = forest.groupBy("child").agg(F.min("parent").alias("low"), F.count("*").alias("parents"))
        lowest = checkpointed(lowest)
        links = lowest.select("child", F.col("low").alias("parent"))
        several = lowest.filter("parents > 1").select(F.col("child").alias("of"), "low")
        split = several.limit(1).count()
        if split:
            further = forest.join(several, (F.col("child") == F.col("of")) & (F.col("parent") > F.col("low")))
            links = links.union(further.select(F.col("parent").alias("child"), F.col("low").alias("parent")))
        jumped = (links.join(lowest.select(F.col("child").alias("via"), "low"), F.col("parent") == F.col("via"), "left")
                  .select("child", F.coalesce("low", "parent").alias("parent"), F.col("via").isNotNull().alias("moved")))
        jumped = checkpointed(jumped)
        open_edges = split + jumped.filter("moved").limit(1).count()
        forest = jumped.select("child", "parent")
        if not open_edges:
            break
    roots = forest.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct()
    return forest.select(F.col("child").alias("node"), F.col("parent").alias("component")).union(roots)
