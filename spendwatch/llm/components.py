"""Connected components of a large link table.

Links are first contracted inside each partition by union-find, then large-star
and small-star steps (each one aggregate and one join) move every node to the
smallest node it can reach. The number of rounds grows with the logarithm of
the longest chain. No task ever needs a whole component. Joins ask for a merge,
because link tables compress so well on disk that Spark would take them for
small and gather them in the driver's memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwatch.llm.storage import stored_table

LINKS = "a long, b long"


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's links by one link from each node to its smallest known node.

    Links are flushed every two million nodes, so memory stays bounded.
    """
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (up := parent.get(top, top)) != top:
            top = up
        while (up := parent.get(x, x)) != top:
            parent[x], x = top, up
        return top

    def flush() -> pa.RecordBatch:
        nodes = [n for n in parent if root(n) != n]
        return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array([root(n) for n in nodes], pa.int64())],
                                          names=["a", "b"])

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            x, y = root(a), root(b)
            if x != y:
                low, high = (x, y) if x < y else (y, x)
                parent[high] = low
                parent.setdefault(low, low)
        if len(parent) > 2_000_000:
            yield flush()
            parent = {}
    yield flush()


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return both.where("b > a").join(low.hint("merge"), "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them (``a`` > ``b`` in every link)."""
    low = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(low.hint("merge"), "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionAll(low.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Per linked node (``node`` long) the smallest node it can reach (``component`` long).

    ``links`` has two long columns. Links with a null end and links from a node
    to itself are ignored. Nodes without links are not in the result. An empty
    table gives an empty result.
    """
    a, b = links.columns
    current = links.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b"))
    current = stored_table(current.where("a is not null and b is not null and a <> b").mapInArrow(_contract, LINKS), "links")
    last = None
    while True:
        current = stored_table(_small_star(_large_star(current)), "components")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        last = state
