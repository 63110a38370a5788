"""Near-duplicate vectors by greedy search in robust-pruned flat graphs.

Only vectors of equal label and length can link. Such a group is searched in a
flat graph built on overlapping clusters: each cluster's members keep a pruned
list of diverse neighbours, and the lists of all clusters are united. Every
vector searches the graph from the medoids of its clusters; once it meets
vectors within the threshold, the search spreads over their neighbours until no
more are in range. A sample of searches is audited against all vectors of the
group, and the search widens until it finds enough. Where a vector has many
others in range, comparing it with all is cheaper than a search, and is done.

A group too large for one task is cut into blocks, and every pair of blocks is
searched in the same way, for the links between the two.

Equal vectors are compared once. A task reports link counts and one link per
vector, never its pairs, so dense groups give no more rows than sparse ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwatch.llm.components import connected_components
from spendwatch.llm.storage import stored_table

NEIGHBOURS = 16
PRUNING = 1.2
CLUSTER = 256
AUDITED = 32
WANTED_RECALL = 0.98
#: How far below the threshold the search still spreads.
SLACK = 0.02
#: Share of a group in range of a vector from which all are compared.
DENSE = 0.005
#: Most distinct vectors of a group that one task searches, and the size of a larger group's blocks.
BLOCK = 8192


def _clusters(x: np.ndarray) -> list[np.ndarray]:
    """Members of overlapping clusters: every vector is in the two nearest."""
    n = -(-len(x) // CLUSTER)
    if n == 1:
        return [np.arange(len(x))]
    centres = x[np.linspace(0, len(x) - 1, n).astype(int)]
    near = np.argpartition(-(x @ centres.T), 1, axis=1)[:, :2]
    return [m for c in range(n) if len(m := np.flatnonzero((near == c).any(axis=1)))]


def _pruned(x: np.ndarray) -> np.ndarray:
    """For each vector up to ``NEIGHBOURS`` others, each nearer to it than to those already chosen; -1 fills up."""
    far = 2 - 2 * (x @ x.T)
    alive = ~np.eye(len(x), dtype=bool)
    chosen = np.full((len(x), NEIGHBOURS), -1)
    for slot in range(min(NEIGHBOURS, len(x) - 1)):
        best = np.where(alive, far, np.inf).argmin(axis=1)
        rows = np.flatnonzero(alive[np.arange(len(x)), best])
        if not len(rows):
            break
        chosen[rows, slot] = best[rows]
        alive[rows] &= PRUNING * far[best[rows]] > far[rows]
        alive[rows, best[rows]] = False
    return chosen


class FlatGraph:
    """Graph over unit vectors, united from the graphs of overlapping clusters."""

    def __init__(self, x: np.ndarray):
        self.x = x
        entry, pairs = np.full((len(x), 2), -1), []
        for members in _clusters(x):
            own = x[members]
            medoid = members[(own @ own.mean(axis=0)).argmax()]
            second = entry[members, 0] >= 0
            entry[members, second.astype(int)] = medoid
            chosen = _pruned(own)
            at, slot = np.nonzero(chosen >= 0)
            a, b = members[at], members[chosen[at, slot]]
            pairs += [a * len(x) + b, b * len(x) + a]
        links = np.unique(np.concatenate([*pairs, np.zeros(0, np.int64)]))
        self.ends = np.searchsorted(links, np.arange(len(x) + 1) * len(x))
        self.to = links % len(x)
        self.entry = np.where(entry < 0, entry[:, :1], entry)

    def _spread(self, query: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Codes ``query * n + neighbour`` for all neighbours of each query's node."""
        n = self.ends[node + 1] - self.ends[node]
        at = np.repeat(self.ends[node], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return np.unique(np.repeat(query, n) * len(self.x) + self.to[at])

    def in_range(self, queries: np.ndarray, threshold: float, width: int) -> np.ndarray:
        """Codes ``query * n + other`` of the vectors found at ``threshold`` or more, not the query itself.

        ``width`` best nodes of each query are expanded in every step until none of them is new.
        """
        n = len(self.x)
        seen = np.unique((queries[:, None] * n + self.entry[queries]).ravel())
        fresh, likeness = seen, self._likeness(seen)
        while len(fresh):
            owner = seen // n
            order = np.lexsort((-likeness, owner))
            first = np.searchsorted(owner[order], owner[order])
            keep = np.zeros(len(seen), bool)
            keep[order[np.arange(len(seen)) - first < width]] = True
            keep |= likeness >= threshold - SLACK
            grow = seen[keep & np.isin(seen, fresh, assume_unique=True)]
            fresh = np.setdiff1d(self._spread(grow // n, grow % n), seen, assume_unique=True)
            merged = np.concatenate([seen, fresh])
            likeness = np.concatenate([likeness, self._likeness(fresh)])
            order = np.argsort(merged)
            seen, likeness = merged[order], likeness[order]
        return seen[(likeness >= threshold) & (seen // n != seen % n)]

    def _likeness(self, codes: np.ndarray) -> np.ndarray:
        n, out = len(self.x), np.empty(len(codes))
        for i in range(0, len(codes), 1 << 16):
            part = codes[i:i + (1 << 16)]
            out[i:i + (1 << 16)] = np.einsum("ij,ij->i", self.x[part // n], self.x[part % n])
        return out


def compared(x: np.ndarray, one: np.ndarray, other: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs at ``threshold`` or more between the rows ``one`` and the rows ``other`` of ``x``, without rows
    paired with themselves, in batches. Equal sets of rows give each pair in both directions."""
    across = x[other].T
    for start in range(0, len(one), 256):
        a, b = np.nonzero(x[one[start:start + 256]] @ across >= threshold)
        a, b = one[a + start], other[b]
        yield a[a != b], b[a != b]


def near_pairs(x: np.ndarray, threshold: float, queries: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of unit vectors at ``threshold`` or more, in batches of queries: each in both directions, or only from
    the rows ``queries``.

    The search widens until an audited sample finds ``WANTED_RECALL`` of what comparing with all vectors finds.
    """
    queries = np.arange(len(x)) if queries is None else queries
    sample = np.unique(np.linspace(0, len(x) - 1, AUDITED).astype(int))
    truth = int((x[sample] @ x.T >= threshold).sum()) - len(sample)
    if truth > DENSE * len(sample) * len(x):
        yield from compared(x, queries, np.arange(len(x)), threshold)
        return
    graph, width = FlatGraph(x), 4
    while width < len(x) and len(graph.in_range(sample, threshold, width)) < WANTED_RECALL * truth:
        width *= 2
    for start in range(0, len(queries), 512):
        found = graph.in_range(queries[start:start + 512], threshold, width)
        yield found // len(x), found % len(x)


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked nodes the same root, the smallest node they reach."""
    while len(apart := np.flatnonzero(root[a] != root[b])):
        a, b = a[apart], b[apart]
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root != (up := root[root])).any():
            root[:] = up


def _block_links(threshold: float):
    """Function from the rows of one or two blocks to each vector's link count and smallest reachable vector."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, copies, block = (table[c].to_numpy() for c in ("id", "copies", "block"))
        low, high = (table[c][0].as_py() for c in ("low", "high"))
        x = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        count, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for a, b in near_pairs(x, threshold, np.flatnonzero(block == low)):
            if low != high:
                across = block[b] == high
                a, b = a[across], b[across]
                count += np.bincount(b, copies[a], len(ids)).astype(np.int64)
            count += np.bincount(a, copies[b], len(ids)).astype(np.int64)
            _unite(root, a, b)
        linked = count > 0
        return pa.table({"id": ids[linked], "n": count[linked], "least": ids[root[linked]]})

    return run


def link_vectors(vectors: DataFrame, threshold: float = 0.98, vec_id: str = "vec_id", vector: str = "embedding",
                 label: str = "label") -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Vectors link when their labels are equal and not null and their cosine is
    ``threshold`` or more. Vectors that are null, empty or zero, or hold null or
    non-finite components, and those without a label or id, link with nothing;
    so do vectors of different lengths. ``component_id`` is the smallest id
    reachable by links. A repeated row counts as one vector and comes back as
    often as it was given.
    """
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.col(vec_id).isNotNull() & F.col(label).isNotNull() & finite & F.exists(vector, lambda v: v != 0)
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("string").alias("label"),
                          F.when(usable, F.col(vector)).alias("vector"))
    keys = [F.xxhash64("vector").alias("h1"), F.xxhash64(F.lit(1), "vector").alias("h2")]
    keyed = rows.where("vector is not null").select("vec_id", "label", "vector", *keys)
    distinct = stored_table(keyed.groupBy("label", "h1", "h2").agg(
        F.min("vec_id").alias("id"), F.countDistinct("vec_id").alias("copies"), F.first("vector").alias("vector")), "vectors")
    sized = distinct.withColumn("size", F.size("vector"))
    large = sized.groupBy("label", "size").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1")
    dealt = sized.join(F.broadcast(large), ["label", "size"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = (dealt.withColumn("block", F.pmod("h2", "blocks"))
             .withColumn("partner", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("id", "label", "size", "copies", "vector", "block",
                     F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high")))
    found = dealt.groupBy("label", "size", "low", "high").applyInArrow(_block_links(threshold), "id long, n long, least long")
    found = stored_table(found, "vector-links")
    counts = found.groupBy("id").agg(F.sum("n").alias("others"))
    reached = connected_components(found.select("id", "least"))
    groups = (distinct.drop("vector").join(counts, "id", "left").join(reached, F.col("id") == F.col("node"), "left")
              .select("label", "h1", "h2", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"),
                      F.coalesce("component", "id").alias("root")))
    joined = rows.select("vec_id", "label", *keys, F.col("vector").isNotNull().alias("usable")).join(groups, ["label", "h1", "h2"], "left")
    component = F.when(F.col("usable"), F.col("root")).otherwise(F.col("vec_id"))
    return joined.select("vec_id", F.when(F.col("usable"), F.col("links")).otherwise(0).cast("long").alias("n_links"),
                         component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
