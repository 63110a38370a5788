"""Interleaving sources to target weights by proportionate-fair scheduling.

Each source's documents are cut into blocks of equal size. Block ``j`` of a
source with share ``w`` of the weights is released at slot ``floor(j / w)`` and
due by slot ``ceil((j + 1) / w)``; taking the released block with the earliest
deadline for every slot keeps each source within one block of its target share
at any moment. Shares are exact fractions, so this holds for any number of
sources and any length of the mix.

No document is dropped or repeated. When a source runs out, the others go on
with their weights scaled up, in a new phase; sources without a weight follow
after all others, in proportion to their sizes.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Mapping
from fractions import Fraction
from math import lcm

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendwatch.llm.storage import keeps_names

#: Blocks of a source whose slots are kept in one row.
RUN = 4096


def whole_weights(weights: Mapping[str, float]) -> dict[str, int]:
    """Whole numbers in exactly the ratio of the weights."""
    exact = {s: Fraction(w) for s, w in weights.items()}
    scale = lcm(*(w.denominator for w in exact.values()))
    return {s: int(w * scale) for s, w in exact.items()}


def schedule(blocks: Mapping[str, int], weights: Mapping[str, float]) -> dict[str, array]:
    """The slot of every block of each source: earliest deadline first among released blocks."""
    left, slots, start = {s: n for s, n in sorted(blocks.items()) if n}, {s: array("q") for s in blocks}, 0
    while left:
        whole = whole_weights({s: weights[s] for s in left if weights.get(s, 0) > 0}
                              or {s: n - len(slots[s]) for s, n in left.items()})
        total, slot = sum(whole.values()), start
        release = [(start, start - (-total // w), s, 0) for s, w in whole.items()]
        heapq.heapify(release)
        ready: list[tuple[int, str, int]] = []
        while True:
            while release and release[0][0] <= slot:
                _, due, s, j = heapq.heappop(release)
                heapq.heappush(ready, (due, s, j))
            _, s, j = heapq.heappop(ready)
            slots[s].append(slot)
            slot += 1
            if len(slots[s]) == left[s]:
                del left[s]
                break
            w = whole[s]
            heapq.heappush(release, (start + (j + 1) * total // w, start - (-(j + 2) * total // w), s, j + 1))
        start = slot
    return slots


@keeps_names
def interleave(docs: DataFrame, weights: Mapping[str, float] | None = None, source: str = "source", text: str = "text",
               doc_id: str = "doc_id", block_chars: int = 100_000, temperature: float = 0.7, buckets: int = 1024,
               place: str = "mix") -> DataFrame:
    """``docs`` with a struct column ``place`` (``slot``, ``block``, ``offset``); reading in its order gives the mix.

    ``block`` counts the source's blocks of ``block_chars`` characters,
    ``offset`` is the document's place in its block. A document longer than a
    block takes the slot of the block in which it begins. Without ``weights``
    a source's weight is its size to the power ``temperature``. Documents of a
    source are shuffled by a hash. A null source is a source of its own, named
    ``null``; null and empty texts count one character. Repeated rows are kept.

    A source is split into ``buckets`` parts by hash for its running size, so
    one that holds most of the corpus is spread over as many tasks. Only the
    sizes of the sources reach the driver; it plans one slot for each block.
    """
    size = F.greatest(F.char_length(F.coalesce(F.col(text), F.lit(""))), F.lit(1)).cast("long")
    order = F.xxhash64(F.col(doc_id), F.col(text))
    placed = docs.withColumns({"_mix_source": F.coalesce(F.col(source).cast("string"), F.lit("null")), "_mix_size": size,
                               "_mix_order": order, "_mix_bucket": F.pmod(order, F.lit(buckets)).cast("int")})
    sums = placed.groupBy("_mix_source", "_mix_bucket").agg(F.sum("_mix_size").alias("_mix_sum"))
    before = F.sum("_mix_sum").over(Window.partitionBy("_mix_source").orderBy("_mix_bucket")) - F.col("_mix_sum")
    sums = sums.select("_mix_source", "_mix_bucket", before.alias("_mix_before"), "_mix_sum")
    totals = {r[0]: r[1] for r in sums.groupBy("_mix_source").agg(F.sum("_mix_sum")).collect()}
    wanted = dict(weights) if weights is not None else {s: n**temperature for s, n in totals.items()}
    slots = schedule({s: -(-n // block_chars) for s, n in totals.items()}, wanted)
    runs = [(s, i // RUN, own[i:i + RUN]) for s, own in slots.items() for i in range(0, len(own), RUN)]
    kinds = {"_mix_source": pa.string(), "_mix_run": pa.int64(), "_mix_slots": pa.list_(pa.int64())}
    columns = zip(*runs) if runs else [[], [], []]
    plan = docs.sparkSession.createDataFrame(pa.table([pa.array(c, t) for c, t in zip(columns, kinds.values())], names=list(kinds)))
    earlier = Window.partitionBy("_mix_source", "_mix_bucket").orderBy("_mix_order", doc_id).rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("_mix_before") + F.coalesce(F.sum("_mix_size").over(earlier), F.lit(0))
    placed = placed.join(sums.drop("_mix_sum"), ["_mix_source", "_mix_bucket"]).withColumn("_mix_start", start)
    placed = placed.withColumn("_mix_block", F.floor(F.col("_mix_start") / block_chars).cast("long"))
    placed = placed.withColumn("_mix_run", F.floor(F.col("_mix_block") / RUN)).join(F.broadcast(plan), ["_mix_source", "_mix_run"])
    slot = F.get("_mix_slots", (F.col("_mix_block") % RUN).cast("int"))
    mix = F.struct(slot.alias("slot"), F.col("_mix_block").alias("block"),
                   (F.col("_mix_start") - F.col("_mix_block") * block_chars).alias("offset"))
    return placed.select(*(F.col(f"`{c}`") for c in docs.columns), mix.alias(place))
