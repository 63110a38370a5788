"""Passages that occur more than once in a corpus, byte for byte.

Sorting the suffixes of a whole corpus is neither needed nor possible in one
place. Every window of ``min_length`` bytes is therefore assigned to its anchor:
the k-mer within it that has the smallest hash. Equal windows have equal anchors
at the same place, so windows need comparing only under one anchor. Consecutive
windows with one anchor form a segment, and segments whose anchor occurs once
are done with.

Equal segments are counted by their hashes. Where segments under an anchor
differ, an enhanced suffix array over their texts is scanned with a stack: its
common-prefix intervals of ``min_length`` or more are repeats, and those whose
occurrences are preceded by different bytes cannot be extended to the left. They
are returned with all occurrences.

An anchor with very many different segments, such as a common passage in ever
new surroundings, is split by longer anchors within its segments; with anchors as
long as a window each group holds one text only, and counting is enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from spendwatch.llm.storage import keeps_names, stored_table

PIECE = 1 << 20
PLACE = np.uint64((1 << 24) - 1)
#: Segments under one anchor that are compared together, and the bytes of one comparison.
MOST_TEXTS, BUCKET_BYTES = 2000, 1_500_000
SEGMENT = "array<struct<a long, h long, start int, windows int, data binary>>"
FOUND = "doc long, hash long, start int, length int, group long, parent long"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


@cache
def _powers(seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values of the 256 bytes, and the powers of an odd base and of its inverse modulo 2^64."""
    base = int(_mixed(np.array([seed], np.uint64))[0]) | 5
    up, down = (np.full(PIECE + 4096, b, np.uint64) for b in (base, pow(base, -1, 1 << 64)))
    up[0] = down[0] = 1
    values = _mixed(_mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(seed)))
    return values, np.cumprod(up), np.cumprod(down)


def _sums(data: np.ndarray, seed: int) -> np.ndarray:
    values, up, _ = _powers(seed)
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * up[:len(data)])])


def segments(text: bytes, k: int, min_length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor hash, segment hash, start and number of windows of a text's segments, in pieces of long texts."""
    for begin in range(0, max(len(text) - min_length + 1, 0), PIECE):
        data = np.frombuffer(text, np.uint8, min(PIECE + min_length - 1, len(text) - begin), begin)
        sums, n = _sums(data, 3), len(data) - k + 1
        grams = _mixed((sums[k:] - sums[:-k]) * _powers(3)[2][:n])
        least, width, wanted = (grams & ~PLACE) | np.arange(n, dtype=np.uint64), 1, min_length - k + 1
        while 2 * width <= wanted:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        if width < wanted:
            least = np.minimum(least[:width - wanted], least[wanted - width:])
        anchor = (least & PLACE).astype(np.int64)
        start = np.flatnonzero(np.diff(anchor, prepend=-1))
        end = np.append(start[1:], len(anchor)) + min_length - 1
        sums = _sums(data, 11)
        whole = _mixed((sums[end] - sums[start]) * _powers(11)[2][start] + (end - start).astype(np.uint64))
        yield grams[anchor[start]].view(np.int64), whole.view(np.int64), start + begin, end - start - min_length + 1


def _segment_column(data: Column, k: int, min_length: int, with_data: bool) -> Column:
    kind = pa.struct([("a", pa.int64()), ("h", pa.int64()), ("start", pa.int32()), ("windows", pa.int32()), ("data", pa.binary())])

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts, sizes, texts = [[], [], [], []], [], []
            for value in batch:
                text = (value.as_py() if value.is_valid else b"") or b""
                count = 0
                for found in segments(text, k, min_length):
                    for column, more in zip(parts, found):
                        column.append(more)
                    count += len(found[0])
                    texts += [text[s:s + w + min_length - 1] if with_data else None for s, w in zip(found[2].tolist(), found[3].tolist())]
                sizes.append(count)
            a, h, start, windows = (np.concatenate([np.zeros(0, np.int64), *p]) for p in parts)
            flat = pa.StructArray.from_arrays([pa.array(a), pa.array(h), pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32)),
                                               pa.array(texts, pa.binary())], fields=list(kind))
            yield pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), flat)

    return arrow_udf(run, SEGMENT)(data)


def common_prefix_intervals(texts: list[bytes], min_length: int) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int, int]]]:
    """Maximal repeats of ``min_length`` bytes or more among some texts.

    Returns the text and the place of every suffix that is long enough, in
    suffix order, and the repeats as (length, first, last) in that order. A
    repeat's occurrences are its whole range of suffixes. A text's own beginning
    counts as a different byte before it. Texts are shorter than 1,024 bytes or
    compared up to there.
    """
    data = np.frombuffer(b"\0".join(texts) + bytes(1032), np.uint8)
    sizes = np.array([len(t) for t in texts])
    begin = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
    total = int(begin[-1] + sizes[-1] + 1) if len(texts) else 0
    long = np.maximum(sizes - min_length + 1, 0)
    owner = np.repeat(np.arange(len(texts)), long)
    place = np.arange(long.sum()) - np.repeat(np.cumsum(long) - long, long)
    if len(place) < 2:
        return owner, place, []
    eight = np.zeros(total + 1024, np.uint64)
    for i in range(8):
        eight = eight << np.uint64(8) | data[i:i + len(eight)]
    ranks = {8: np.unique(eight, return_inverse=True)[1]}
    for half in (8, 16, 32, 64, 128, 256):
        low = ranks[half]
        high = np.concatenate([low[half:], np.zeros(half, low.dtype)])
        ranks[2 * half] = np.unique(low * np.int64(len(low)) + high, return_inverse=True)[1]
    at = begin[owner] + place
    order = np.lexsort((ranks[512][at + 512], ranks[512][at]))
    owner, place, at = owner[order], place[order], at[order]
    left, right, shared = at[:-1], at[1:], np.zeros(len(at) - 1, np.int64)
    for width in (512, 256, 128, 64, 32, 16, 8):
        same = ranks[width][left + shared] == ranks[width][right + shared]
        shared += np.where(same, width, 0)
    going = np.ones(len(shared), bool)
    for _ in range(8):
        going &= data[left + shared] == data[right + shared]
        shared += going
    rest = sizes[owner] - place
    shared = np.minimum(shared, np.minimum(rest[:-1], rest[1:]))
    before = np.where(place > 0, data[at - 1].astype(np.int64), -1)
    diverse = np.concatenate([[0], np.cumsum((before[1:] != before[:-1]) | (before[1:] < 0))])
    found, stack = [], []
    for i, length in enumerate([*shared.tolist(), 0]):
        first = i
        while stack and stack[-1][0] > length:
            height, first = stack.pop()
            if diverse[i] > diverse[first]:
                found.append((height, first, i))
        if length >= min_length and (not stack or stack[-1][0] < length):
            stack.append((length, first))
    return owner, place, found


def _compare(min_length: int):
    """Function from the differing segments of a bucket to the occurrences of their maximal repeats.

    An occurrence is listed with the longest repeat that it belongs to;
    ``parent`` leads to the repeats of which that is an extension.
    """

    def run(table: pa.Table) -> pa.Table:
        doc, text_hash, start = (table[c].to_numpy() for c in ("doc", "hash", "start"))
        owner, place, found = common_prefix_intervals(table["data"].to_pylist(), min_length)
        length, group, parent = (np.zeros(len(owner), np.int64) for _ in range(3))
        for size, first, last in sorted(found):
            parent[first:last + 1], group[first:last + 1], length[first:last + 1] = group[first], size << 40 | first, size
        used = np.flatnonzero(length)
        own = owner[used]
        salt = int(table["bucket"][0].as_py()) * 0x9E3779B1
        return pa.table({"doc": doc[own], "hash": text_hash[own], "start": (start[own] + place[used]).astype(np.int32),
                         "length": length[used].astype(np.int32), "group": group[used] ^ salt,
                         "parent": np.where(parent[used] > 0, parent[used] ^ salt, 0)})

    return run


def _repeats(parts: DataFrame, sizes: list[int], min_length: int, texts: DataFrame | None) -> DataFrame:
    """Occurrences within ``parts`` (doc, hash, base, copies, data), by anchors of the first of ``sizes``.

    At the first level the segments' texts are cut from ``texts``; later levels carry them along.
    """
    found = parts.select("doc", "hash", "base", "copies", F.explode(_segment_column(F.col("data"), sizes[0], min_length, texts is None)).alias("s"))
    found = stored_table(found.select("doc", "hash", "copies", "s.a", "s.h", (F.col("base") + F.col("s.start")).alias("start"), "s.windows", "s.data"), "segments")
    one = F.min(F.struct("doc", "hash", "start", "windows", "data")).alias("one")
    counted = stored_table(found.groupBy("a", "h").agg(F.sum("copies").alias("n"), one), "segment-texts")
    again = counted.where("n > 1").select("a", "h")
    length = (F.col("windows") + min_length - 1).cast("int").alias("length")
    equal = found.join(again, ["a", "h"]).select("doc", "hash", F.col("start").cast("int"), length, F.col("h").alias("group"), F.lit(0).cast("long").alias("parent"))
    if len(sizes) == 1:
        return equal
    several = counted.groupBy("a").agg(F.count("*").alias("texts")).where("texts > 1")
    differing = counted.join(several, "a").select("a", "n", "texts", "one.*")
    if texts is not None:
        at = F.struct("start", "windows", "a", "n", "texts")
        listed = differing.groupBy("doc", "hash").agg(F.collect_list(at).alias("list"))
        cut = listed.join(texts, ["doc", "hash"]).select("doc", "hash", "data", F.explode("list").alias("s"))
        piece = F.substring("data", F.col("s.start") + 1, F.col("s.windows") + min_length - 1)
        differing = cut.select("doc", "hash", "s.*", piece.alias("data"))
    differing = stored_table(differing, "differing-segments")
    few = differing.where(F.col("texts") <= MOST_TEXTS)
    buckets = int((few.agg(F.sum(F.octet_length("data"))).first()[0] or 0) // BUCKET_BYTES) + 1
    compared = (few.select("doc", "hash", "start", "data", F.pmod(F.xxhash64("a"), F.lit(buckets)).alias("bucket"))
                .groupBy("bucket").applyInArrow(_compare(min_length), FOUND))
    many = differing.where(F.col("texts") > MOST_TEXTS)
    result = equal.unionAll(compared)
    if not many.isEmpty():
        deeper = many.select("doc", "hash", F.col("start").alias("base"), F.col("n").alias("copies"), "data")
        result = result.unionAll(_repeats(deeper, sizes[1:], min_length, None))
    return result


def repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_length: int = 400) -> DataFrame:
    """All occurrences of byte strings of ``min_length`` or more that start at two or more places.

    Columns ``doc`` (the id, or the smallest long if missing), ``hash``
    (xxhash64 of the text), ``start`` and ``length`` in UTF-8 bytes, ``group``
    (equal for occurrences of one repeat) and ``parent`` (the group of a shorter
    repeat that contains this one's occurrences, or 0). A long repeat comes in
    overlapping parts. Overlapping occurrences count; matches never cross
    documents. Rows that repeat are copies of each other. Null and shorter texts
    have no occurrences.
    """
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(-(2**63))).alias("doc"), F.xxhash64(F.col(text)).alias("hash"),
                       F.col(text).cast("binary").alias("data"))
    parts = rows.where(F.octet_length("data") >= min_length).withColumns({"base": F.lit(0), "copies": F.lit(1).cast("long")})
    sizes = [min_length * 8 // 25, min_length * 21 // 25, min_length]
    return _repeats(parts, sizes, min_length, rows)


def _cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, spans in batches:
        out = []
        for text, own in zip(texts.to_pylist(), spans.to_pylist()):
            data, kept, end, removed, n = (text or "").encode(), [], 0, 0, 0
            merged: list[list[int]] = []
            for span in sorted((s["start"], s["start"] + s["length"]) for s in own or ()):
                if merged and span[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span[1])
                else:
                    merged.append(list(span))
            for a, b in merged:
                kept.append(data[end:a])
                end, removed, n = b, removed + b - a, n + 1
            out.append({"n_bytes": len(data), "n_removed": removed, "n_spans": n, "kept": b"".join([*kept, data[end:]])})
        yield pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


@keeps_names
def without_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_length: int = 400, rest: str = "rest") -> DataFrame:
    """``docs`` with a struct column ``rest``: ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept``
    when every repeated passage is cut out of a text, at all its occurrences."""
    spans = (repeated_passages(docs, text, doc_id, min_length).select("doc", "hash", F.struct("start", "length").alias("s")).distinct()
             .groupBy(F.col("doc").alias("_rep_doc"), F.col("hash").alias("_rep_hash")).agg(F.collect_list("s").alias("_rep_spans")))
    named = docs.withColumns({"_rep_doc": F.coalesce(F.col(doc_id).cast("long"), F.lit(-(2**63))), "_rep_hash": F.xxhash64(F.col(text))})
    cut = arrow_udf(_cut, "struct<n_bytes long, n_removed long, n_spans long, kept binary>")
    joined = named.join(spans, ["_rep_doc", "_rep_hash"], "left")
    return joined.select(*(F.col(f"`{c}`") for c in docs.columns), cut(F.col(text), F.col("_rep_spans")).alias(rest))
