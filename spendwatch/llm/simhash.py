"""Near-duplicate documents by 64-bit SimHash and anchor-point covering.

A document's fingerprint is the bitwise majority over the hashes of its word
shingles. To find all fingerprints that differ in few bits without comparing
all pairs, the words of a perfect covering code serve as anchors: two blocks of
23 bits each carry the binary Golay code, whose words lie within 3 bits of
every 23-bit string. Each fingerprint has one home anchor (radius 3 in each
block) and is copied to every anchor within 3 bits a block plus the distance
threshold. Two fingerprints within the threshold always meet at the home anchor
of either, where their whole 64 bits are compared.

Only distinct fingerprints are compared, so large groups of copies cost one row.
All tables here grow with the corpus, so joins ask for a merge: the driver never
holds one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from spendwatch.llm.components import connected_components
from spendwatch.llm.storage import keeps_names, stored_table

#: Generator polynomial of the binary Golay code (length 23, 2^12 words, radius 3).
GOLAY = 0b110001110101
BLOCK, RADIUS, CHECK_BITS = 23, 3, 11
HASH_SEED = 42


def fingerprint(text: bytes, words: int = 3) -> int:
    """Majority bits of the shingle hashes of one text; 0 for a text without words."""
    w = text.lower().split()
    if not w:
        return 0
    shingles = map(b" ".join, zip(*(w[i:] for i in range(words)))) if len(w) >= words else [b" ".join(w)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        part = hashes[i:i + 65536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, words: int = 3) -> Column:
    """Column of fingerprints as signed 64-bit integers; null and wordless texts give 0."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            prints = [fingerprint(t.as_buffer().to_pybytes(), words) if t.is_valid else 0 for t in batch]
            yield pa.array(np.array(prints, dtype=np.uint64).view(np.int64))

    return arrow_udf(run, "long")(text)


def _syndrome(word: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word modulo the generator polynomial."""
    rest = word.copy()
    for bit in range(BLOCK - 1, CHECK_BITS - 1, -1):
        rest ^= np.where(rest >> bit & 1, GOLAY << (bit - CHECK_BITS), 0)
    return rest


@cache
def _patterns(extra: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bit patterns leading from a word to the code words ``extra`` bits beyond the radius.

    Patterns are sorted by the syndrome they cancel; the other two arrays give,
    for each syndrome, where its patterns begin and how many there are.
    """
    weights = range(RADIUS + 1) if extra == 0 else [RADIUS + extra]
    found = np.array([sum(1 << b for b in bits) for w in weights for bits in combinations(range(BLOCK), w)], dtype=np.int64)
    syndrome = _syndrome(found)
    order = np.argsort(syndrome, kind="stable")
    counts = np.bincount(syndrome, minlength=1 << CHECK_BITS)
    return found[order], np.concatenate([[0], np.cumsum(counts)[:-1]]), counts


def _code_words(owner: np.ndarray, block: np.ndarray, extra: int) -> tuple[np.ndarray, np.ndarray]:
    """For each block value, its owner's index repeated and the code words at that distance class."""
    patterns, first, counts = _patterns(extra)
    s = _syndrome(block)
    n = counts[s]
    at = np.repeat(first[s], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return np.repeat(owner, n), np.repeat(block, n) ^ patterns[at]


def anchors_of(prints: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of each fingerprint and one anchor, for all anchors within reach.

    With ``threshold`` 0 that is the home anchor alone.
    """
    mask = (1 << BLOCK) - 1
    low, high = (prints & mask).astype(np.int64), (prints >> BLOCK & mask).astype(np.int64)
    owners, anchors = [], []
    for first in range(threshold + 1):
        owner, left = _code_words(np.arange(len(prints)), low, first)
        for second in range(threshold + 1 - first):
            at, right = _code_words(np.arange(len(owner)), high[owner], second)
            owners.append(owner[at])
            anchors.append(left[at] << BLOCK | right)
    return np.concatenate(owners), np.concatenate(anchors)


def _anchor_column(prints: Column, threshold: int) -> Column:
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = batch.to_numpy(zero_copy_only=False).astype(np.int64)
            owner, anchor = anchors_of(values, threshold)
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(values)))])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(anchor[np.argsort(owner, kind="stable")]))

    return arrow_udf(run, "array<long>")(prints)


def near_fingerprints(prints: DataFrame, threshold: int = 2) -> DataFrame:
    """Pairs (``a`` < ``b``) of the distinct values of the single long column that differ in at most ``threshold`` bits."""
    name = prints.columns[0]
    distinct = prints.where(F.col(name).isNotNull()).select(F.col(name).alias("a")).distinct()
    home = distinct.select("a", F.explode(_anchor_column(F.col("a"), 0)).alias("anchor"))
    reach = distinct.select(F.col("a").alias("b"), F.explode(_anchor_column(F.col("a"), threshold)).alias("anchor"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= threshold
    return home.join(reach.hint("merge"), (home.anchor == reach.anchor) & (F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def group_near_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = 3, threshold: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash``, ``fingerprint`` (long), ``component_id``, ``root``.

    ``root`` is the group's smallest fingerprint; ``component_id`` is the smallest document id reachable over links between
    fingerprints that differ in at most ``threshold`` bits. Null ids never
    become a component's id unless it has no other. Repeated rows stay
    repeated. ``text_hash`` (xxhash64 of the text) tells rows of one id apart.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("text_hash"),
                       fingerprints(F.col(text), words).alias("fingerprint"))
    rows = stored_table(rows, "fingerprints")
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    reached = connected_components(near_fingerprints(rows.select("fingerprint"), threshold))
    rooted = (distinct.join(reached.hint("merge"), distinct.fingerprint == reached.node, "left")
              .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("root")))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    ids = rooted.join(named.hint("merge"), "root").select("fingerprint", "component_id", "root")
    return rows.join(ids.hint("merge"), "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id", "root")


@keeps_names
def keep_one_of_each(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = 3, threshold: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near copies: that with the smallest id.

    Of rows with one id, that with the smallest text hash stays; of rows equal
    in both, any one.
    """
    groups = group_near_copies(docs, text, doc_id, words, threshold)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first")
    keep = groups.groupBy("root").agg(first).select("first.doc_id", "first.text_hash")
    keep = keep.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("_sim_doc"), F.col("text_hash").alias("_sim_text"))
    named = docs.withColumns({"_sim_doc": F.coalesce(F.col(doc_id), F.lit(-(2**63))), "_sim_text": F.xxhash64(F.col(text))})
    return (named.join(keep.hint("merge"), ["_sim_doc", "_sim_text"], "left_semi").dropDuplicates(["_sim_doc", "_sim_text"])
            .drop("_sim_doc", "_sim_text"))
