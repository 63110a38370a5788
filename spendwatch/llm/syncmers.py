"""Document fingerprints from closed syncmers.

A byte k-mer is a closed syncmer when the smallest of its inner substrings lies
at one of its ends. That depends on the k-mer alone, not on its surroundings,
so an edit disturbs only the anchors that overlap it. A fingerprint keeps the
anchors with the smallest hashes and where they stand; two fingerprints are
compared by the anchors they share at consistent positions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

INNER = 4
WINDOW = 8
K = INNER + WINDOW
ANCHORS = 64
SHORT = 256
PIECE = 1 << 20
#: Positions are kept in units of this many bytes, modulo 2^16.
STEP = 16
DIGITS = 12


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) ^ (x >> np.uint64(32))


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Positions and 32-bit hashes of all closed syncmers.

    The text is preceded by zero bytes, so that its first bytes are in anchors
    too. Texts shorter than ``SHORT`` bytes would have few, and keep every
    k-mer. Long texts are scanned piece by piece, with the same result.
    """
    padded, places, hashes = bytes(K - 1) + data, [], []
    for start in range(0, max(len(data), 1), PIECE):
        inner = np.frombuffer(padded[start:start + PIECE + K - 1], np.uint8).astype(np.uint64)
        for width in (1, 2):
            inner = inner[:-width] | inner[width:] << np.uint64(8 * width)
        inner = _mixed(inner)
        least = inner
        for width in (1, 2, 4):
            least = np.minimum(least[:-width], least[width:])
        least = np.minimum(least[:-1], inner[WINDOW:])
        at = np.flatnonzero((least == inner[:-WINDOW]) | (least == inner[WINDOW:]) | (len(data) < SHORT))
        parts = inner[at] ^ _mixed(inner[at + INNER] + np.uint64(1)) ^ _mixed(inner[at + WINDOW] + np.uint64(2))
        places.append(at + start)
        hashes.append((_mixed(parts) >> np.uint64(32)).astype(np.uint32))
    return np.concatenate(places), np.concatenate(hashes)


def fingerprint(text: str) -> str:
    """Hexadecimal fingerprint: for each kept anchor eight digits of hash and four of position, by hash.

    The different anchors with the smallest hashes are kept, each where it stands first.
    An empty text has an empty fingerprint.
    """
    if not text:
        return ""
    at, hashes = anchors(text.encode())
    kept = hashes.astype(np.uint64) << np.uint64(16) | (at // STEP % 65536).astype(np.uint64)
    most, first = 4 * ANCHORS, []
    while len(first) < ANCHORS:
        least = np.sort(np.partition(kept, most)[:most] if len(kept) > most else kept)
        _, first = np.unique(least >> np.uint64(16), return_index=True)
        if len(least) == len(kept):
            break
        most *= 16
    return "".join([f"{x:012x}" for x in least[first[:ANCHORS]].tolist()])


def likeness(one: str, other: str) -> float:
    """Estimated share (0 to 1) of anchors that two texts have in common at consistent positions.

    Equal fingerprints give 1, an empty one and another give 0. A shared anchor
    counts when the next or previous shared anchor has moved by the same distance.
    """
    if one == other:
        return 1.0
    a, b = ({f[i:i + 8]: int(f[i + 8:i + DIGITS], 16) for i in range(0, len(f), DIGITS)} for f in (one, other))
    if not a or not b:
        return 0.0
    union = sorted(a.keys() | b.keys())
    if max(len(a), len(b)) >= ANCHORS:
        union = union[:ANCHORS]
    moved = [d for _, d in sorted((a[h], (a[h] - b[h]) % 65536) for h in union if h in a and h in b)]
    near = [min((x - y) % 65536, (y - x) % 65536) <= 1 for x, y in zip(moved, moved[1:])]
    shared = sum(x or y for x, y in zip([False, *near], [*near, False])) if len(moved) > 1 else len(moved)
    return 2 * shared / (len(union) + shared)


def fingerprints(text: Column) -> Column:
    """Column of fingerprints; a null text counts as empty."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([fingerprint(t or "") for t in batch.to_pylist()], pa.string())

    return arrow_udf(run, "string")(text)


def likenesses(one: Column, other: Column) -> Column:
    """Column of the likeness of two fingerprints."""

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for a, b in batches:
            yield pa.array(map(likeness, a.to_pylist(), b.to_pylist()), pa.float64())

    return arrow_udf(run, "double")(one, other)
