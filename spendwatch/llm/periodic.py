"""Periodic runs: stretches of a text that repeat the same few words again and again.

Runs are found with a dictionary of basic factors. For every length that is a
power of two, each stretch of that many words gets a number, equal ones the same
(a pair of numbers of half the length makes the next). Where a stretch occurs
again within its own length, that distance is a possible period: a stretch at
least a period long recurs exactly at the smallest period of the run around it,
so its occurrences form an arithmetic progression. Neighbouring stretches whose
progressions have the same distance make up one run, which they cover from its
first word to its last. Distances beyond a stretch's length are left to the next
length, and those of half of it or less belong to the one before, so each run is
found once.

Stretches that occur only once are dropped at once, because nothing longer that
begins with them can recur. On ordinary text little is left after a few lengths.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

#: Words whose texts are searched together.
TOGETHER = 1 << 19
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
REPORT = "struct<runs array<struct<start long, length long, period long>>, collapsed string>"


def periodic_runs(words: np.ndarray, min_words: int = 6, min_periods: int = 4) -> np.ndarray:
    """Rows (start, length, period) of the maximal runs of at least ``min_words`` words and ``min_periods`` periods.

    ``words`` holds a positive number for each distinct word; 0 separates texts. ``min_periods`` is 3 or more: shorter
    runs need not hold a whole stretch twice.
    """
    if min_periods < 3:
        raise ValueError("runs of fewer than three periods are not searched")
    names, size, found = words.astype(np.int64), 1, []
    at = np.flatnonzero(names)
    while len(at):
        order = np.argsort(names[at], kind="stable")
        own, place = names[at][order], at[order]
        again = own[1:] == own[:-1]
        ahead = np.zeros(len(words) + 1, np.int64)
        ahead[place[:-1][again]] = (place[1:] - place[:-1])[again]
        period = np.where((ahead <= size) & (2 * ahead > size), ahead, 0)
        edge = np.flatnonzero(np.diff(period, prepend=0))
        if len(edge):
            begin, end, step = edge[:-1], edge[1:], period[edge[:-1]]
            length = end - begin - 1 + size + step
            good = (step > 0) & (length >= np.maximum(min_words, min_periods * step))
            found.append(np.stack([begin, length, step], axis=1)[good])
        fresh = np.append(True, ~again)
        repeated = ~(fresh & np.append(fresh[1:], True))
        names[at] = 0
        names[place[repeated]] = np.cumsum(fresh)[repeated]
        at = np.flatnonzero(names[:-size])
        at = at[names[at + size] > 0]
        pairs = names[at] * (len(words) + 1) + names[at + size]
        names[:] = 0
        names[at] = pairs
        size *= 2
    runs = np.concatenate([*found, np.zeros((0, 3), np.int64)])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _report(words: list[bytes], runs: np.ndarray) -> dict:
    kept = words
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        kept = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return {"runs": [{"start": s, "length": n, "period": p} for s, n, p in runs.tolist()], "collapsed": b" ".join(kept).decode()}


def collapse_runs(text: Column, min_words: int = 6, min_periods: int = 4) -> Column:
    """Struct of each text's periodic ``runs`` and the ``collapsed`` text, in which only their first period is left.

    Words are what stands between ASCII white space; in the collapsed text one space joins them. A run has the
    smallest period that fits it and reaches as far as that period holds; runs are in order of start, then period.
    A word goes when any run holds it after that run's first period. Null and empty texts have no runs and collapse
    to an empty text. Texts are searched whole.
    """
    kind = pa.struct([("runs", pa.list_(RUN)), ("collapsed", pa.string())])

    def search(texts: list[list[bytes]]) -> list[dict]:
        number, flat, begins = count(1), [], []
        for words in texts:
            begins.append(len(flat))
            own: dict[bytes, int] = defaultdict(number.__next__)
            flat += map(own.__getitem__, words)
            flat.append(0)
        runs = periodic_runs(np.array(flat, np.int64), min_words, min_periods)
        ends = np.searchsorted(runs[:, 0], np.array([*begins, len(flat)]))
        return [_report(words, runs[a:b] - [begin, 0, 0]) for words, begin, a, b in zip(texts, begins, ends, ends[1:])]

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out, texts, size = [], [], 0
            for text in batch:
                texts.append((text.as_py() or "").encode().split())
                size += len(texts[-1])
                if size >= TOGETHER:
                    out += search(texts)
                    texts, size = [], 0
            yield pa.array(out + search(texts), kind)

    return arrow_udf(run, REPORT)(text)
