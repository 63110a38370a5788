"""Repeated passages against a plain search over all windows."""

import random
from collections import Counter

import pytest

from spendwatch.llm import repeats


def plain(texts, length):
    """Bytes removed, runs and what is kept, for each text."""
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield len(t), sum(gone), runs, bytes(b for b, g in zip(t, gone) if not g)


def made_up(rng, n, length):
    """Made-up texts with shared passages around the length limit, near copies, copies and loops."""
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randrange(1, 7)))
    prose = lambda size: " ".join(word() for _ in range(size))[:size]
    passages = [prose(length + d) for d in (-1, 0, 1, 30, 300)]
    texts = [None, "", "ab" * length, "x" * (2 * length), prose(length - 1)]
    for _ in range(n):
        parts = [prose(rng.randrange(3 * length)), rng.choice(passages), prose(rng.randrange(length))]
        texts.append("".join(rng.sample(parts, rng.randrange(1, 4))))
    for t in texts[5:12]:
        at = rng.randrange(len(t) + 1)
        texts += [t[:at] + "!" + t[at:], t]
    return texts


def check(spark, texts, length):
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, start string")
    got = {r.doc_id: tuple(r.rest) for r in repeats.without_repeats(df, min_length=length).collect()}
    expected = dict(enumerate(plain([(t or "").encode() for t in texts], length)))
    assert {i: got[i] for i in expected} == expected and len(got) == len(rows)


@pytest.mark.parametrize("seed", [1, 2])
def test_removed_bytes_equal_the_plain_search(spark, seed):
    check(spark, made_up(random.Random(seed), 40, 50), 50)


def test_full_length_windows(spark):
    check(spark, made_up(random.Random(3), 12, 400), 400)


def test_anchors_with_many_texts_are_split(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MOST_TEXTS", 3)
    check(spark, made_up(random.Random(4), 40, 50), 50)


def test_every_window_is_in_one_segment():
    for t in made_up(random.Random(5), 20, 50):
        expected = {(s, w) for a, h, start, windows in repeats.segments((t or "").encode(), 16, 50) for s, w in zip(start, windows)}
        assert sum(w for _, w in expected) == max(len((t or "").encode()) - 49, 0)


def test_intervals_are_maximal_repeats_with_all_occurrences():
    rng = random.Random(6)
    texts = [t.encode() for t in made_up(rng, 8, 20) if t]
    texts = [t[:600] for t in texts]
    owner, place, found = repeats.common_prefix_intervals(texts, 20)
    groups = {}
    for length, first, last in found:
        members = {(int(owner[i]), int(place[i])) for i in range(first, last + 1)}
        strings = {texts[o][p:p + length] for o, p in members}
        assert len(strings) == 1 and len(members) == last - first + 1
        groups[strings.pop()] = members
    for string, members in groups.items():
        everywhere = {(o, p) for o, t in enumerate(texts) for p in range(len(t)) if t.startswith(string, p)}
        assert members == everywhere
        assert len({texts[o][p - 1] if p else (o, p) for o, p in members}) > 1
        assert len({texts[o][p + len(string)] if p + len(string) < len(texts[o]) else (o, p) for o, p in members}) > 1


def test_tables_without_rows_or_repeats(spark):
    df = spark.createDataFrame([(1, "a" * 30), (None, None)], "doc_id long, text string")
    assert repeats.repeated_passages(df).count() == 0
    assert repeats.without_repeats(df.limit(0)).count() == 0
