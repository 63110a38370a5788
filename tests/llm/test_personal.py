"""Personal data: plain patterns, labelers and the classifier trained from their votes. All data in the texts is made up."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from spendwatch.llm import personal

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def right(kind: str, found: str) -> bool:
    digits = [int(d) for d in re.sub("[^0-9]", "", found)]
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        doubled = sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
        return 14 <= len(digits) <= 19 and (doubled + sum(digits[::-2])) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    found = [(m.start(), i, kind, m.end()) for i, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text) if right(kind, m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_sure_spans_equal_the_plain_patterns():
    rng = random.Random(5)
    parts = ["a", "@", ".", "x.y", "@b.c", "1", "23", "255", "256", ".", " ", "-", "+", "(", ")", "4111111111111111", "+1 (555) 555-0100",
             "127.0.0.1", "::1", "é", "\n", "0", "%", "/", "4111 1111 1111 1111", "a@b", "00", "378282246310005"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(15)))
        assert personal.sure_spans(text) == plain_spans(text)


def test_loose_patterns_find_other_forms():
    text = "write to jo (at) mail (dot) example.com, call (555) 123-4567, host fe80::1ff:fe23:4567:890a, card 120 4111111111111111 33"
    assert [text[s["start"]:s["end"]] for s in personal.propose(text)] == [
        "jo (at) mail (dot) example.com", "(555) 123-4567", "fe80::1ff:fe23:4567:890a", "4111111111111111"]


def test_reliabilities_recover_hidden_labels():
    rng = np.random.default_rng(1)
    truth = rng.random(20_000) < 0.4
    said = [np.where(rng.random(len(truth)) < good, truth, ~truth) for good in (0.9, 0.8, 0.75)]
    votes, at, counts = np.unique(["".join("ny"[int(s)] for s in row) for row in zip(*said)], return_inverse=True, return_counts=True)
    believed = personal.reliabilities(votes.tolist(), counts.astype(float))
    for i, p in enumerate(believed):
        assert abs(p - truth[at == i].mean()) < 0.05


def test_additions_follow_the_votes_and_sure_spans_stay(spark):
    rng = random.Random(2)

    def card(ok: bool) -> str:
        stem = "4" + "".join(rng.choices("0123456789", k=14))
        digits = [d for d in "0123456789" if personal.passes_luhn(stem + d) == ok]
        return stem + digits[0] if ok else "9" + stem[1:] + digits[0]

    texts = [f"number 17 {card(True)} 12 end" for _ in range(80)] + [f"number {card(False)} end" for _ in range(200)]
    texts += [None, "", "mail a@b.example now", "mail a@b.example now"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    spans = docs.select("doc_id", "text", personal.proposals(F.col("text")).alias("spans"))
    rows = spans.select("doc_id", personal.train(spans).accepted(F.col("spans")).alias("s")).orderBy("doc_id").collect()
    assert np.mean([len(r.s) for r in rows[:80]]) > 0.95
    assert sum(len(r.s) for r in rows[80:280] if not all(s.sure for s in r.s)) == 0
    assert [len(r.s) for r in rows[280:]] == [0, 0, 1, 1]


def test_a_corpus_without_proposals(spark):
    docs = spark.createDataFrame([(1, "nothing here")], "doc_id long, text string")
    for rows in (docs, docs.limit(0)):
        spans = rows.select(personal.proposals(F.col("text")).alias("spans"))
        assert [len(r[0]) for r in spans.select(personal.train(spans).accepted(F.col("spans"))).collect()] == [0] * rows.count()
