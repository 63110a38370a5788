"""Line dedup, SimHash groups, mixing and toxicity against plain Python versions of their definitions."""

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from spendwatch.llm import components, lines, mixing, simhash, toxicity

SPACE = " \t\n\x0b\f\r"


def random_texts(seed, n=60):
    """Made-up documents: shared and own lines, odd white space, empty and missing texts, copies."""
    rng = random.Random(seed)
    shared = ["This line is shared by many documents", "  THIS line is shared by many documents\t", "short line",
              "Ümläut ÄÖÜ line that is long enough", "ümläut Äöü line that is long enough", ""]
    texts = [None, "", "\n", "one", "x" * 5000 + "\n" + shared[0]]
    while len(texts) < n:
        own = [f"own line {rng.randrange(10**6)} with some words" for _ in range(rng.randrange(4))]
        texts.append("\n".join(rng.sample(own + rng.choices(shared, k=3), k=len(own) + rng.randrange(4))))
    return texts + texts[10:14]


def lower_ascii(s):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in s)


def test_common_lines_equal_the_plain_definition(spark):
    docs = [(i, t) for i, t in enumerate(random_texts(1))] + [(7, "This line is shared by many documents\nseven again")]
    held = defaultdict(set)
    for i, t in docs:
        for line in (t or "").split("\n"):
            held[lower_ascii(line.strip(SPACE))].add(i)
    expected = Counter()
    for i, t in docs:
        all_lines = (t or "").split("\n")
        keys = [lower_ascii(x.strip(SPACE)) for x in all_lines]
        kept = [x for x, k in zip(all_lines, keys) if len(k) < 20 or len(held[k]) < 3 or i == max(held[k])]
        expected[i, "\n".join(kept), len(all_lines), len(all_lines) - len(kept), "extra"] += 1
    df = spark.createDataFrame([(i, t, "extra") for i, t in docs], "doc_id long, text string, `_h1` string")
    got = lines.drop_common_lines(df).selectExpr("doc_id", "text", "line_report.n_lines", "line_report.n_dropped", "_h1")
    assert Counter(tuple(r) for r in got.collect()) == expected


def test_common_lines_without_ids_and_without_rows(spark):
    line = "the very same line in all of them"
    df = spark.createDataFrame([(None, line), (None, line), (1, line), (2, line)], "doc_id long, text string")
    kept = lines.drop_common_lines(df)
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter({(None, ""): 2, (1, ""): 1, (2, line): 1})
    assert lines.drop_common_lines(df.limit(0)).count() == 0


def plain_fingerprint(text):
    words = [w for w in lower_ascii(text or "").translate(str.maketrans(SPACE, " " * 6)).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, threshold):
    """Smallest index reachable from each index over links of few differing bits."""
    group = list(range(len(prints)))
    for a, b in itertools.combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= threshold:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    return group


def test_fingerprints_equal_the_plain_definition(spark):
    texts = [None, "", " \n", "Two words", "ÄÖ\x85ü\xa0x y z a b", "a b c a b c a b c", *random_texts(2)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.f % 2**64 for r in df.select("doc_id", simhash.fingerprints(df.text).alias("f")).collect()}
    assert got == {i: plain_fingerprint(t) for i, t in enumerate(texts)}


def test_anchor_covering_finds_every_near_pair(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(60)]
    prints = base + [b ^ sum(1 << i for i in rng.sample(range(64), k)) for b in base for k in (1, 2, 3, 4)]
    prints = sorted({p - 2**64 if p >= 2**63 else p for p in [0, 1, 2**64 - 1, *prints]})
    df = spark.createDataFrame([(p,) for p in prints] + [(None,), (prints[0],)], "f long")
    expected = {(a, b) for a, b in itertools.combinations(prints, 2) if ((a ^ b) % 2**64).bit_count() <= 2}
    found = [tuple(r) for r in simhash.near_fingerprints(df).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_near_copies_group_and_one_stays(spark):
    texts = random_texts(4)
    rows = [(i, t, "e") for i, t in enumerate(texts)] + [(3, texts[3], "e"), (None, texts[20], "e")]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    expected = plain_groups([plain_fingerprint(t) for _, t, _ in rows[:len(texts)]], 2)
    got = simhash.group_near_copies(df).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.component_id) for r in got if r.doc_id is not None} == set(enumerate(expected))
    kept = simhash.keep_one_of_each(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected))


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, 1000 + i) for i in range(200)] + [(7, 7), (None, 3), (9, 8), (8, 9)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {i: 100 for i in range(101, 161)} | {1000 + i: 5 for i in range(200)} | {9: 8}
    assert components.connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def joins_in(df):
    return set(re.findall(r"(Broadcast|SortMerge)\w*Join", df._jdf.queryExecution().executedPlan().toString()))


def test_groups_and_components_are_joined_without_the_driver(spark):
    docs = spark.createDataFrame(enumerate(random_texts(5)), "doc_id long, text string")
    links = spark.createDataFrame([(2, 1), (3, 1)], "a long, b long")
    assert joins_in(simhash.group_near_copies(docs)) == {"SortMerge"}
    assert joins_in(simhash.keep_one_of_each(docs)) == {"SortMerge"}
    assert joins_in(simhash.near_fingerprints(docs.select("doc_id"))) == {"SortMerge"}
    assert joins_in(components._large_star(links)) == joins_in(components._small_star(links)) == {"SortMerge"}


@pytest.mark.parametrize("blocks, weights", [
    *(({"a": 900, "b": 250, "c": 40, "d": 7}, w) for w in ({"a": 0.5, "b": 0.3, "c": 0.2}, {"a": 1, "b": 1}, {"a": 0.9, "b": 0.07, "c": 0.03})),
    *(({"a": 3000, **{f"s{i}": 40 + i % 7 for i in range(n)}}, {"a": 0.333, **{f"s{i}": 0.667 / n for i in range(n)}}) for n in (19, 199, 1200))])
def test_schedule_keeps_every_source_within_one_block(blocks, weights):
    slots = mixing.schedule(blocks, weights)
    assert {s: len(own) for s, own in slots.items()} == blocks
    order = [s for _, s in sorted((slot, s) for s, own in slots.items() for slot in own)]
    assert sorted(x for own in slots.values() for x in own) == list(range(len(order)))
    left, start = Counter(blocks), 0
    while start < len(order):
        active = {s: weights[s] for s in left if weights.get(s, 0) > 0} or dict(left)
        total, count = sum(active.values()), Counter()
        for t, s in enumerate(order[start:], 1):
            count[s] += 1
            if len(active) < 10 or t % 7 == 0 or count[s] == left[s]:
                assert all(abs(count[x] - w / total * t) < 1 + 1e-9 for x, w in active.items())
            if count[s] == left[s]:
                break
        start, left = start + t, +(left - count)


def test_mix_keeps_all_rows_in_blocks_of_their_source(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["a", "a", "a", "b", None]), "x" * rng.randrange(300)) for i in range(400)]
    rows += [(1, "a", "same"), (1, "a", "same"), (None, "b", None), (9, "c", "y" * 5000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("slot", df_lit("kept"))
    mixed = mixing.interleave(df, {"a": 0.5, "b": 0.5}, block_chars=1000, buckets=8)
    got = mixed.collect()
    assert Counter((r.doc_id, r.source, r.text) for r in got) == Counter(rows) and {r["slot"] for r in got} == {"kept"}
    owner = {}
    for r in got:
        assert 0 <= r.mix.offset < 1000 and owner.setdefault(r.mix.slot, (r.source, r.mix.block)) == (r.source, r.mix.block)
    assert mixing.interleave(df.limit(0)).count() == 0


def df_lit(value):
    from pyspark.sql import functions as F

    return F.lit(value)


def toxic_corpus(rng, n):
    """Made-up labelled documents: a few mild insults mark the toxic ones."""
    common, bad = [f"word{i}" for i in range(300)], ["dunderhead", "nincompoop", "blockhead"]
    for i in range(n):
        sentences = [" ".join(rng.choices(common, k=8)) for _ in range(rng.randrange(1, 8))]
        if toxic := i % 4 == 0:
            at = rng.randrange(len(sentences))
            sentences[at] += " " + rng.choice(bad) + rng.choice(["", "s", "ish"])
        yield i, ". ".join(sentences) + ".", int(toxic)


def test_toxicity_learns_from_document_labels_and_finds_the_sentence(spark):
    rows = list(toxic_corpus(random.Random(6), 900))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows[:600]] + [(None, 1), (601, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scored = docs.select("doc_id", toxicity.toxicity(docs.text, model).alias("t")).where("doc_id >= 600").collect()
    right = [(r.t.score >= 0.5) == (r.doc_id % 4 == 0) for r in scored]
    assert np.mean(right) > 0.97
    named = [s.text for r in scored if r.doc_id % 4 == 0 for s in r.t.sentences]
    assert named and np.mean([any(b in s for b in ("dunderhead", "nincompoop", "blockhead")) for s in named]) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("...",), ("word1 " * 100_000,)], "text string")
    assert all(0 <= r.s < 0.5 for r in odd.select(toxicity.toxicity(odd.text, model)["score"].alias("s")).collect())


def test_toxicity_without_labels_scores_nothing_toxic(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert docs.select(toxicity.toxicity(docs.text, model)["score"]).first()[0] < 0.5


