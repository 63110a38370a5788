"""Token files, fingerprints, vector links and licences on small made-up rows."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spendwatch.llm import licences, syncmers, token_files, vector_graph, words
from spendwatch.session import new_work_dir

WORD = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.parametrize("counts", [[0], [5], [3, 0, 1], [1, 1, 2, 3, 5, 8, 13, 21, 34], [1] * 1000 + [10**9]])
def test_codes_are_complete_and_as_short_as_allowed(counts):
    lengths = token_files.code_lengths(np.array(counts), 10)
    used = np.array(counts) > 0
    assert ((lengths > 0) == used).all() and lengths.max(initial=0) <= 10
    if used.sum() > 1:
        assert (2.0 ** -lengths[used].astype(float)).sum() == 1


def test_unlimited_codes_reach_the_plain_huffman_size():
    import heapq

    counts = np.random.default_rng(1).integers(1, 1000, 60)
    heap, total = sorted(counts.tolist()), 0
    while len(heap) > 1:
        joined = heapq.heappop(heap) + heapq.heappop(heap)
        total += joined
        heapq.heappush(heap, joined)
    assert int((counts * token_files.code_lengths(counts)).sum()) == total


def test_token_files_round_trip(spark):
    rng = random.Random(2)
    texts = [None, "", *(" ".join(rng.choices(["alpha", "Beta,", "gamma", "12", "é"], k=rng.randrange(400))) for _ in range(80))]
    texts.append("very long " * 100_000)
    rows = [(3 * i - 50, t) for i, t in enumerate(texts)]
    path = new_work_dir(spark, "test-tokens")
    shuffled = spark.createDataFrame(rng.sample(rows, len(rows)), "doc_id long, text string").repartition(5)
    token_files.write_token_files(shuffled, path, WORD, end_id=2)
    got = {r.doc_id: r for r in token_files.read_token_files(spark, path).collect()}
    start, tokenizer = 0, words.load_tokenizer(WORD)
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (got[doc_id].start, got[doc_id].n_tokens) == (start, len(ids))
        assert zlib.crc32(got[doc_id].ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_token_files_of_no_rows_and_of_rows_without_ids(spark):
    for rows in ([], [(None, "a"), (None, "a"), (None, None), (4, "b")]):
        path = new_work_dir(spark, "test-tokens")
        token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), path, WORD, end_id=2)
        got = token_files.read_token_files(spark, path).orderBy("start").collect()
        assert [r.doc_id for r in got] == [d for d, _ in rows]
        assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(n))


def test_fingerprints_follow_edits():
    rng = random.Random(3)
    for n in (3, 30, 300, 3000):
        text, other = prose(rng, n), prose(rng, n)
        own = syncmers.fingerprint(text)
        assert syncmers.likeness(own, syncmers.fingerprint(text)) == 1
        assert syncmers.likeness(own, syncmers.fingerprint(other)) < 0.2
        assert 0.2 < syncmers.likeness(own, syncmers.fingerprint(text[:len(text) // 2] + other[:len(text) // 2])) < 0.85
    moved = syncmers.fingerprint(text[:5000] + " a few words put in " + text[5000:])
    assert syncmers.likeness(own, moved) > 0.85
    assert syncmers.likeness("", "") == 1 and syncmers.likeness("", own) == 0


def test_anchors_do_not_depend_on_pieces(monkeypatch):
    data = prose(random.Random(4), 2000).encode()
    whole = syncmers.anchors(data)
    monkeypatch.setattr(syncmers, "PIECE", 1000)
    assert all((a == b).all() for a, b in zip(whole, syncmers.anchors(data)))


def test_repeated_lines_leave_room_for_other_anchors():
    rng = random.Random(6)
    text = prose(rng, 3000) + "\n" + "the same line over and over again\n" * 1000
    kept = syncmers.fingerprint(text)
    _, hashes = syncmers.anchors(text.encode())
    assert [int(kept[i:i + 8], 16) for i in range(0, len(kept), 12)] == sorted(set(hashes.tolist()))[:64]


def test_fingerprint_columns(spark):
    rng = random.Random(7)
    texts = [None, "", "x", *(prose(rng, rng.randrange(60)) for _ in range(20))]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", syncmers.fingerprints(F.col("text")).alias("f"))
    for r in rows.select("*", syncmers.likenesses(F.col("f"), F.lit(syncmers.fingerprint("x"))).alias("l")).collect():
        assert r.f == syncmers.fingerprint(r.text or "") and r.l == syncmers.likeness(r.f, syncmers.fingerprint("x"))


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(300, 16))
    x = np.concatenate([centres, *(c + rng.normal(size=(6, 16)) * 0.13 for c in centres[:150]), centres[:9] * 2, centres[:1].repeat(40, 0)])
    x = x.astype(np.float32)
    labels = [None if i % 50 == 49 else int(i % 3 == 0) for i in range(len(x))]
    odd = [(9001, None, 1), (9002, [0.0] * 16, 1), (9003, [float("nan")] * 16, 1), (9004, [None] * 16, 1), (9005, [], 1), (9006, [1.0, 0.0], 1)]
    rows = [(i, v.tolist(), y) for i, (v, y) in enumerate(zip(x, labels))] + odd
    got = vector_graph.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    same = np.array([[a is not None and a == b for b in labels] for a in labels])
    near = (unit @ unit.T >= 0.98) & same & ~np.eye(len(x), dtype=bool)
    found = {r.vec_id: r for r in got}
    assert len(got) == len(rows)
    assert all(found[i].n_links <= n for i, n in enumerate(near.sum(axis=1)))
    assert sum(found[i].n_links for i in range(len(x))) >= 0.97 * near.sum()
    assert all((r.n_links, r.component_id, r.kept) == (0, r.vec_id, True) for r in got if r.vec_id >= 9001)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_a_dense_group_is_found_whole():
    rng = np.random.default_rng(7)
    x = rng.normal(size=32) + rng.normal(size=(900, 32)) * 0.05
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    found = sum(len(a) for a, _ in vector_graph.near_pairs(x, 0.98))
    assert found >= 0.98 * ((x @ x.T >= 0.98).sum() - 900)


def test_a_group_larger_than_a_block_keeps_all_links(spark):
    rng = np.random.default_rng(8)
    x = np.ones(16) + rng.normal(size=(9000, 16)) * 0.03
    df = spark.createDataFrame([(i, v, 1) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<float>, label int")
    got = vector_graph.link_vectors(df).groupBy("n_links", "component_id").count().collect()
    assert [tuple(r) for r in got] == [(8999, 0, 9000)]


def test_groups_of_any_size_are_searched_in_the_graph(monkeypatch):
    searched, search = [], vector_graph.near_pairs
    monkeypatch.setattr(vector_graph, "near_pairs", lambda x, *a: (searched.append(len(x)), search(x, *a))[1])
    vectors = [[1.0, 0.0], [1.0, 0.01], [1.0, 0.02], [0.0, 1.0]]
    rows = {"id": [0, 1, 2, 3], "copies": [1, 1, 1, 1], "vector": vectors, "block": [0, 0, 1, 1], "low": [0] * 4, "high": [1] * 4, "blocks": [2] * 4}
    found = vector_graph._block_links(0.98)(pa.table(rows)).to_pylist()
    assert searched == [4] and found == [{"id": 0, "n": 1, "least": 0}, {"id": 1, "n": 1, "least": 0}, {"id": 2, "n": 2, "least": 0}]


@pytest.mark.parametrize("block", [1, 2, 8192])
def test_vectors_linked_through_a_larger_id_share_a_component(spark, monkeypatch, block):
    monkeypatch.setattr(vector_graph, "BLOCK", block)
    rows = [(i, [float(np.cos(a)), float(np.sin(a))], 1) for i, a in ((1, 0.0), (5, 0.17), (2, 0.34), (3, 2.0))]
    got = vector_graph.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {1: (1, 1), 5: (2, 1), 2: (1, 1), 3: (0, 3)}


def test_licence_texts_headers_and_notices(spark):
    full = "\n".join("# " + licences.SENTENCES[s].replace(" and ", "\n# and ") for s in ("mit-grant", "mit-notice", "mit-warranty"))
    bsd = [licences.SENTENCES[s] for s in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")]
    cases = [(full, ["MIT"]), ("\n".join(bsd), ["BSD-3-Clause"]), ("\n".join(bsd[:3]), ["BSD-2-Clause"]), (bsd[2] + bsd[1], []),
             ("Some words.\nReleased under the MIT License.\nmore", ["MIT"]), ("licensed   under CC BY-NC 4.0", ["CC-BY-NC-4.0"]),
             ("// SPDX-License-Identifier: Apache-2.0\nLicensed under the Apache License, Version 2.0.", ["Apache-2.0", "Apache-2.0"]),
             ("He was released under the MIT License of old.", []), ("Licensed under the MIT Licensee.", []), (None, []), ("", [])]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")
    got = {r.doc_id: [x.licence for x in r.f] for r in df.select("doc_id", licences.licences(df.text).alias("f")).collect()}
    assert got == {i: e for i, (_, e) in enumerate(cases)}


@pytest.mark.parametrize("text, expected", [
    ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0"), ("All rights reserved.", "All rights reserved"),
    ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"), ("Released under the MIT License.", "MIT"),
    ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"), ("Copyright 2020 A. Author. All rights reserved.", "All rights reserved"),
    ("This project is licensed under the MIT License - see the LICENSE file for details", "MIT"),
    ("This project is licensed under the **MIT License** \u2014 see LICENSE", "MIT"),
    *((f"# SPDX-License-Identifier: {x}-{k}", f"{x}-{k}") for k in ("only", "or-later")
      for x in ("GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-1.0", "AGPL-3.0", "GFDL-1.3")),
    ("This library is free software; you can redistribute it and/or\n * modify it under the terms of the GNU Lesser General Public\n"
     " * License as published by the Free Software Foundation; either\n * version 2.1 of the License, or (at your option) any later version.\n"
     " *\n * This library is distributed in the hope that it will be useful,\n * but WITHOUT ANY WARRANTY; without even the implied warranty of\n"
     " * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.", "LGPL-2.1-or-later"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
     "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.", "AGPL-3.0-or-later")])
def test_common_notices_are_recognised(text, expected):
    assert [x["licence"] for x in licences.find_licences(text)] == [expected]
