"""Periodic runs and whitening against plain definitions."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendwatch.llm import periodic, whitening


def plain_runs(words: list[int], min_words: int, min_periods: int) -> list[tuple[int, int, int]]:
    """Runs by trying every period at every place."""
    n, found = len(words), set()
    for p in range(1, n // min_periods + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            own = words[i:j + p]
            if j > i and len(own) >= max(min_words, min_periods * p) and not any(own[:-q] == own[q:] for q in range(1, p)):
                found.add((i, len(own), p))
            i = max(i + 1, j)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_those_found_by_trying_every_period():
    rng = random.Random(3)
    for _ in range(1500):
        words, periods = [], rng.choice([3, 4, 5])
        while len(words) < rng.randrange(70):
            unit = rng.choices(range(1, rng.randrange(2, 5)), k=rng.randrange(1, 7))
            words += (unit * rng.randrange(1, 8))[:rng.randrange(1, 40)]
        found = periodic.periodic_runs(np.array(words, np.int64), 6, periods)
        assert [tuple(r) for r in found.tolist()] == plain_runs(words, 6, periods)


def test_runs_of_fewer_than_three_periods_are_refused():
    with pytest.raises(ValueError):
        periodic.periodic_runs(np.ones(9, np.int64), 6, 2)


def test_texts_collapse_to_one_period(spark):
    texts = {1: None, 2: "", 3: " \n\t ", 4: "say it no no no no no no now", 5: "a b " * 300_000, 6: "x y x y x y x", 7: "a b " * 300_000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r.doc_id: r.found for r in docs.select("doc_id", periodic.collapse_runs(F.col("text")).alias("found")).collect()}
    assert [rows[i].collapsed for i in (1, 2, 3)] == [""] * 3 and not rows[1].runs
    assert rows[4].collapsed == "say it no now" and [tuple(r) for r in rows[4].runs] == [(1, 6, 1)]
    assert rows[5] == rows[7] and rows[5].collapsed == "a b" and [tuple(r) for r in rows[5].runs] == [(0, 600_000, 2)]
    assert rows[6].collapsed == "x y x y x y x"


def test_neighbouring_texts_do_not_make_a_run(spark):
    docs = spark.createDataFrame([(i, "no no no") for i in range(50)], "doc_id long, text string").coalesce(1)
    assert docs.select(periodic.collapse_runs(F.col("text")).alias("found")).where(F.size("found.runs") > 0).isEmpty()


@pytest.mark.parametrize("values", [[2.0], [5, 5, 5, 5], [9, 4, 4, 1, 0, 0], list(np.logspace(0, -10, 40)), list(range(1, 65))])
def test_components_are_the_eigenvectors(values):
    rng = np.random.default_rng(len(values))
    q, _ = np.linalg.qr(rng.standard_normal((len(values), len(values))))
    matrix = q * np.array(values, float) @ q.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.components(matrix)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-12 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12 * max(values))


def test_whitened_vectors_are_uncorrelated_far_from_the_origin(spark):
    rng = np.random.default_rng(4)
    x = np.round(rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)) * 20).astype(int) + 10**9
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, v array<long>").repartition(5)
    fitted = whitening.fit_whitening(table, "v", most=4)
    assert fitted.moments.n == 300 and (fitted.moments.sums == x.sum(axis=0)).all()
    rows = np.array([r[0] for r in table.orderBy("vec_id").select(fitted.whitened(F.col("v"))).collect()])
    assert np.abs(np.cov(rows.T, bias=True) - np.eye(4)).max() < 1e-9
    assert fitted.identity_error(table.select("v")) < 1e-9
    assert np.allclose(fitted.values, np.sort(np.linalg.eigvalsh(np.cov(x.T - 1e9, bias=True)))[::-1][:4])


def test_unusable_vectors_are_left_out(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, [3.0, 1.0]),
            (6, [3.0, 1.0]), (7, []), (8, [1.0, 2.0, 3.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(r.vec_id for r in whitening.usable_vectors(table).collect()) == [1, 6, 6]
    fitted = whitening.fit_whitening(whitening.usable_vectors(table))
    assert fitted.moments.n == 3 and fitted.matrix.shape == (2, 1)


def test_tables_without_spread_have_no_components(spark):
    for rows in ([], [(1, [2.0, 2.0]), (2, [2.0, 2.0])]):
        table = whitening.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
        fitted = whitening.fit_whitening(table)
        assert fitted.matrix.shape[1] == 0
        assert table.select(fitted.whitened(F.col("embedding"))).count() == len(rows)
