"""Bucketed ordered scans and the as-of join equal their plain definitions."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from spendwatch.operators import scan
from spendwatch.operators.asof import asof_join
from spendwatch.operators.scan import carry_scan, global_row_number, number_bucket

from helpers import assert_same, rows_of


def _random_rows(n: int, keys: int, seed: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        k = 1 if rnd.random() < 0.4 else rnd.randint(2, keys)  # one hot key
        v = rnd.choice([None, None, rnd.randint(0, 100)])
        rows.append((k, i * 3 + rnd.randint(0, 2), v))
    return rows


def test_carry_scan_last_matches_window(spark):
    df = spark.createDataFrame(_random_rows(400, 6, 1), "k long, o long, v long")
    expected = df.withColumn(
        "v", F.last("v", ignorenulls=True).over(
            Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, 0)))
    for width in (1, 7, 50, 10_000):
        b = df.withColumn("b", number_bucket("o", width))
        got = carry_scan(b, ["k"], "b", ["o"], ["v"], how="last").drop("b")
        assert_same(rows_of(got.select("k", "o", "v")), rows_of(expected.select("k", "o", "v")))


def test_only_busy_keys_are_split(spark, monkeypatch):
    """The null key counts as a key; 30 rows make one busy here."""
    rows = [(None if k == 2 else k, o, v) for k, o, v in _random_rows(400, 30, 5)] + [(None, 10_000 + i, None) for i in range(40)]
    df = spark.createDataFrame(rows, "k long, o long, v long")
    bucketed = df.withColumn("b", number_bucket("o", 50))
    for how, f in (("last", lambda c: F.last(c, ignorenulls=True)), ("max", F.max)):
        for current in (True, False):
            expected = df.withColumn("v", f("v").over(
                Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, 0 if current else -1)))
            for busy in (0, 30, 100_000):
                monkeypatch.setattr(scan, "BUSY_ROWS", busy)
                got = carry_scan(bucketed, ["k"], "b", ["o"], ["v"], how=how, include_current=current)
                # rows without a key are kept, their running value has no meaning
                assert_same(rows_of(got.where("k is not null").select("k", "o", "v")), rows_of(expected.where("k is not null")))
                assert got.where("k is null").count() == df.where("k is null").count()
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


def test_carry_scan_max_before_matches_window(spark):
    df = spark.createDataFrame(_random_rows(300, 4, 2), "k long, o long, v long")
    expected = df.withColumn(
        "m", F.max("v").over(Window.orderBy("o").rowsBetween(Window.unboundedPreceding, -1)))
    for width in (1, 13, 100_000):
        b = df.withColumns({"b": number_bucket("o", width), "m": F.col("v")})
        got = carry_scan(b, [], "b", ["o"], ["m"], how="max", include_current=False)
        assert_same(rows_of(got.select("k", "o", "v", "m")), rows_of(expected.select("k", "o", "v", "m")))


def test_global_row_number_is_dense_and_ordered(spark):
    df = spark.createDataFrame([(i % 7, 1000 - i) for i in range(200)], "g long, o long")
    got = global_row_number(df.withColumn("b", F.col("g")), "b", ["g", "o"], "n")
    expected = df.withColumn("n", (F.row_number().over(Window.orderBy("g", "o")) - 1).cast("long"))
    assert_same(rows_of(got.select("g", "o", "n")), rows_of(expected.select("g", "o", "n")))


def _ts(h, m=0, s=0, day=1):
    return dt.datetime(2026, 3, day, h, m, s)


def test_asof_join_matches_brute_force(spark):
    rnd = random.Random(3)
    versions = []
    for seq in range(60):
        k = rnd.choice([1, 1, 1, 2, 3])
        t = None if seq < 3 else _ts(rnd.randint(0, 23), rnd.choice([0, 30]), day=rnd.randint(1, 3))
        versions.append((k, t, seq, f"v{seq}"))
    events = [(i, rnd.choice([1, 1, 2, 3, 4, None]), _ts(rnd.randint(0, 23), rnd.choice([0, 15, 30]),
                                                        day=rnd.randint(1, 3))) for i in range(150)]
    vdf = spark.createDataFrame(versions, "k long, t timestamp, seq long, payload string")
    edf = spark.createDataFrame(events, "eid long, k long, et timestamp")
    got = asof_join(edf, vdf, "k", "et", "k", F.col("t"), "seq", ["payload"], bucket_seconds=3600)
    got_rows = rows_of(got.select("eid", F.col("version.payload")))

    expected = []
    for eid, k, et in events:
        cands = [(t or dt.datetime.min, seq, p) for kk, t, seq, p in versions if kk == k and (t is None or t <= et)]
        if k is not None and cands:
            expected.append((eid, max(cands)[2]))
    from collections import Counter
    assert got_rows == Counter(expected)
