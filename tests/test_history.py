"""Customer history cut by time, and compacted collections, against the plain results."""

from __future__ import annotations

import os
import random
import re
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from spendwatch.plans import fraud
from spendwatch.sources.tables import HOLDER_CHANGES_SCHEMA, QUEUE_MSGS_SCHEMA
from spendwatch.streaming import queue_alerts
from spendwatch.streaming.history import CustomerHistory
from spendwatch.streaming.queue_alerts import QueueAlertJob, union_inputs

from helpers import assert_same, rows_of

START = datetime(2026, 3, 1)


def change_log(rng: random.Random, customers: int, days: int, events: int) -> list[tuple]:
    """Made-up captured events: a snapshot of half the customers, then inserts, updates and deletes in commit order."""
    rows = [(i, "R", START - timedelta(hours=1), i) for i in range(customers // 2)]
    times = sorted(START + timedelta(seconds=rng.randrange(days * 86_400)) for _ in range(events))
    rows += [(len(rows) + i, rng.choices("IUD", [2, 6, 1])[0], t, rng.randrange(customers)) for i, t in enumerate(times)]
    return [(seq, op, at, "FINDB", "CORE", "HOLDERS", i, rng.choice(["Ann", "Bo", None]), "Lee", None, rng.choice([None, "a@b.example"]),
             float(seq), None, None, None) for seq, op, at, i in rows]


def test_every_period_gives_the_states_of_the_whole_log(spark):
    rng, path = random.Random(1), tempfile.mkdtemp(prefix="history-")
    log = change_log(rng, 30, 40, 600)
    for batch, (a, b) in enumerate([(0, 200), (150, 400), (400, 401), (390, 615)]):
        part = spark.createDataFrame(log[a:b] + log[a:a + 9], HOLDER_CHANGES_SCHEMA)
        for _ in range(1 + batch % 2):
            CustomerHistory(spark, path, batch).add(part)
    times = [START + timedelta(seconds=rng.randrange(-5, 45) * 86_400 + rng.randrange(86_400)) for _ in range(150)]
    txns = spark.createDataFrame([(float(rng.randrange(33)), t) for t in times], "userid double, event_ts timestamp")
    history = CustomerHistory(spark, path, 4)
    customers = txns.select(F.col("userid").cast("long").alias("customer_id"))
    got = fraud.enrich_with_versions(txns, history.versions(customers, txns.select("event_ts")), keep_unmatched=True)
    whole = spark.createDataFrame(log, HOLDER_CHANGES_SCHEMA)
    assert_same(rows_of(got), rows_of(fraud.enrich_at_time(txns, whole, keep_unmatched=True)))
    captured = {r[6] for r in log}
    assert {r.customer_id for r in history.known(customers).collect()} == {r.customer_id for r in customers.collect()} & captured
    assert set(folder_filters(history._period_events([history.first + 2]))) == {"period"}


def folder_filters(df) -> list[str]:
    """The folder column by which each scan of a plan chooses what it opens."""
    return re.findall(r"PartitionFilters: \[isnotnull\((\w+)#", df._jdf.queryExecution().executedPlan().toString().replace("...", ""))


def stored_bytes(*folders: str) -> int:
    return sum(os.path.getsize(os.path.join(d, f)) for folder in folders for d, _, files in os.walk(folder) for f in files)


def test_later_batches_store_little_beside_their_input(spark):
    rng, work = random.Random(2), tempfile.mkdtemp(prefix="small-batches-")
    log = spark.createDataFrame(change_log(rng, 4000, 20, 40_000), HOLDER_CHANGES_SCHEMA)

    def inputs(batch: int, changes):
        body = ('{"userid": %d, "transaction_timestamp": "2026-03-0%d 10:00:00", "amount": 5, "transaction_id": 1}' % (batch, 1 + batch % 9))
        msgs = spark.createDataFrame([(batch, "q", START + timedelta(days=25, seconds=batch), False, body)], QUEUE_MSGS_SCHEMA)
        return union_inputs(changes, msgs)

    job = QueueAlertJob(spark, work, by_account=True)
    scratch = spark.conf.get("spark.checkpoint.dir")
    sizes = []
    for batch in range(4):
        before = stored_bytes(work, scratch)
        job.process(inputs(batch, log if batch == 0 else log.limit(0)), batch)
        sizes.append(stored_bytes(work, scratch) - before)
    assert job.enriched().count() + spark.read.parquet(f"{work}/rejects").count() >= 4
    assert max(sizes[1:]) < sizes[0] / 10


def test_a_large_batch_is_dealt_into_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(queue_alerts, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(QueueAlertJob, "_process", lambda *_: parts.append(spark.conf.get("spark.sql.shuffle.partitions")))
    parts, before = [], spark.conf.get("spark.sql.shuffle.partitions")
    log = spark.createDataFrame(change_log(random.Random(5), 10, 3, 1195), HOLDER_CHANGES_SCHEMA)
    QueueAlertJob(spark, tempfile.mkdtemp(prefix="large-batch-")).process(union_inputs(log, spark.createDataFrame([], QUEUE_MSGS_SCHEMA)), 0)
    assert parts == ["120"] and spark.conf.get("spark.sql.shuffle.partitions") == before
