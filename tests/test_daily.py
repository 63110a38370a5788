"""The daily job through named tables equals one run over all input. The small inputs are made up for the tests."""

from __future__ import annotations

import random
import tempfile
import uuid
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from spendwatch.functions.columns import cents
from spendwatch.plans import fraud
from spendwatch.plans.daily import DailyJob, daily_fraud_tables
from spendwatch.sources.queue import queue_transactions
from spendwatch.sources.tables import HOLDER_CHANGES_SCHEMA, QUEUE_MSGS_SCHEMA

from helpers import assert_same, rows_of
from test_history import folder_filters

START = datetime(2026, 3, 1)


def inputs(spark):
    rng = random.Random(4)
    changes = [(i, "R" if i < 5 else rng.choice("UUD"), START + timedelta(hours=i), "FINDB", "CORE", "HOLDERS", i % 6, "Ann", "Lee", None, None,
                float(rng.randrange(60)), None, None, None) for i in range(60)]
    msgs = []
    for i in range(250):
        at = START + timedelta(minutes=rng.randrange(4 * 1440))
        landed = at + timedelta(minutes=rng.choice([0, 1, 1500]))
        body = '{"userid": %d, "transaction_timestamp": "%s", "amount": %d.25, "transaction_id": 1}' % (rng.randrange(7), at, rng.randrange(-5, 40))
        msgs.append((i, "q", landed, False, rng.choice([body] * 9 + ["ping"])))
    return spark.createDataFrame(msgs + msgs[:20], QUEUE_MSGS_SCHEMA), spark.createDataFrame(changes, HOLDER_CHANGES_SCHEMA)


def expected_report(msgs, changes):
    enriched = fraud.enriched_queue_transactions(msgs, changes).groupBy(F.to_date("event_ts").alias("day")).agg(
        F.count("*").alias("enriched"), F.count_distinct("customer_id").alias("accounts"), (F.sum(cents("amount")) / 100.0).alias("total_spend"))
    alerts = fraud.account_alerts(fraud.enriched_queue_transactions(msgs, changes)).groupBy(F.to_date("window_start").alias("day")).agg(
        F.count("*").alias("alerts"), (F.sum(cents("total_credit_spend")) / 100.0).alias("alert_spend"))
    taken = queue_transactions(msgs).groupBy(F.to_date("event_ts").alias("day")).agg(F.count("*").alias("transactions"))
    return taken.join(enriched, "day", "left").join(alerts, "day", "left").fillna(0, ["enriched", "accounts", "alerts"])


def test_runs_by_landing_day_equal_one_run_over_everything(spark):
    msgs, changes = inputs(spark)
    name, location = f"daily_{uuid.uuid4().hex[:8]}", tempfile.mkdtemp(prefix="daily-")
    days = [r.d for r in msgs.select(F.to_date("received_at").alias("d")).distinct().orderBy("d").collect()]
    job = DailyJob(spark, name, location)
    for i, day in enumerate(days):
        job.run(msgs, changes.where(F.col("seq") < 15 * (i + 1) + 30) if i < 2 else changes, day)
    # transactions before the last changes were logged are only right once their day runs again
    for day in [*days, days[1]]:
        job.run(msgs, changes, day)
    expected = expected_report(msgs, changes)
    assert_same(rows_of(job.table("daily_report").select(expected.columns)), rows_of(expected))

    # a correction that leaves a day without messages takes back what the day wrote
    job.run(msgs.limit(0), changes, days[-1])
    left = expected_report(msgs.where(F.to_date("received_at") != F.lit(days[-1])), changes)
    kept = job.table("daily_report").join(left.select("day"), "day", "left_semi")
    assert_same(rows_of(kept.select(left.columns)), rows_of(left))

    # a session whose catalog has forgotten the tables finds them by name again
    for table in ("alerts", "daily_report"):
        spark.sql(f"DROP TABLE {name}.{table}")
    again = DailyJob(spark, name, location)
    assert_same(rows_of(again.table("daily_report").join(left.select("day"), "day", "left_semi").select(left.columns)), rows_of(left))


def test_each_run_opens_its_own_messages_only(spark, monkeypatch):
    msgs, changes = inputs(spark)
    folder, run, opened = tempfile.mkdtemp(prefix="landed-"), DailyJob.run, []
    msgs.write.parquet(f"{folder}/queue_msgs.parquet")
    changes.write.parquet(f"{folder}/holder_changes.parquet")

    def watched(job, msgs, changes, day):
        opened.append(folder_filters(msgs))
        run(job, msgs, changes, day)

    monkeypatch.setattr(DailyJob, "run", watched)
    report, expected = daily_fraud_tables(spark, folder), expected_report(msgs, changes)
    assert opened == [["landed"]] * msgs.select(F.to_date("received_at")).distinct().count()
    assert_same(rows_of(report.select(expected.columns)), rows_of(expected))
