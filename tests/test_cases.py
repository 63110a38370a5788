"""Hand-sized cases that pin the rules: thresholds, windows, joins, state.

Names, emails and card numbers below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from spendwatch.operators import changes as ch
from spendwatch.plans import fraud

CHANGE_SCHEMA = ("seq long, op string, change_ts timestamp, db_name string, schema_name string, "
                 "table_name string, id long, first_name string, last_name string, dob string, email string, "
                 "avg_credit_spend double, tier decimal(2,0), credit_limit decimal(12,2), notes string")
QUEUE_SCHEMA = "delivery_tag long, queue_name string, received_at timestamp, redelivered boolean, body string"


def t(h, m=0, s=0, day=1):
    return dt.datetime(2026, 3, day, h, m, s)


def change(seq, op, when, cid=1, first="Ana", last="Lee", email="a@x.test", spend=100.0):
    return (seq, op, when, "FINDB", "CORE", "HOLDERS", cid, first, last, "1990-06-15", email, spend, None, None,
            None)


def msg(tag, when, amount, userid=1, card="5000000000000001", received=None):
    body = json.dumps({"userid": userid, "transaction_timestamp": when.strftime("%Y-%m-%d %H:%M:%S"),
                       "amount": amount, "ip_address": "10.0.0.1", "transaction_id": 1,
                       "credit_card_number": card})
    return (tag, "card_tx", received or when, False, body)


def run_k(spark, changes, msgs):
    c = spark.createDataFrame(changes, CHANGE_SCHEMA)
    q = spark.createDataFrame(msgs, QUEUE_SCHEMA)
    return fraud.enriched_queue_transactions(q, c, arrival=True)


SNAPSHOT = [change(0, "R", t(0, day=1) - dt.timedelta(days=2))]


def test_strict_threshold(spark):
    e = run_k(spark, SNAPSHOT, [msg(1, t(0, 10), 100.0), msg(2, t(2, 10), 100.25)])
    alerts = fraud.account_alerts(e).collect()
    assert [(r.total_credit_spend, r.window_start) for r in alerts] == [(100.25, t(2))]


def test_split_spend_and_same_second(spark):
    split = run_k(spark, SNAPSHOT, [msg(1, t(0, 10), 60.0), msg(2, t(0, 20), 60.0)])
    assert fraud.updating_alerts(split).count() == 0
    assert [r.total_credit_spend for r in fraud.account_alerts(split).collect()] == [120.0]
    same = run_k(spark, SNAPSHOT, [msg(1, t(0, 10), 60.0), msg(2, t(0, 10), 60.0)])
    assert [r.total_credit_spend for r in fraud.updating_alerts(same).collect()] == [120.0]
    assert [r.total_credit_spend for r in fraud.account_alerts(same).collect()] == [120.0]


def test_window_edge(spark):
    e = run_k(spark, SNAPSHOT, [msg(1, t(1, 59, 59), 60.0), msg(2, t(2), 60.0)])
    spend = fraud.account_spend(e).collect()
    assert sorted(r.window_start for r in spend) == [t(0), t(2)]
    assert fraud.account_alerts(e).count() == 0


def test_unknown_customer_and_threshold_moves(spark):
    # customer 2 first appears after its transaction: no row under the as-of join
    changes = SNAPSHOT + [change(5, "I", t(3), cid=2, spend=100.0)]
    e = run_k(spark, changes, [msg(1, t(1), 50.0, userid=2)])
    assert e.count() == 0
    # version 100, transaction 150, version 200: the as-of join sees 100 and alerts
    moves = SNAPSHOT + [change(7, "U", t(5), spend=200.0)]
    e = run_k(spark, moves, [msg(1, t(1), 150.0)])
    assert [r.avg_credit_spend for r in e.collect()] == [100.0]
    assert fraud.account_alerts(e).count() == 1


def test_fan_out_of_every_version_join(spark):
    versions = spark.createDataFrame([change(1, "R", t(0)), change(2, "U", t(1), spend=101.0),
                                      change(3, "U", t(2), spend=102.0)], CHANGE_SCHEMA)
    txns = spark.createDataFrame([(1, "5000000000000001", 40.0, t(4))],
                                 "user_id long, credit_card_number string, amount double, event_ts timestamp")
    assert fraud.every_version_join(txns, versions).count() == 3
    alerts = fraud.every_version_alerts(txns, versions).collect()
    assert [(r.total_credit_spend, r.avg_credit_spend) for r in alerts] == [(120.0, 102.0)]
    assert fraud.asof_version_join(txns, versions).count() == 1
    assert fraud.append_alerts(fraud.asof_version_join(txns, versions)).count() == 0
    assert fraud.append_alerts(fraud.newest_version_join(txns, versions)).count() == 0


def test_a_busy_customers_pairs_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(fraud, "PAIRED_ROWS", 10)
    versions = spark.createDataFrame([change(i, "U", t(1), spend=float(i)) for i in range(5)], CHANGE_SCHEMA)
    txns = spark.createDataFrame([(1, "5000000000000001", float(i), t(4)) for i in range(200)],
                                 "user_id long, credit_card_number string, amount double, event_ts timestamp")
    pairs = fraud.every_version_join(txns, versions).select("amount", "avg_credit_spend", F.spark_partition_id().alias("task")).collect()
    assert sorted((r.amount, r.avg_credit_spend) for r in pairs) == [(float(i), float(j)) for i in range(200) for j in range(5)]
    assert len({r.task for r in pairs}) > 4


def test_null_update_offset_order_and_delete(spark):
    rows = [change(1, "R", t(0), email="a"), change(2, "U", t(1), email=None, spend=101.0)]
    cur = ch.current_customers(spark.createDataFrame(rows, CHANGE_SCHEMA)).collect()
    assert [(r.email, r.avg_credit_spend, r.dob) for r in cur] == [("a", 101.0, "<xxxx-xx-xx>")]
    # a later log position wins even with an earlier commit time
    rows = [change(1, "U", t(10), spend=100.0), change(2, "U", t(9), spend=200.0)]
    assert ch.current_customers(spark.createDataFrame(rows, CHANGE_SCHEMA)).first().avg_credit_spend == 200.0
    # delete then return: nothing carries over the delete
    rows = [change(1, "I", t(1), email="a"), change(2, "D", t(2), email="a")]
    assert ch.current_customers(spark.createDataFrame(rows, CHANGE_SCHEMA)).count() == 0
    rows.append(change(3, "I", t(3), email=None))
    cur = ch.current_customers(spark.createDataFrame(rows, CHANGE_SCHEMA)).collect()
    assert [(r.customer_id, r.email) for r in cur] == [(1, None)]
    versions = {r.seq: r for r in ch.customer_versions(spark.createDataFrame(rows, CHANGE_SCHEMA)).collect()}
    assert versions[2].deleted and versions[2].email is None and versions[3].email is None


def test_null_name_keeps_group_and_fractional_key(spark):
    changes = [change(0, "R", t(0), last=None)]
    e = run_k(spark, changes, [msg(1, t(1), 150.0), msg(2, t(1), 150.0, userid=1.5)])
    rows = e.collect()
    assert len(rows) == 1 and rows[0].full_name is None
    assert fraud.updating_alerts(e).count() == 1
    c = spark.createDataFrame(changes, CHANGE_SCHEMA)
    q = spark.createDataFrame([msg(2, t(1), 150.0, userid=1.5)], QUEUE_SCHEMA)
    assert [r.reason for r in fraud.unmatched_queue_transactions(q, c).collect()] == ["fractional_userid"]


def test_refund_turns_alert_into_delete(spark):
    msgs = [msg(1, t(1), 150.0, received=t(1, 0, 1)), msg(2, t(1), -100.0, received=t(1, 0, 2))]
    e = run_k(spark, SNAPSHOT, msgs)
    actions = [(r.arrival_no, r.action) for r in fraud.updating_alert_changes(e).orderBy("arrival_no").collect()]
    assert actions == [(0, "upsert"), (1, "delete")]
    docs = fraud.keyed_documents(fraud.updating_alert_changes(e), ["window_start", *fraud.ALERT_K_GROUP])
    assert docs.count() == 0


def test_repeated_alert_is_one_keyed_document(spark):
    msgs = [msg(1, t(1), 150.0, received=t(1, 0, 1)), msg(2, t(1), 10.0, received=t(1, 0, 2))]
    e = run_k(spark, SNAPSHOT, msgs)
    docs = fraud.keyed_documents(fraud.updating_alert_changes(e), ["window_start", *fraud.ALERT_K_GROUP]).collect()
    assert [d.total_credit_spend for d in docs] == [160.0]


def test_late_rows_zero_delay_and_grace(spark):
    from spendwatch.operators.windows import late_flag, tumble, watermark_before

    arrivals = [(0, t(0, 10), 1.0), (1, t(2), 2.0), (2, t(0, 20), 4.0), (3, t(0, 30), 8.0), (4, t(4), 16.0)]
    df = spark.createDataFrame([(i, t(5, i), ts, a) for i, ts, a in [(i, ts, a) for i, ts, a in arrivals]],
                               "n long, arrived timestamp, event_ts timestamp, amount double")
    marked = watermark_before(tumble(df, "event_ts"), "event_ts", ["arrived", "n"], "arrived")
    on_time = marked.where(~late_flag(F.col("window_end"), F.col("watermark"), 0))
    sums = {r.window_start: r.s for r in on_time.groupBy("window_start").agg(F.sum("amount").alias("s")).collect()}
    assert sums[t(0)] == 1.0 and sums[t(2)] == 2.0

    grace = [(0, t(2, 59, 59)), (1, t(0, 10)), (2, t(3)), (3, t(0, 20))]
    g = spark.createDataFrame([(i, t(6, i), ts) for i, ts in grace], "n long, arrived timestamp, event_ts timestamp")
    g = watermark_before(tumble(g, "event_ts"), "event_ts", ["arrived", "n"], "arrived")
    late = {r.n: r.late for r in g.withColumn("late", late_flag(F.col("window_end"), F.col("watermark"), 3600))
            .collect()}
    assert late == {0: False, 1: False, 2: False, 3: True}
