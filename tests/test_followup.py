"""What follows an alert, on hand-sized cases. Names, emails and card numbers are made up for the tests."""

from __future__ import annotations

import json
import tempfile

from spendwatch.operators import changes as ch
from spendwatch.plans import followup

from test_cases import CHANGE_SCHEMA, QUEUE_SCHEMA, SNAPSHOT, change, msg, run_k, t

TOPIC_SCHEMA = ("key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
                "timestampType int")


def test_cards_of_exceeding_windows_only(spark):
    msgs = [msg(1, t(0, 10), 80.0, card="5000000000000001"), msg(2, t(0, 20), 30.0, card="5000000000000002"),
            msg(3, t(0, 30), -5.0, card="5000000000000002"), msg(4, t(0, 40), None, card=None),
            msg(5, t(2, 10), 99.0, card="5000000000000003"), msg(6, t(4, 10), 101.0, card="5000000000000001")]
    customers = ch.current_customers(spark.createDataFrame([change(9, "U", t(5), email="new@x.test")], CHANGE_SCHEMA))
    got = {r.credit_card_number: r for r in followup.stolen_cards(run_k(spark, SNAPSHOT, msgs), customers).collect()}
    assert sorted(got) == ["5000000000000001", "5000000000000002"]
    first, second = got["5000000000000001"], got["5000000000000002"]
    assert (first.alert_windows, first.card_spend, first.first_window_start, first.last_window_start) == (2, 181.0, t(0), t(4))
    assert (second.alert_windows, second.transactions, second.card_spend, second.email) == (1, 2, 25.0, "new@x.test")


def test_refreshed_spend_keeps_the_stored_value_without_totals(spark):
    changes = SNAPSHOT + [change(1, "R", t(0), cid=2, spend=70.0)]
    rows = run_k(spark, changes, [msg(1, t(1), 10.0), msg(2, t(1, 5), 5.0), msg(3, t(3), -5.0), msg(4, t(5), None)])
    got = followup.refreshed_spend(rows, ch.current_customers(spark.createDataFrame(changes, CHANGE_SCHEMA))).collect()
    assert sorted(tuple(r) for r in got) == [(1, 2, 100.0, 5.0), (2, 0, 70.0, 70.0)]


def test_cleared_values_and_the_table_without_them(spark):
    rows = [change(1, "I", t(1), email="a"), change(2, "U", t(2), email=None), change(3, "U", t(3), email=None),
            change(4, "I", t(1), cid=2, email="b"), change(5, "D", t(2), cid=2), change(6, "I", t(3), cid=2, email=None),
            change(7, "I", t(1), cid=3, email=""), change(2, "U", t(2), email=None)]
    log = spark.createDataFrame(rows, CHANGE_SCHEMA)
    assert [tuple(r) for r in ch.cleared_values(log).collect()] == [(1, "email", 1, 2, t(2))]
    assert {r.customer_id: r.email for r in ch.current_customers(log).collect()} == {1: "a", 2: None, 3: ""}
    assert {r.customer_id: r.email for r in ch.current_customers(log, ignore_nulls=False).collect()} == {1: None, 2: None, 3: ""}


def test_every_left_out_queue_message_has_one_reason(spark):
    changes = SNAPSHOT + [change(1, "I", t(5), cid=2), change(2, "R", t(0), cid=3), change(3, "D", t(0, 30), cid=3)]
    dated = {"transaction_timestamp": "2026-03-01 01:00:00", "amount": 1.0}
    bodies = {"ping": "not_json", json.dumps({"userid": "1", **dated}): "bad_type", json.dumps(dated): "no_userid",
              json.dumps({"userid": 1, "transaction_timestamp": "2026-03-01T01:00:00"}): "no_event_time",
              json.dumps({"userid": 1.5, **dated}): "fractional_userid", json.dumps({"userid": 9, **dated}): "unknown_customer",
              json.dumps({"userid": 2, **dated}): "not_yet_captured", json.dumps({"userid": 3, **dated}): "deleted",
              json.dumps({"userid": 1, **dated}): None}
    rows = [(i, "card_tx", t(1, 1), False, body) for i, body in enumerate(bodies)]
    newer = {"userid": 1, "transaction_timestamp": "2026-03-05 00:00:00", "amount": 1.0}
    rows += [(50, "card_tx", t(2), False, json.dumps(newer)), (51, "card_tx", t(3), False, json.dumps({"userid": 9, **dated}))]
    got = followup.queue_dead_letters(spark.createDataFrame(rows + rows[:2], QUEUE_SCHEMA),
                                      spark.createDataFrame(changes, CHANGE_SCHEMA)).collect()
    expected = {(i, body.encode(), reason) for i, (body, reason) in enumerate(bodies.items()) if reason}
    assert sorted((r.position, bytes(r.payload), r.reason) for r in got) == sorted(
        expected | {(51, rows[-1][4].encode(), "late")})


def test_left_out_topic_records_keep_their_bytes(spark):
    def framed(**fields):
        return b"\x00" + (210002).to_bytes(4, "big") + json.dumps(fields).encode()

    values = [(None, "null_value"), (b"{}", "unframed"), (framed(transaction_timestamp="2026-03-01 01:00:00"), "no_userid"),
              (framed(user_id=2, transaction_timestamp="2026-03-01 01:00:00"), "unknown_customer"),
              (framed(user_id=1, transaction_timestamp="2026-03-01 05:00:00"), None),
              (framed(user_id=2, transaction_timestamp="2026-03-01 01:00:00"), "late")]
    records = spark.createDataFrame([(None, v, "txn", 0, i, t(6, i), 0) for i, (v, _) in enumerate(values)], TOPIC_SCHEMA)
    log = spark.createDataFrame(SNAPSHOT + [change(5, "D", t(1), cid=2)], CHANGE_SCHEMA)
    got = followup.topic_dead_letters(records, log).orderBy("position").collect()
    assert [(r.position, r.payload and bytes(r.payload), r.reason) for r in got] == [
        (i, v, reason) for i, (v, reason) in enumerate(values) if reason]
