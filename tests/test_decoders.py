"""Payload decoding, contract checks, masking, loading and the diff law.

Payloads, card numbers and names below are made up for the tests, some
deliberately malformed.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from spendwatch.functions.columns import mask_fields
from spendwatch.operators.changes import merge_changes
from spendwatch.sources import cdc, queue, topic
from spendwatch.sources.tables import read_table

TOPIC_SCHEMA = ("key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
                "timestampType int")


def framed(schema_id: int, payload: str | bytes) -> bytes:
    body = payload.encode() if isinstance(payload, str) else payload
    return b"\x00" + schema_id.to_bytes(4, "big") + body


def records(spark, values):
    ts = dt.datetime(2026, 3, 1)
    return spark.createDataFrame([(None, v, "t", 0, i, ts, 0) for i, v in enumerate(values)], TOPIC_SCHEMA)


GOOD = {"user_id": 7, "transaction_timestamp": "2026-03-01 10:00:00.75", "amount": 12.5,
        "transaction_id": "u-1", "credit_card_number": "5000000000000001"}


def test_contract_check_first_failing_field(spark):
    values = [None, b"not json", framed(210001, json.dumps({**GOOD, "amount": "12.5"})),
              framed(210001, json.dumps({**GOOD, "credit_card_number": "500000000000001"})),
              framed(210001, json.dumps({**GOOD, "credit_card_number": "5000000000000001\n"})),
              framed(210001, json.dumps({**GOOD, "user_id": None})), framed(210001, "{}"),
              json.dumps(GOOD).encode()]
    got = {r.offset: r.failed for r in topic.transaction_contract_check(records(spark, values)).collect()}
    assert got == {0: "$", 1: "$", 2: "amount", 3: "credit_card_number", 4: "credit_card_number",
                   5: "user_id", 6: None, 7: None}


def test_intake_reasons_and_values(spark):
    values = [None, b"\x00\x00", framed(219999, json.dumps(GOOD)), framed(210001, "{oops"),
              framed(210001, json.dumps({**GOOD, "user_id": "7"})),
              framed(210001, json.dumps({**GOOD, "credit_card_number": "5000 0000 0000 0001"})),
              framed(210001, "{}"), framed(210002, json.dumps({**GOOD, "ip_address": "10.0.0.1"})),
              framed(210001, json.dumps({**GOOD, "ip_address": 5, "transaction_timestamp": "2026-03-01T10:00:00"}))]
    rows = {r.offset: r for r in topic.transaction_topic_intake(records(spark, values)).collect()}
    assert [rows[i].reason for i in range(9)] == [
        "null_value", "unframed", "unknown_schema", "not_json", "bad_type", "bad_card", "no_event_time", None, None]
    ok = rows[7]
    assert (ok.user_id, ok.amount, ok.ip_address, ok.event_ts) == (7, 12.5, "10.0.0.1", dt.datetime(2026, 3, 1, 10))
    assert rows[8].ip_address is None and rows[8].schema_id == 210001
    assert rows[2].schema_id == 219999 and rows[2].user_id is None


def test_queue_decode_reasons_case_and_nulls(spark):
    bodies = ["", "ping", '{"userid": 1, "amount": "3.5"}', '{"USERID": 12.0, "Amount": null}',
              '{"userid": 2, "transaction_id": 5, "credit_card_number": "x", "extra": [1]}']
    msgs = spark.createDataFrame([(i, "q", dt.datetime(2026, 3, 1), False, b) for i, b in enumerate(bodies)],
                                 "delivery_tag long, queue_name string, received_at timestamp, "
                                 "redelivered boolean, body string")
    rows = {r.delivery_tag: r for r in queue.queue_json_decode(msgs).collect()}
    assert [rows[i].reason for i in range(5)] == ["not_json", "not_json", "bad_type", None, None]
    assert rows[3].userid == 12.0 and rows[3].amount is None
    assert rows[4].transaction_id == 5 and rows[4].credit_card_number == "x"


def test_mask_nulls_and_unknown_field(spark):
    df = spark.createDataFrame([(1, "1990-06-15"), (2, None)], "id long, dob string")
    assert [r.dob for r in mask_fields(df, ["DOB"]).collect()] == ["<xxxx-xx-xx>"] * 2
    with pytest.raises(ValueError):
        mask_fields(df, ["birthdate"])


def test_table_load_rejects(spark):
    rows = [(1, 5, "Ana", "Lee", "1990-06-15", "a@x.test", 1.0), (2, 5, "Bo", "Lee", "19800615", "b@x.test", 2.0),
            (3, None, "Cy", "Lee", None, None, None), (4, 6, "x" * 51, "Lee", None, None, None),
            (5, 6, "Di", "Lee", None, None, None)]
    df = spark.createDataFrame(rows, "line_no long, id long, first_name string, last_name string, dob string, "
                                     "email string, avg_credit_spend double")
    got = {r.line_no: (r.accepted, r.reason) for r in cdc.table_load(df).collect()}
    assert got == {1: (True, None), 2: (False, "duplicate_id"), 3: (False, "null_id"), 4: (False, "too_long"),
                   5: (True, None)}


def test_snapshot_diff_applied_to_old_gives_new(spark, sf001):
    old, new = read_table(spark, sf001, "holders_t0"), read_table(spark, sf001, "holders_t1")
    diff = cdc.snapshot_diff(old, new).withColumn("seq", F.monotonically_increasing_id())
    rebuilt = merge_changes(old, diff)
    cols = new.columns
    assert rebuilt.select(cols).exceptAll(new.select(cols)).count() == 0
    assert new.select(cols).exceptAll(rebuilt.select(cols)).count() == 0


def test_keyed_publish_round_trip(spark, sf001):
    holders = read_table(spark, sf001, "holders_t0")
    recs = cdc.keyed_records(holders, "id", 300001)
    header = recs.select(F.hex(F.substring("value", 1, 5)).alias("h")).distinct().collect()
    assert [r.h for r in header] == ["00" + format(300001, "08X")]
    schema = ", ".join(f"{c.upper()} {t}" for c, t in holders.dtypes)
    decoded = recs.select(F.from_json(F.substring("value", 6, 1 << 30).cast("string"), schema).alias("r"),
                          F.from_json(F.col("key").cast("string"), "ID bigint").alias("k"))
    back = decoded.select(*[F.col(f"r.{c.upper()}").alias(c) for c in holders.columns])
    assert back.exceptAll(holders).count() == 0 and holders.exceptAll(back).count() == 0
    assert decoded.where(F.col("k.ID") != F.col("r.ID")).count() == 0


def test_topic_scan_positions(spark, sf001):
    recs = read_table(spark, sf001, "txn_topic")
    assert topic.topic_scan(recs, "latest").count() == 0
    total = recs.count()
    assert topic.topic_scan(recs, "earliest").count() == total
    first = recs.where("partition = 0").agg(F.min("offset")).first()[0]
    skipped = recs.where(f"partition = 0 and offset < {first + 500}").count()
    assert topic.topic_scan(recs, {0: first + 500}).count() == total - skipped


def test_data_folder_is_configured():
    assert os.path.isdir(os.environ["TEST_DATA_DIR"])


def test_object_followed_by_text_is_not_json(spark):
    bodies = ['{"userid": 1} ping', '  {"userid": 1}  ']
    msgs = spark.createDataFrame([(i, "q", dt.datetime(2026, 3, 1), False, b) for i, b in enumerate(bodies)],
                                 "delivery_tag long, queue_name string, received_at timestamp, "
                                 "redelivered boolean, body string")
    rows = {r.delivery_tag: r.reason for r in queue.queue_json_decode(msgs).collect()}
    assert rows == {0: "not_json", 1: None}


# Payloads made up for the test: none of them is one JSON object.
NOT_ONE_OBJECT = ["{'userid': 1}", '{"userid": 1} {"userid": 2}', '{"userid": 1}, {"userid": 2}', '{"amount": NaN}',
                  '{"amount": Infinity}', '{"userid": 1}]', '[{"userid": 1}]', "{}}"]


@pytest.mark.parametrize("body", NOT_ONE_OBJECT)
def test_lenient_forms_are_not_json(spark, body):
    msgs = spark.createDataFrame([(1, "q", dt.datetime(2026, 3, 1), False, body)],
                                 "delivery_tag long, queue_name string, received_at timestamp, redelivered boolean, body string")
    decoded = queue.queue_json_decode(msgs).first()
    assert (decoded.valid, decoded.reason) == (False, "not_json")
    assert topic.transaction_topic_intake(records(spark, [framed(210001, body)])).first().reason == "not_json"


def test_a_schema_id_beyond_the_signed_range_is_unknown(spark):
    row = topic.transaction_topic_intake(records(spark, [framed(4_000_000_000, '{"user_id": 1}')])).first()
    assert (row.valid, row.reason) == (False, "unknown_schema")
    assert not topic.framed_json_decode(records(spark, [framed(4_000_000_000, '{"user_id": 1}')])).first().ok


def test_repeated_members_keep_one_value(spark):
    """A repeated member of the object itself does not make the payload unreadable."""
    from spendwatch.functions import json as J

    df = spark.createDataFrame([('{"a": 1, "a": 2}',)], "t string")
    assert df.select(J.parse_object(df.t).isNotNull()).first()[0]
