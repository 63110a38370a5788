"""JSON Schemas as checks and columns. All records are made up for the tests."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from spendwatch.functions import contracts
from spendwatch.functions import json as J
from spendwatch.session import use_job_settings
from spendwatch.sources.topic import framed_json_decode, transaction_contract_check, typed_records

ORDERS = {
    7: {"type": "object", "properties": {"ORDER_NO": {"type": "integer"}, "PRICE": {"type": "integer"}, "NOTE": {"type": "string"}}},
    8: {"type": "object", "title": "orders", "required": ["ORDER_NO", "PAID"],
        "properties": {"ORDER_NO": {"type": "integer", "minimum": 1}, "PRICE": {"type": ["number", "null"], "maximum": 99.5},
                       "PAID": {"type": "boolean"}, "STATE": {"enum": ["new", None]}, "CODE": {"type": "string", "pattern": "^[$a-z]+$", "maxLength": 3}}},
}


def framed(version: int, text: str | None) -> bytearray | None:
    return None if text is None else bytearray(b"\0" + version.to_bytes(4, "big") + text.encode())


@pytest.fixture
def records(spark):
    use_job_settings(spark)
    values = [framed(7, '{"ORDER_NO": 1, "PRICE": 2000.0, "NOTE": "x", "PAID": true}'), framed(8, '{"ORDER_NO": 2, "PRICE": 2.5, "PAID": false, "STATE": null}'),
              None, framed(8, '{"ORDER_NO": 0, "PAID": true}'), framed(8, '{"ORDER_NO": 4}'), framed(8, '{"ORDER_NO": 5, "PAID": true, "CODE": "ab\\n"}'),
              framed(8, '{"ORDER_NO": 6, "PAID": true, "CODE": "$ab", "PRICE": 1e1}'), framed(7, '{"PRICE": 1.5}'), framed(9, "{}"), framed(8, "[]"),
              framed(8, '{"ORDER_NO": 10, "PAID": true, "STATE": "old"}'), framed(8, '{"ORDER_NO": 11, "PAID": true, "CODE": "abcd"}')]
    return spark.createDataFrame([(0, i, bytearray(str(i + 1).encode()), v) for i, v in enumerate(values)],
                                 "partition int, offset long, key binary, value binary")


def test_columns_are_merged_and_widened():
    assert contracts.merged_columns(ORDERS) == {"ORDER_NO": "bigint", "PRICE": "double", "PAID": "boolean", "STATE": "string", "CODE": "string", "NOTE": "string"}


def test_unknown_keywords_are_refused():
    with pytest.raises(ValueError):
        contracts.members({"properties": {"a": {"type": "string", "format": "email"}}})


def test_records_are_checked_against_the_schema_they_name(records):
    rows = {r.offset: r for r in typed_records(records, ORDERS, "ORDER_NO").collect()}
    assert {i: r.failed for i, r in rows.items() if r.failed} == {
        3: "ORDER_NO", 4: "PAID", 5: "CODE", 7: "PRICE", 8: "$", 9: "$", 10: "STATE", 11: "CODE"}
    assert [r.order_no for r in rows.values()] == list(range(1, 13)) and rows[2].deleted and rows[2].schema_id is None
    assert (rows[0].price, rows[0].note, rows[0].paid) == (2000.0, "x", None) and (rows[1].price, rows[1].paid) == (2.5, False)
    assert rows[6].price == 10.0 and rows[3].paid is None


def test_other_schemas_decode_without_a_change(records):
    rows = framed_json_decode(records, ORDERS)
    assert rows.columns == ["partition", "offset", "schema_id", "ok", *contracts.merged_columns(ORDERS)]
    assert [r.PRICE for r in rows.where("offset in (0, 1, 6)").orderBy("offset").collect()] == [2000.0, 2.5, 10.0]
    failed = {r.offset: r.failed for r in transaction_contract_check(records, ORDERS[8]).collect()}
    assert (failed[1], failed[2], failed[4], failed[9]) == (None, "$", "PAID", "$")


def test_only_single_objects_are_objects(spark):
    use_job_settings(spark)
    texts = {'{"a":1}': True, ' {"a":1} ': True, '{"a":1,"x":{"b":1,"b":2}}': True, '{"a":1},{}]{}': False, '{"a":1}{}': False, '{"a":1}]': False,
             '{"a":1},{"b":2}': False, "[1]": False, "null": False, "": False, '{"a":1': False, '{"a":"x","a":2}': True, "{'a':1}": False, "{}": True}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.ok for r in df.select("t", J.parse_object(F.col("t")).isNotNull().alias("ok")).collect()} == texts
