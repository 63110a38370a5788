"""Log-topic records: scan from a start position, decode framed JSON by schema
id, check the producer's contract and split valid transactions from rejects.

Records have the columns a topic reader returns: ``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``. A framed value is
byte 0x00, a 4-byte big-endian schema id, then UTF-8 JSON.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwatch.functions import json as J
from spendwatch.functions.columns import cast_timestamp_seconds, computed_once
from spendwatch.functions.contracts import Schema, first_failure, has_type, meets, members, merged_columns

CARD_PATTERN = "^[0-9]{16}$"
_TRANSACTION_MEMBERS: dict[str, Schema] = {
    "user_id": {"type": "integer"}, "transaction_timestamp": {"type": "string"}, "amount": {"type": "number"},
    "ip_address": {"type": "string"}, "transaction_id": {"type": "string"},
    "credit_card_number": {"type": "string", "pattern": CARD_PATTERN},
}
#: Registered transaction schemas by id. 210002 adds ip_address.
TRANSACTION_SCHEMAS: dict[int, Schema] = {
    210001: {"type": "object", "properties": {n: r for n, r in _TRANSACTION_MEMBERS.items() if n != "ip_address"}},
    210002: {"type": "object", "properties": _TRANSACTION_MEMBERS},
}


def topic_scan(records: DataFrame, start: str | Mapping[int, int] = "earliest") -> DataFrame:
    """Records from a start position: ``'earliest'`` (all), ``'latest'`` (none
    of the existing ones) or a map partition -> first offset (partitions not
    in the map are read from their start). The filter reaches the scan."""
    if start == "earliest":
        out = records
    elif start == "latest":
        out = records.where(F.lit(False))
    else:
        cond = F.lit(True)
        for part, first in dict(start).items():
            cond = cond & ~((F.col("partition") == F.lit(int(part))) & (F.col("offset") < F.lit(int(first))))
        out = records.where(cond)
    return out.select("partition", "offset", "key", "value", "timestamp")


def _frame_parts(value: Column) -> dict[str, Column]:
    framed = (F.length(value) >= 5) & (F.substring(value, 1, 1) == F.unhex(F.lit("00")))
    schema_id = F.when(framed, F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint"))
    body_bytes = F.substring(value, 6, 1 << 30)
    text = body_bytes.cast("string")
    text_ok = F.is_valid_utf8(text)
    return {"framed": framed, "schema_id": schema_id, "text": F.when(text_ok, text)}


def decode_framed(records: DataFrame, schemas: Mapping[int, Schema] = TRANSACTION_SCHEMAS) -> DataFrame:
    """Frame, schema id and parsed object of each record, plus per-field checks, by the JSON Schemas given.

    Adds ``schema_id`` (int or null), ``__stage`` (first failing decoding stage
    or null) and, per merged column, ``__val_<f>`` (the typed value when present
    with the declared type in the record's schema) and ``__bad_<f>`` (present in
    the record's schema with another type, JSON null included).
    """
    parts = _frame_parts(F.col("value"))
    known = F.coalesce(F.col("schema_id").isin([int(s) for s in schemas]), F.lit(False))
    df = records.withColumns({"__framed": F.coalesce(parts["framed"], F.lit(False)),
                              "schema_id": parts["schema_id"].try_cast("int"), "__text": parts["text"]})
    df = df.withColumn("__obj", F.when(F.col("__framed") & known, J.parse_object(F.col("__text"))))
    stage = (F.when(F.col("value").isNull(), F.lit("null_value"))
             .when(~F.col("__framed"), F.lit("unframed"))
             .when(~known, F.lit("unknown_schema"))
             .when(F.col("__obj").isNull(), F.lit("not_json")))
    df = df.withColumn("__stage", stage)
    merged = merged_columns(schemas)
    df = J.with_fields(df, "__obj", list(merged))
    cols = {}
    for name, sql_type in merged.items():
        t = F.col(f"__t_{name}")
        in_schema = F.lit(False)
        kind_ok = F.lit(False)
        for sid, schema in schemas.items():
            if name in (rules := members(schema)):
                here = F.col("schema_id") == F.lit(int(sid))
                in_schema = in_schema | here
                kind_ok = kind_ok | (here & has_type(F.col(f"__v_{name}"), t, rules[name]))
        typed = J.as_type(F.col(f"__v_{name}"), sql_type)
        good = F.coalesce(in_schema & kind_ok & typed.isNotNull(), F.lit(False))
        cols[f"__val_{name}"] = F.when(good, typed)
        cols[f"__bad_{name}"] = F.coalesce(in_schema & t.isNotNull() & ~good, F.lit(False))
    return df.withColumns(cols)


def framed_json_decode(records: DataFrame, schemas: Mapping[int, Schema] = TRANSACTION_SCHEMAS) -> DataFrame:
    """One row per record: schema id, ok flag and the merged typed columns of all schemas."""
    d = decode_framed(records, schemas)
    ok = F.col("__stage").isNull()
    return computed_once(d.select("partition", "offset", "schema_id", ok.alias("ok"),
                                  *[F.when(ok, F.col(f"__val_{n}")).alias(n) for n in merged_columns(schemas)]))


def typed_records(records: DataFrame, schemas: Mapping[int, Schema], key: str) -> DataFrame:
    """A keyed change topic as a typed table, each record checked against the schema that it names.

    Columns: ``offset``, ``schema_id``, ``deleted`` (a null value), ``failed``, then the merged members in lower case.
    ``failed`` is the first member that breaks its schema, or ``$`` when the value is no JSON object framed with a
    known schema. Deleted and failed records carry the member ``key`` only, read from the record's key.
    """
    d = decode_framed(records, schemas)
    merged = merged_columns(schemas)
    wrong = [F.when(F.col("schema_id") == int(i), first_failure(schema, merged)) for i, schema in schemas.items()]
    failed = F.when(F.col("value").isNotNull(), F.when(F.col("__stage").isNotNull(), F.lit("$")).otherwise(F.coalesce(*wrong, F.lit(None).cast("string"))))
    d = d.withColumn("failed", failed)
    good = F.col("value").isNotNull() & F.col("failed").isNull()
    named = F.col("key").cast("string").try_cast(merged[key])
    values = [(named if n == key else F.when(good, F.col(f"__val_{n}"))).alias(n.lower()) for n in merged]
    return computed_once(d.select("offset", "schema_id", F.col("value").isNull().alias("deleted"), "failed", *values, "value"))


def transaction_contract_check(records: DataFrame, contract: Schema = TRANSACTION_SCHEMAS[210002]) -> DataFrame:
    """Check each payload against the producer's contract, a JSON Schema.

    The payload is the value after its 5-byte frame when it starts with byte 0,
    else the whole value. No field is required, other fields are allowed, JSON
    null fails any type, and the card must be exactly 16 ASCII digits.
    ``failed`` is ``$`` for a null value or a payload that is not one JSON
    object, else the first failing field, else null.
    """
    v = F.col("value")
    zero_first = F.substring(v, 1, 1) == F.unhex(F.lit("00"))
    payload = F.when(zero_first, F.substring(v, 6, 1 << 30)).otherwise(v).cast("string")
    df = records.withColumn("__payload", payload)
    df = df.withColumn("__obj", J.parse_object(F.when(F.is_valid_utf8(F.col("__payload")), F.col("__payload"))))
    df = J.with_fields(df, "__obj", list(members(contract)))
    failed = F.when(v.isNull() | F.col("__obj").isNull(), F.lit("$")).otherwise(first_failure(contract))
    checked = df.withColumn("failed", failed)
    return computed_once(checked.select("partition", "offset", F.col("failed").isNull().alias("valid"), "failed"))


def transaction_topic_intake(records: DataFrame) -> DataFrame:
    """Decode, validate and type every record; ``valid`` rows carry the fields.

    Reasons, first that applies: null_value, unframed, unknown_schema,
    not_json, bad_type, bad_card, no_event_time. ``event_ts`` is the
    transaction time cut to whole seconds (UTC). The record ``timestamp`` and
    raw ``value`` are kept for arrival order and the rejects table.
    """
    d = decode_framed(records)
    bad_type = F.lit(False)
    for name in _TRANSACTION_MEMBERS:
        bad_type = bad_type | F.col(f"__bad_{name}")
    card = "credit_card_number"
    bad_card = F.col(f"__val_{card}").isNotNull() & ~meets(F.col(f"__v_{card}"), F.col(f"__t_{card}"), _TRANSACTION_MEMBERS[card])
    d = d.withColumn("__event_ts", cast_timestamp_seconds(F.col("__val_transaction_timestamp")))
    reason = (F.when(F.col("__stage").isNotNull(), F.col("__stage"))
              .when(bad_type, F.lit("bad_type"))
              .when(bad_card, F.lit("bad_card"))
              .when(F.col("__event_ts").isNull(), F.lit("no_event_time")))
    d = d.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    return computed_once(d.select(
        "partition", "offset", valid.alias("valid"), "reason", "schema_id",
        *[F.when(valid, F.col(f"__val_{n}")).alias(n) for n in ("user_id", "transaction_timestamp")],
        F.when(valid, F.col("__event_ts")).alias("event_ts"),
        *[F.when(valid, F.col(f"__val_{n}")).alias(n) for n in ("amount", "ip_address", "transaction_id",
                                                                 "credit_card_number")],
        "timestamp", "value",
    ))


INTAKE_COLUMNS = ["partition", "offset", "valid", "reason", "schema_id", "user_id", "transaction_timestamp",
                  "event_ts", "amount", "ip_address", "transaction_id", "credit_card_number"]


def valid_topic_transactions(records: DataFrame) -> DataFrame:
    """The valid rows of the intake (producer retries kept)."""
    return transaction_topic_intake(records).where("valid")


def cast_topic_timestamps(records: DataFrame) -> DataFrame:
    """Decoded records with their time text cast to whole-second timestamps."""
    d = framed_json_decode(records).where("ok")
    return d.select("partition", "offset", "transaction_timestamp",
                    cast_timestamp_seconds("transaction_timestamp").alias("event_ts"))
