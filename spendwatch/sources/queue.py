"""Queue messages landed as rows: ingest, decode and validate.

A landed row is ``(delivery_tag, queue_name, received_at, redelivered, body)``
where ``body`` is the JSON text the producer sent. Delivery is at least once:
the same row may land twice (equal in every column, one delivery) and a
message may be delivered again later with ``redelivered`` true (a separate
delivery, kept).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwatch.functions import json as J
from spendwatch.functions.columns import computed_once, parse_event_time
from spendwatch.operators.scan import global_row_number, time_bucket

# Declared transaction fields of a queue message and their JSON types.
QUEUE_FIELDS = [
    ("userid", "number", "double"),
    ("transaction_timestamp", "string", "string"),
    ("amount", "number", "double"),
    ("ip_address", "string", "string"),
    ("transaction_id", "integer", "int"),
    ("credit_card_number", "string", "string"),
]

# Width of the arrival-time buckets used to rank messages without one task.
ARRIVAL_BUCKET_SECONDS = 60

ARRIVAL_ORDER = ["received_at", "delivery_tag", "body"]


def distinct_deliveries(msgs: DataFrame) -> DataFrame:
    """Rows equal in every column are one delivery landed twice."""
    return msgs.dropDuplicates()


def decode_messages(msgs: DataFrame) -> DataFrame:
    """Decode each delivery's body into the declared transaction columns.

    Field names match without regard to case; unknown fields are ignored; a
    missing field or JSON null gives null. ``reason`` is ``not_json`` when the
    body is not one JSON object, ``bad_type`` when a declared field has another
    JSON type, else null (``valid`` true). Rejected rows have null fields. The
    landing columns and ``body`` are kept for rejects and arrival order.
    """
    names = [name for name, _, _ in QUEUE_FIELDS]
    df = msgs.withColumn("__obj", J.parse_object(F.col("body")))
    df = J.with_fields(df, "__obj", names, ignore_case=True)
    checks = {}
    for name, kind, sql_type in QUEUE_FIELDS:
        t = F.col(f"__t_{name}")
        v = F.col(f"__v_{name}")
        typed = J.as_type(v, sql_type)
        good = J.type_is(t, kind) & typed.isNotNull()
        checks[f"__x_{name}"] = F.when(good, typed)
        checks[f"__bad_{name}"] = t.isNotNull() & ~J.type_is(t, "null") & ~good
    df = df.withColumns(checks)
    bad = F.lit(False)
    for name in names:
        bad = bad | F.col(f"__bad_{name}")
    obj_ok = F.col("__obj").isNotNull()
    df = df.withColumn("reason", F.when(~obj_ok, F.lit("not_json")).when(bad, F.lit("bad_type")))
    valid = F.col("reason").isNull()
    return computed_once(df.select(
        "delivery_tag", "queue_name", "received_at", "redelivered", "body", valid.alias("valid"), "reason",
        *[F.when(valid, F.col(f"__x_{name}")).alias(name) for name in names]))


def queue_json_decode(msgs: DataFrame) -> DataFrame:
    """One row per distinct delivery with the decoded columns, valid flag and reason."""
    decoded = decode_messages(distinct_deliveries(msgs))
    return decoded.select("delivery_tag", "received_at", "valid", "reason",
                          *[name for name, _, _ in QUEUE_FIELDS])


def parse_queue_timestamps(msgs: DataFrame) -> DataFrame:
    """Valid deliveries with their event time parsed from the declared pattern."""
    decoded = decode_messages(distinct_deliveries(msgs)).where("valid")
    return decoded.select("delivery_tag", "received_at", "transaction_timestamp",
                          parse_event_time("transaction_timestamp").alias("event_ts"))


def assign_event_time(msgs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split valid deliveries into rows with a usable event time and rejects
    (reason ``no_event_time``), since a window would drop them silently."""
    parsed = parse_queue_timestamps(msgs)
    kept = parsed.where(F.col("event_ts").isNotNull())
    rejects = parsed.where(F.col("event_ts").isNull()).withColumn("reason", F.lit("no_event_time"))
    return kept, rejects


def dated_messages(msgs: DataFrame) -> DataFrame:
    """Every distinct delivery decoded, with its event time and the reason why it cannot be enriched.

    ``reason`` is that of :func:`decode_messages`, then ``no_userid``, then
    ``no_event_time`` when the transaction time is not exactly
    ``yyyy-MM-dd HH:mm:ss``; null for a usable transaction.
    """
    decoded = decode_messages(distinct_deliveries(msgs)).withColumn("event_ts", parse_event_time("transaction_timestamp"))
    return decoded.withColumn("reason", F.coalesce(
        F.col("reason"), F.when(F.col("userid").isNull(), F.lit("no_userid")),
        F.when(F.col("event_ts").isNull(), F.lit("no_event_time")))).drop("valid")


def queue_transactions(msgs: DataFrame) -> DataFrame:
    """Transactions that enrichment accepts, one per distinct delivery: valid messages with a user id
    and an event time. Redeliveries are kept."""
    return dated_messages(msgs).where(F.col("reason").isNull()).drop("reason")


def queue_ingest(msgs: DataFrame, bucket_seconds: int = ARRIVAL_BUCKET_SECONDS) -> DataFrame:
    """Queue deliveries as topic records, unchanged and unparsed.

    Each distinct delivery becomes one record; ``offset`` is its 0-based rank
    in arrival order (received_at, delivery_tag, body), computed without a
    single-task window.
    """
    rows = distinct_deliveries(msgs).withColumn("__bucket", time_bucket("received_at", bucket_seconds))
    ranked = global_row_number(rows, "__bucket", ARRIVAL_ORDER + ["queue_name", "redelivered"], "offset")
    return ranked.select(F.col("queue_name").alias("topic"), "offset",
                         F.encode("body", "UTF-8").alias("value"),
                         F.col("received_at").alias("timestamp"), "redelivered")


def redelivery_duplicates(msgs: DataFrame) -> DataFrame:
    """Bodies delivered two or more times, compared byte for byte."""
    grouped = distinct_deliveries(msgs).groupBy("body").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.bool_or("redelivered").alias("any_redelivered"))
    return grouped.where(F.col("deliveries") >= 2)
