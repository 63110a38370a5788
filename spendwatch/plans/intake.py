"""Intake jobs: queue messages and topic records decoded, validated and audited."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwatch.functions.columns import whole_number_key
from spendwatch.operators.windows import late_flag, tumble, watermark_before
from spendwatch.session import use_job_settings
from spendwatch.sources import cdc, queue, topic
from spendwatch.sources.tables import read_table

LATE_GRACE_SECONDS = 24 * 3600


def _inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    use_job_settings(spark)
    return [read_table(spark, data_dir, n) for n in names]


def queue_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue deliveries as append-only topic records with arrival offsets."""
    (msgs,) = _inputs(spark, data_dir, "queue_msgs")
    return queue.queue_ingest(msgs)


def queue_json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivery decoded into the declared columns, or rejected with a reason."""
    (msgs,) = _inputs(spark, data_dir, "queue_msgs")
    return queue.queue_json_decode(msgs)


def parse_queue_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid deliveries with their event time parsed from the declared pattern."""
    (msgs,) = _inputs(spark, data_dir, "queue_msgs")
    return queue.parse_queue_timestamps(msgs)


def assign_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid deliveries that have a usable event time."""
    (msgs,) = _inputs(spark, data_dir, "queue_msgs")
    kept, _ = queue.assign_event_time(msgs)
    return kept


def redelivery_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bodies delivered more than once."""
    (msgs,) = _inputs(spark, data_dir, "queue_msgs")
    return queue.redelivery_duplicates(msgs)


def queue_push_rows(msgs: DataFrame) -> DataFrame:
    """Decoded valid deliveries as the push feed delivers them."""
    decoded = queue.decode_messages(msgs).where("valid")
    return decoded.select("received_at", "delivery_tag", "userid", "transaction_timestamp", "amount",
                          "ip_address", "transaction_id", "credit_card_number")


def late_rows_by_window(spark: SparkSession, data_dir: str, grace_seconds: int = LATE_GRACE_SECONDS) -> DataFrame:
    """Per two-hour window, valid deliveries and how many arrived late."""
    (msgs,) = _inputs(spark, data_dir, "queue_msgs")
    kept, _ = queue.assign_event_time(msgs)
    rows = tumble(kept, "event_ts")
    marked = watermark_before(rows, "event_ts", ["received_at", "delivery_tag", "transaction_timestamp"],
                              "received_at")
    late0 = late_flag(F.col("window_end"), F.col("watermark"), 0)
    late24 = late_flag(F.col("window_end"), F.col("watermark"), grace_seconds)
    return marked.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count(F.when(late0, F.lit(1))).alias("late_zero_delay"),
        F.count(F.when(late24, F.lit(1))).alias("late_24h"))


def topic_scan(spark: SparkSession, data_dir: str, start="earliest") -> DataFrame:
    """Topic records from a start position."""
    (records,) = _inputs(spark, data_dir, "txn_topic")
    return topic.topic_scan(records, start)


def framed_json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic values decoded by schema id into merged columns."""
    (records,) = _inputs(spark, data_dir, "txn_topic")
    return topic.framed_json_decode(records)


def transaction_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """First field of each payload that fails the producer's contract."""
    (records,) = _inputs(spark, data_dir, "txn_topic")
    return topic.transaction_contract_check(records)


def transaction_topic_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records decoded, validated and typed, with reasons for rejects."""
    (records,) = _inputs(spark, data_dir, "txn_topic")
    return topic.transaction_topic_intake(records).select(*topic.INTAKE_COLUMNS)


def cast_topic_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded topic records with whole-second event times."""
    (records,) = _inputs(spark, data_dir, "txn_topic")
    return topic.cast_topic_timestamps(records)


def rejects(msgs: DataFrame, records: DataFrame, load: DataFrame) -> DataFrame:
    """Every rejected input row with its source and reason."""
    q = queue.queue_json_decode(msgs).where(~F.col("valid")).select(F.lit("queue_msgs").alias("source"), "reason")
    t = topic.transaction_topic_intake(records).where(~F.col("valid")).select(
        F.lit("txn_topic").alias("source"), "reason")
    h = cdc.table_load(load).where(~F.col("accepted")).select(F.lit("holder_load").alias("source"), "reason")
    return q.unionByName(t).unionByName(h)


def rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows counted per source and reason."""
    msgs, records, load = _inputs(spark, data_dir, "queue_msgs", "txn_topic", "holder_load")
    return rejects(msgs, records, load).groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rejected"))


def userid_key_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct queue userid with the customer id it matches, if any."""
    msgs, changes = _inputs(spark, data_dir, "queue_msgs", "holder_changes")
    userids = queue.queue_json_decode(msgs).where(F.col("valid") & F.col("userid").isNotNull()) \
        .select("userid").distinct()
    ids = cdc.table_filter(changes, cdc.HOLDER_TABLE_PATTERN).select(F.col("id").alias("customer_id")).distinct()
    keyed = userids.withColumn("__key", whole_number_key("userid"))
    return keyed.join(ids, keyed["__key"] == ids["customer_id"], "left").select("userid", "customer_id")

