"""What follows an alert: the cards to block, spend thresholds from real behaviour,
repair of alerts that late transactions made wrong, and the records left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwatch.functions.columns import cents, exceeds_threshold, full_name
from spendwatch.operators import changes as ch
from spendwatch.operators.windows import tumble
from spendwatch.plans import fraud
from spendwatch.session import stored, use_job_settings
from spendwatch.sources.cdc import holder_rows
from spendwatch.sources.queue import dated_messages, queue_transactions
from spendwatch.sources.tables import read_table
from spendwatch.sources.topic import transaction_topic_intake


def _inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    use_job_settings(spark)
    return [read_table(spark, data_dir, n) for n in names]


def stolen_cards(enriched: DataFrame, customers: DataFrame) -> DataFrame:
    """Cards used in windows in which their account exceeded its threshold.

    Spend is first summed per window, account and card; only these sums are
    summed again per account to find the exceeding windows.
    """
    cards = tumble(enriched, "event_ts").groupBy("window_start", "customer_id", "credit_card_number").agg(
        F.sum(cents("amount")).alias("card_cents"), F.max("avg_credit_spend").alias("threshold"),
        F.count(F.lit(1)).alias("transactions"))
    cards = stored(cards)
    accounts = cards.groupBy("window_start", "customer_id").agg(
        F.sum("card_cents").alias("total_cents"), F.max("threshold").alias("threshold"))
    flagged = accounts.where(exceeds_threshold(F.col("total_cents"), F.col("threshold")))
    used = cards.where(F.col("credit_card_number").isNotNull()).join(flagged, ["window_start", "customer_id"], "left_semi")
    listed = used.groupBy("customer_id", "credit_card_number").agg(
        F.count(F.lit(1)).alias("alert_windows"), F.min("window_start").alias("first_window_start"),
        F.max("window_start").alias("last_window_start"), F.sum("transactions").alias("transactions"),
        (F.sum("card_cents").cast("double") / F.lit(100.0)).alias("card_spend"))
    contacts = customers.select("customer_id", full_name().alias("full_name"), "email")
    return listed.join(contacts, "customer_id", "left").select(
        F.col("customer_id").alias("user_id"), "credit_card_number", "full_name", "email", "alert_windows",
        "first_window_start", "last_window_start", "transactions", "card_spend")


def refreshed_spend(enriched: DataFrame, customers: DataFrame) -> DataFrame:
    """Each customer's mean two-hour total; the stored average where there is no total."""
    totals = fraud.account_spend(enriched).where(F.col("total_cents").isNotNull()).groupBy(
        F.col("user_id").alias("customer_id")).agg(F.count(F.lit(1)).alias("windows"), F.sum("total_cents").alias("sum"))
    mean = F.col("sum").cast("double") / (F.col("windows") * F.lit(100.0))
    return customers.join(totals, "customer_id", "left").select(
        "customer_id", F.coalesce("windows", F.lit(0)).cast("long").alias("windows"),
        F.col("avg_credit_spend").alias("previous_avg_credit_spend"),
        F.coalesce(mean, F.col("avg_credit_spend")).alias("avg_credit_spend"))


def alert_corrections(right: DataFrame, kept: DataFrame) -> DataFrame:
    """What turns the alert collection ``kept`` into ``right``, per window and account."""
    def side(alerts: DataFrame, name: str) -> DataFrame:
        return alerts.select("window_start", "user_id", F.col("total_credit_spend").alias(f"{name}_total"),
                             F.col("avg_credit_spend").alias(f"{name}_threshold"))

    both = side(kept, "stored").join(side(right, "right"), ["window_start", "user_id"], "full_outer")
    differs = (cents("stored_total") != cents("right_total")) | (F.col("stored_threshold") != F.col("right_threshold"))
    correction = (F.when(F.col("stored_total").isNull(), F.lit("add")).when(F.col("right_total").isNull(), F.lit("remove"))
                  .when(differs, F.lit("replace")))
    return both.withColumn("correction", correction).where(F.col("correction").isNotNull()).select(
        "window_start", "user_id", "correction", "stored_total", "right_total", "stored_threshold", "right_threshold")


def queue_dead_letters(msgs: DataFrame, changes: DataFrame) -> DataFrame:
    """Queue messages that give no alert input: undecodable, undated, late or without a customer."""
    messages = stored(dated_messages(msgs))
    marked = fraud.late_marked(messages.where(F.col("reason").isNull()).drop("reason"))
    on_time = marked.where(~F.col("late")).select(*fraud.TRANSACTION_COLUMNS, "delivery_tag", "received_at", "body")
    dropped = fraud.dropped_rows(fraud.enrich_at_time(on_time, holder_rows(changes), keep_unmatched=True),
                                 fraud.captured_customers(changes))
    kept = ["delivery_tag", "received_at", "body", "reason"]
    left_out = (messages.where(F.col("reason").isNotNull()).select(*kept)
                .unionByName(marked.where("late").withColumn("reason", F.lit("late")).select(*kept))
                .unionByName(dropped.select(*kept)))
    return left_out.select(F.lit("queue_msgs").alias("source"), F.lit(None).cast("int").alias("partition"),
                           F.col("delivery_tag").alias("position"), F.col("received_at").alias("arrived_at"), "reason",
                           F.col("body").cast("binary").alias("payload"))


def topic_dead_letters(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Topic records that give no alert input: invalid, without a user, late or without a customer."""
    intake = stored(transaction_topic_intake(records).select(
        "partition", "offset", "timestamp", "value", "reason", "user_id", "event_ts"))
    marked = fraud.late_marked_topic(intake.where(F.col("reason").isNull()).drop("reason"))
    customers = holder_rows(changes).where(F.col("op") != "D").select(F.col("id").alias("user_id")).distinct() \
        .withColumn("__known", F.lit(True))
    reason = (F.when(F.col("user_id").isNull(), F.lit("no_userid")).when(F.col("late"), F.lit("late"))
              .when(F.col("__known").isNull(), F.lit("unknown_customer")))
    valid = marked.join(customers, "user_id", "left").withColumn("reason", reason)
    kept = ["partition", "offset", "timestamp", "reason", "value"]
    left_out = intake.select(*kept).unionByName(valid.select(*kept)).where(F.col("reason").isNotNull())
    return left_out.select(F.lit("txn_topic").alias("source"), "partition", F.col("offset").alias("position"),
                           F.col("timestamp").alias("arrived_at"), "reason", F.col("value").alias("payload"))


def stolen_card_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Potentially stolen cards with their holders' present contact details."""
    msgs, changes = _inputs(spark, data_dir, "queue_msgs", "holder_changes")
    return stolen_cards(fraud.enriched_queue_transactions(msgs, changes), ch.current_customers(holder_rows(changes)))


def average_spend_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current customer's average credit spend from their real two-hour totals."""
    msgs, changes = _inputs(spark, data_dir, "queue_msgs", "holder_changes")
    return refreshed_spend(fraud.enriched_queue_transactions(msgs, changes), ch.current_customers(holder_rows(changes)))


def late_alert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account alerts that differ once late transactions are counted too."""
    msgs, changes = _inputs(spark, data_dir, "queue_msgs", "holder_changes")
    rows = fraud.enriched_queue_transactions_from(fraud.late_marked(queue_transactions(msgs)), changes, ["late"])
    return alert_corrections(fraud.account_alerts(rows), fraud.account_alerts(rows.where(~F.col("late"))))


def dead_letter_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of both transaction feeds that the alert jobs leave out, with its raw content and the reason."""
    msgs, records, changes = _inputs(spark, data_dir, "queue_msgs", "txn_topic", "holder_changes")
    return queue_dead_letters(msgs, changes).unionByName(topic_dead_letters(records, changes))


def cleared_customer_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values that the source has cleared but the current customer table still shows."""
    (changes,) = _inputs(spark, data_dir, "holder_changes")
    return ch.cleared_values(holder_rows(changes))
