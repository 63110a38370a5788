"""Card-fraud jobs: enrich transactions with the customer's state and flag
two-hour windows whose spend exceeds the customer's threshold.

Two input paths exist:

- queued transactions (JSON messages) joined to the customer state in force at
  each transaction's time (the updating-table variant and the per-account
  reading of it);
- topic transactions (framed JSON) joined to the captured customer versions:
  to every version (the append-only variant as written), to the version in
  force at the time, or to the newest version.

Every job reads whole tables. The as-of joins never form pairs, and the
every-version alerts aggregate both sides before joining them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwatch.functions.columns import (cents, exceeds_threshold, format_window_start, full_name,
                                          whole_number_key)
from spendwatch.operators.asof import asof_join
from spendwatch.operators.changes import STATE_COLUMNS, customer_versions, newest_by_key
from spendwatch.operators.scan import global_row_number, time_bucket
from spendwatch.operators.windows import (GRACE_SECONDS, alert_changes, late_flag, over_threshold,
                                          tumble, watermark_before, window_bounds, window_spend)
from spendwatch.session import stored, use_job_settings
from spendwatch.sinks.documents import keyed_id
from spendwatch.sources.cdc import holder_events, holder_rows
from spendwatch.sources.queue import ARRIVAL_BUCKET_SECONDS, ARRIVAL_ORDER, queue_transactions
from spendwatch.sources.tables import read_table
from spendwatch.sources.topic import valid_topic_transactions

TRANSACTION_COLUMNS = ["userid", "credit_card_number", "amount", "transaction_timestamp", "event_ts"]
LANDING_COLUMNS = ["delivery_tag", "received_at", "body", "queue_name", "redelivered"]
ENRICHED_K_COLUMNS = ["userid", "credit_card_number", "amount", "transaction_timestamp", "full_name",
                      "avg_credit_spend", "email"]
ALERT_K_GROUP = ["userid", "credit_card_number", "full_name", "email", "transaction_timestamp"]
ENRICHED_F_COLUMNS = ["user_id", "credit_card_number", "amount", "transaction_timestamp", "first_name",
                      "last_name", "email", "avg_credit_spend"]
ALERT_F_GROUP = ["user_id", "credit_card_number", "first_name", "last_name", "email", "transaction_timestamp"]
#: Transactions of one customer that one task pairs with all its versions.
PAIRED_ROWS = 4096
ALERT_F_COLUMNS = ["window_start", "window_end", *ALERT_F_GROUP, "total_credit_spend", "avg_credit_spend"]


def _inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    use_job_settings(spark)
    return [read_table(spark, data_dir, n) for n in names]


# ---------------------------------------------------------------- queued path

def versions_in_force(events: DataFrame) -> DataFrame:
    """Customer versions with ``valid_from``: null for snapshot rows, which hold
    at any time, else the commit time."""
    return customer_versions(events).withColumn(
        "valid_from", F.when(F.col("op") != F.lit("R"), F.col("change_ts")))


def enrich_at_time(txns: DataFrame, events: DataFrame, keep_unmatched: bool = False) -> DataFrame:
    """Attach the customer state in force at each transaction's ``event_ts``.

    A whole-number ``userid`` is the customer id; a fractional one never
    matches. Adds ``customer_id`` and a ``version`` struct (``deleted`` plus the
    state columns); a change at the same instant as the transaction counts.
    """
    return enrich_with_versions(txns, versions_in_force(events), keep_unmatched)


def enrich_with_versions(txns: DataFrame, versions: DataFrame, keep_unmatched: bool = False) -> DataFrame:
    """:func:`enrich_at_time` from customer versions with ``valid_from``."""
    keyed = txns.withColumn("customer_id", whole_number_key("userid"))
    return asof_join(keyed, versions, "customer_id", "event_ts", "customer_id",
                     F.col("valid_from"), "seq", ["deleted", *STATE_COLUMNS], keep_unmatched=keep_unmatched)


def enriched_queue_transactions(msgs: DataFrame, changes: DataFrame, arrival: bool = False) -> DataFrame:
    """Queued transactions with the customer's state at their time; ``arrival``
    keeps the landing columns, which the stages in arrival order need."""
    return enriched_queue_transactions_from(queue_transactions(msgs), changes, LANDING_COLUMNS if arrival else [])


def enriched_queue_transactions_from(txns: DataFrame, changes: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Enrich already validated queued transactions (see ``queue_transactions``);
    ``extra`` columns of the transactions are carried along."""
    return enriched_rows(enrich_at_time(txns.select(*TRANSACTION_COLUMNS, *extra), holder_rows(changes)), extra)


def enriched_rows(joined: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The enriched transactions among the rows of ``enrich_at_time``."""
    return joined.where(~F.col("version.deleted")).select(
        "userid", "credit_card_number", "amount", "transaction_timestamp",
        full_name(F.col("version.first_name"), F.col("version.last_name")).alias("full_name"),
        F.col("version.avg_credit_spend").alias("avg_credit_spend"),
        F.col("version.email").alias("email"), "customer_id", "event_ts", *extra)


def dropped_rows(joined: DataFrame, customers: DataFrame) -> DataFrame:
    """The rows of ``enrich_at_time`` that are not enriched, each with one reason.

    ``customers`` has the ids (``customer_id``) of all customers that were ever captured.
    """
    dropped = joined.where(F.col("version").isNull() | F.col("version.deleted"))
    known = customers.select("customer_id").distinct().withColumn("__known", F.lit(True))
    reason = (F.when(F.col("customer_id").isNull(), F.lit("fractional_userid"))
              .when(F.col("version").isNotNull(), F.lit("deleted"))
              .when(F.col("__known").isNull(), F.lit("unknown_customer"))
              .otherwise(F.lit("not_yet_captured")))
    return dropped.join(known, on="customer_id", how="left").withColumn("reason", reason).drop("__known", "version")


def captured_customers(changes: DataFrame) -> DataFrame:
    """The ids of all customers in the change log, as ``customer_id``."""
    return holder_rows(changes).select(F.col("id").alias("customer_id"))


def unmatched_queue_transactions(msgs: DataFrame, changes: DataFrame) -> DataFrame:
    """Valid queued transactions that enrichment drops, each with one reason."""
    txns = queue_transactions(msgs).select(*TRANSACTION_COLUMNS, "delivery_tag", "received_at")
    dropped = dropped_rows(enrich_at_time(txns, holder_rows(changes), keep_unmatched=True), captured_customers(changes))
    return dropped.select("delivery_tag", "received_at", "userid", "transaction_timestamp", "amount", "reason")


def updating_alerts(enriched: DataFrame) -> DataFrame:
    spend = over_threshold(window_spend(enriched, "event_ts", ALERT_K_GROUP))
    return spend.select(format_window_start("window_start").alias("window_start"), *ALERT_K_GROUP,
                        "total_credit_spend", "avg_credit_spend")


def account_spend(enriched: DataFrame) -> DataFrame:
    spend = window_spend(enriched.withColumn("user_id", F.col("customer_id")), "event_ts", ["user_id"])
    return spend.select("window_start", "window_end", "user_id", "total_credit_spend", "avg_credit_spend",
                        "transactions", "total_cents")


def account_alerts(enriched: DataFrame) -> DataFrame:
    return over_threshold(account_spend(enriched)).select(
        "window_start", "window_end", "user_id", "total_credit_spend", "avg_credit_spend")


def with_arrival_no(rows: DataFrame) -> DataFrame:
    """Number rows 0, 1, ... in arrival order (received_at, delivery_tag, body)."""
    b = rows.withColumn("__abucket", time_bucket("received_at", ARRIVAL_BUCKET_SECONDS))
    # landing columns that can still tell two deliveries apart break full ties
    ties = [c for c in ("queue_name", "redelivered") if c in rows.columns]
    return global_row_number(b, "__abucket", ARRIVAL_ORDER + ties, "arrival_no").drop("__abucket")


def updating_alert_changes(enriched: DataFrame) -> DataFrame:
    rows = with_arrival_no(tumble(enriched, "event_ts"))
    rows = rows.withColumn("window_start", format_window_start("window_start"))
    changes = alert_changes(rows, ["window_start", *ALERT_K_GROUP], "arrival_no")
    return changes.select("arrival_no", "action", "window_start", *ALERT_K_GROUP, "total_credit_spend",
                          "avg_credit_spend")


def keyed_documents(changes: DataFrame, key: list[str]) -> DataFrame:
    """Apply upserts and deletes in order: each key ends with its last change,
    and only upserts leave a document. ``_id`` is the JSON of the whole key."""
    value_cols = [c for c in changes.columns if c not in key and c not in ("arrival_no", "action")]
    last = changes.groupBy(*key).agg(
        F.max_by(F.struct("action", *value_cols), F.col("arrival_no")).alias("c"))
    live = last.where(F.col("c.action") == "upsert")
    return live.select(keyed_id(key).alias("_id"), *key, *[F.col(f"c.{c}").alias(c) for c in value_cols])


def grace_status(enriched: DataFrame, grace_seconds: int = GRACE_SECONDS) -> DataFrame:
    rows = with_arrival_no(tumble(enriched, "event_ts"))
    rows = watermark_before(rows, "event_ts", ["arrival_no"], "received_at")
    wm = F.col("watermark")
    status = (F.when(wm.isNull() | (F.col("window_end") > wm), F.lit("on_time"))
              .when(~late_flag(F.col("window_end"), wm, grace_seconds), F.lit("revising"))
              .otherwise(F.lit("dropped")))
    return rows.select("arrival_no", "delivery_tag", "received_at", "transaction_timestamp", "window_end",
                       status.alias("status"))


def late_marked(txns: DataFrame, grace_seconds: int = GRACE_SECONDS) -> DataFrame:
    """Valid queued transactions with ``late``: whether the window end plus the
    lateness bound is at or before the largest event time among valid
    transactions that arrived earlier."""
    marked = watermark_before(tumble(txns, "event_ts"), "event_ts", ARRIVAL_ORDER, "received_at")
    return marked.withColumn("late", late_flag(F.col("window_end"), F.col("watermark"), grace_seconds)) \
        .drop("window_start", "window_end", "watermark")


def on_time_queue_transactions(msgs: DataFrame, grace_seconds: int = GRACE_SECONDS) -> DataFrame:
    """Valid queued transactions that are not late under the lateness bound."""
    return late_marked(queue_transactions(msgs), grace_seconds).where(~F.col("late")).drop("late")


# ----------------------------------------------------------------- topic path

def every_version_join(txns: DataFrame, events: DataFrame) -> DataFrame:
    """Each valid transaction paired with every non-delete version of its customer.

    A busy customer's pairs are far more than its rows, so its transactions are dealt into groups of about
    ``PAIRED_ROWS``, each of which meets a copy of the versions in a task of its own. ``txns`` is read twice.
    """
    spark = txns.sparkSession
    txns = txns.select("user_id", "credit_card_number", "amount", "event_ts")
    busy = txns.groupBy("user_id").agg(F.ceil(F.count("*") / PAIRED_ROWS).cast("int").alias("groups")).where("groups > 1")
    versions = events.where(F.col("op") != "D").select(
        F.col("id").alias("user_id"), "first_name", "last_name", "email", "avg_credit_spend")
    groups = F.coalesce("groups", F.lit(1))
    dealt = txns.join(F.broadcast(busy), "user_id", "left").withColumn(
        "group", F.pmod(F.xxhash64("event_ts", "amount", "credit_card_number"), groups).cast("int")).drop("groups")
    copied = versions.join(F.broadcast(busy), "user_id", "left").withColumn(
        "group", F.explode(F.sequence(F.lit(0), groups - 1))).drop("groups")
    # a given number of partitions, because Spark would unite those that are small before they are joined
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    key = ["user_id", "group"]
    return copied.repartition(parts, *key).join(dealt.repartition(parts, *key).hint("merge"), key).select(
        "user_id", "credit_card_number", "amount", F.col("event_ts").alias("transaction_timestamp"),
        "first_name", "last_name", "email", "avg_credit_spend")


def every_version_alerts(txns: DataFrame, events: DataFrame) -> DataFrame:
    """Alerts over the every-version join without building the pairs.

    A group is (window, transaction part, version part). Its total is the
    transaction part's cent sum times the number of versions in the version
    part, and its threshold the version part's largest. So both sides are
    aggregated first (partial aggregation handles hot keys) and only the
    aggregates are joined.
    """
    parts = tumble(txns, "event_ts").groupBy("window_start", "window_end", "user_id", "credit_card_number",
                                          F.col("event_ts").alias("transaction_timestamp")).agg(
        F.sum(cents("amount")).alias("t_cents"))
    return alerts_of_parts(parts, events)


def alerts_of_parts(parts: DataFrame, events: DataFrame) -> DataFrame:
    """Alerts from transaction parts (window, account, card, time and their ``t_cents``) and the distinct
    events of their customers."""
    v = events.where(F.col("op") != "D").groupBy(
        F.col("id").alias("user_id"), "first_name", "last_name", "email").agg(
        F.count(F.lit(1)).alias("v_count"), F.max("avg_credit_spend").alias("avg_credit_spend"))
    # both sides grow with the logs, and the size of a micro-batch is not known: never gather one on the driver
    g = parts.join(v.hint("merge"), on="user_id", how="inner").withColumn("total_cents", F.col("t_cents") * F.col("v_count"))
    kept = g.where(F.coalesce(exceeds_threshold(F.col("total_cents"), F.col("avg_credit_spend")), F.lit(False)))
    return kept.withColumn("total_credit_spend", F.col("total_cents").cast("double") / F.lit(100.0)) \
        .select(*ALERT_F_COLUMNS)


def asof_version_join(txns: DataFrame, events: DataFrame) -> DataFrame:
    """Each valid transaction with the logged version in force at its time."""
    versions = events.withColumn("valid_from", F.when(F.col("op") != F.lit("R"), F.col("change_ts")))
    joined = asof_join(txns.select("user_id", "credit_card_number", "amount", "event_ts"), versions, "user_id",
                       "event_ts", "id", F.col("valid_from"), "seq", ["op", *STATE_COLUMNS])
    return joined.where(F.col("version.op") != "D").select(
        "user_id", "credit_card_number", "amount", F.col("event_ts").alias("transaction_timestamp"),
        *[F.col(f"version.{c}").alias(c) for c in ["first_name", "last_name", "email", "avg_credit_spend"]])


def newest_version_join(txns: DataFrame, events: DataFrame) -> DataFrame:
    """Each valid transaction with its customer's newest logged row (none when deleted)."""
    newest = newest_by_key(events.select("id", "seq", "op", *STATE_COLUMNS)).where(F.col("op") != "D")
    return txns.join(newest.withColumnRenamed("id", "user_id"), on="user_id", how="inner").select(
        "user_id", "credit_card_number", "amount", F.col("event_ts").alias("transaction_timestamp"),
        "first_name", "last_name", "email", "avg_credit_spend")


def append_alerts(enriched: DataFrame) -> DataFrame:
    spend = over_threshold(window_spend(enriched, "transaction_timestamp", ALERT_F_GROUP))
    return spend.select(*ALERT_F_COLUMNS)


def append_documents(alerts: DataFrame) -> DataFrame:
    """Alert documents under an id made of the whole group key.

    Every alert is emitted once, so its group names its position in the alert
    log, and a replay in whatever batches gives the same ids.
    """
    doc_id = F.sha2(keyed_id(["window_start", "window_end", *ALERT_F_GROUP]), 256)
    return alerts.select(doc_id.alias("_id"), *ALERT_F_COLUMNS)


def late_marked_topic(txns: DataFrame, delay_seconds: int = 0) -> DataFrame:
    """Valid topic transactions marked late under a watermark equal to the
    largest earlier event time (arrival: record timestamp, partition, offset)."""
    _, end = window_bounds("event_ts")
    rows = txns.withColumn("window_end", end)
    marked = watermark_before(rows, "event_ts", ["timestamp", "partition", "offset"], "timestamp")
    return marked.withColumn("late", late_flag(F.col("window_end"), F.col("watermark"), delay_seconds))


def topic_late_rows(records: DataFrame) -> DataFrame:
    """The valid transactions of the topic, marked late without any allowance for disorder."""
    return late_marked_topic(valid_topic_transactions(records).select(
        "partition", "offset", "timestamp", "event_ts", "user_id", "amount"))


def closed_window_totals(records: DataFrame) -> DataFrame:
    """Per window and user, totals of on-time rows, for windows the final
    watermark has passed; each group once."""
    marked = topic_late_rows(records)
    final_wm = marked.select(F.max("event_ts")).scalar()
    on_time = tumble(marked.where(~F.col("late")), "event_ts")
    grouped = on_time.groupBy("window_start", "window_end", "user_id").agg(
        F.sum(cents("amount")).alias("total_cents"), F.count(F.lit(1)).alias("transactions"))
    closed = grouped.where(F.col("window_end") <= final_wm)
    return closed.select("window_start", "window_end", "user_id",
                         (F.col("total_cents").cast("double") / F.lit(100.0)).alias("total_amount"),
                         "transactions")


# --------------------------------------------------------- registered queries

def enriched_transactions_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queued transactions enriched with the customer state at their time."""
    msgs, changes = _inputs(spark, data_dir, "queue_msgs", "holder_changes")
    return enriched_queue_transactions(msgs, changes).select(*ENRICHED_K_COLUMNS)


def unmatched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid queued transactions that enrichment drops, with the reason."""
    msgs, changes = _inputs(spark, data_dir, "queue_msgs", "holder_changes")
    return unmatched_queue_transactions(msgs, changes)


def tumble_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each enriched queued transaction with its two-hour window bounds."""
    msgs, changes = _inputs(spark, data_dir, "queue_msgs", "holder_changes")
    rows = tumble(enriched_queue_transactions(msgs, changes), "event_ts")
    return rows.select("userid", "transaction_timestamp", "amount", "window_start", "window_end")


def window_spend_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per window and the updating variant's full group key, unfiltered."""
    msgs, changes = _inputs(spark, data_dir, "queue_msgs", "holder_changes")
    spend = window_spend(enriched_queue_transactions(msgs, changes), "event_ts", ALERT_K_GROUP)
    return spend.select("window_start", "window_end", *ALERT_K_GROUP, "total_credit_spend", "avg_credit_spend")


def account_window_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per window and account, unfiltered, with the row count."""
    msgs, changes = _inputs(spark, data_dir, "queue_msgs", "holder_changes")
    return account_spend(enriched_queue_transactions(msgs, changes)).drop("total_cents")


def stolen_card_updating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts grouped as the updating-table variant writes them."""
    msgs, changes = _inputs(spark, data_dir, "queue_msgs", "holder_changes")
    return updating_alerts(enriched_queue_transactions(msgs, changes))


def stolen_card_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose two-hour card spend exceeds their threshold."""
    msgs, changes = _inputs(spark, data_dir, "queue_msgs", "holder_changes")
    return account_alerts(enriched_queue_transactions(msgs, changes))


def alert_changes_updating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserts and deletes of the updating alert table, in arrival order."""
    msgs, changes = _inputs(spark, data_dir, "queue_msgs", "holder_changes")
    return updating_alert_changes(enriched_queue_transactions(msgs, changes, arrival=True))


def alert_documents_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed alert collection after all upserts and deletes."""
    msgs, changes = _inputs(spark, data_dir, "queue_msgs", "holder_changes")
    ch = updating_alert_changes(enriched_queue_transactions(msgs, changes, arrival=True))
    return keyed_documents(ch, ["window_start", *ALERT_K_GROUP])


def window_grace_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time, revising or dropped, under a 24-hour grace."""
    msgs, changes = _inputs(spark, data_dir, "queue_msgs", "holder_changes")
    return grace_status(enriched_queue_transactions(msgs, changes, arrival=True))


def enriched_transactions_f(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic transactions paired with every captured version of their customer."""
    records, changes = _inputs(spark, data_dir, "txn_topic", "holder_changes")
    txns = stored(valid_topic_transactions(records).select("user_id", "credit_card_number", "amount", "event_ts"))
    return every_version_join(txns, holder_events(changes))


def stolen_card_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append-variant alerts over the every-version join."""
    records, changes = _inputs(spark, data_dir, "txn_topic", "holder_changes")
    return every_version_alerts(valid_topic_transactions(records), holder_events(changes))


def enriched_transactions_f_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic transactions with the customer version in force at their time."""
    records, changes = _inputs(spark, data_dir, "txn_topic", "holder_changes")
    return asof_version_join(valid_topic_transactions(records), holder_rows(changes))


def join_newest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic transactions with their customer's newest captured version."""
    records, changes = _inputs(spark, data_dir, "txn_topic", "holder_changes")
    return newest_version_join(valid_topic_transactions(records), holder_rows(changes))


def stolen_card_append_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append-variant alert groups over the as-of join (one version per transaction)."""
    records, changes = _inputs(spark, data_dir, "txn_topic", "holder_changes")
    return append_alerts(asof_version_join(valid_topic_transactions(records), holder_rows(changes)))


def stolen_card_append_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append-variant alert groups over the newest-version join."""
    records, changes = _inputs(spark, data_dir, "txn_topic", "holder_changes")
    return append_alerts(newest_version_join(valid_topic_transactions(records), holder_rows(changes)))


def alert_documents_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append-only alert documents under replay-stable ids."""
    records, changes = _inputs(spark, data_dir, "txn_topic", "holder_changes")
    return append_documents(every_version_alerts(valid_topic_transactions(records), holder_events(changes)))


def late_rows_zero_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic transactions marked late under a zero-delay watermark."""
    (records,) = _inputs(spark, data_dir, "txn_topic")
    return topic_late_rows(records).select("partition", "offset", "event_ts", "window_end", "late")


def emit_on_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed two-hour account totals of on-time topic transactions."""
    (records,) = _inputs(spark, data_dir, "txn_topic")
    return closed_window_totals(records)


def topic_account_alerts(txns: DataFrame, events: DataFrame) -> DataFrame:
    """Per-account two-hour alerts over topic transactions joined to the version
    in force at their time."""
    enriched = asof_version_join(txns, events).withColumn("event_ts", F.col("transaction_timestamp"))
    spend = window_spend(enriched, "event_ts", ["user_id"])
    return over_threshold(spend).select("window_start", "window_end", "user_id", "total_credit_spend",
                                        "avg_credit_spend")


def unmatched_topic(txns: DataFrame, events: DataFrame) -> DataFrame:
    """Valid topic transactions that the as-of join drops, with the reason."""
    versions = events.withColumn("valid_from", F.when(F.col("op") != F.lit("R"), F.col("change_ts")))
    joined = asof_join(txns.select("partition", "offset", "user_id", "event_ts", "amount"), versions, "user_id",
                       "event_ts", "id", F.col("valid_from"), "seq", ["op"], keep_unmatched=True)
    dropped = joined.where(F.col("version").isNull() | (F.col("version.op") == "D"))
    known = events.select(F.col("id").alias("user_id")).distinct().withColumn("__known", F.lit(True))
    dropped = dropped.join(known, on="user_id", how="left")
    reason = (F.when(F.col("version").isNotNull(), F.lit("deleted"))
              .when(F.col("__known").isNull(), F.lit("unknown_customer"))
              .otherwise(F.lit("not_yet_captured")))
    return dropped.select("partition", "offset", "user_id", F.col("event_ts").alias("transaction_timestamp"),
                          "amount", reason.alias("reason"))


def stolen_card_by_account_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose two-hour topic spend exceeds the threshold in force at each transaction."""
    records, changes = _inputs(spark, data_dir, "txn_topic", "holder_changes")
    return topic_account_alerts(valid_topic_transactions(records), holder_rows(changes))


def unmatched_topic_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid topic transactions without a customer version at their time, with the reason."""
    records, changes = _inputs(spark, data_dir, "txn_topic", "holder_changes")
    return unmatched_topic(valid_topic_transactions(records), holder_rows(changes))
