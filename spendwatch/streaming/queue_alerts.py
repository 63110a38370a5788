"""The queued-transaction alert job as one continuous query.

Both inputs are read as streams and unioned; each micro-batch is handled by
``QueueAlertJob.process`` with batch Spark jobs over state kept in shared
storage. Each batch reads the state of the batch before it and writes its own,
so a replayed micro-batch recomputes exactly what it wrote before. Waiting
transactions and open groups live in two folders that batches write in turn,
so their stored size follows what is waiting and open.

1. change events of the customer table join the stored history, which is cut
   by time, because a transaction may arrive any time after it happened;
2. new queued transactions are validated; each is late when its window end
   plus the lateness bound is at or before the largest event time among valid
   transactions that arrived before it (exact per row, carried across batches
   as ``max_event``); late ones are also recorded in ``rejects/``;
3. transactions wait in ``pending/`` until the change log has passed
   their event time (``max_change`` > event time), because an emitted row is
   never revised; the log is taken to be in commit order;
4. released transactions are enriched with the customer state at their time
   (as-of join with the periods of the history that they fall in) and appended to ``enriched/``; dropped
   ones go to ``rejects/`` with the reason;
5. alert groups keep running exact-cent totals of on-time rows in ``groups/``; a group that
   starts passing or changes totals is upserted in the keyed collection
   ``alerts/``, one that stops passing is deleted. A group leaves the state
   once no on-time transaction can reach it any more.

After a bounded run, ``flush`` releases every pending transaction. The final
collection does not depend on how the input was cut into micro-batches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwatch.functions.columns import exceeds_threshold, format_window_start, whole_number_key
from spendwatch.operators.windows import GRACE_SECONDS, late_flag, tumble, watermark_before
from spendwatch.plans import fraud
from spendwatch.session import stored
from spendwatch.sinks import documents
from spendwatch.sinks.documents import BATCH_COLUMN
from spendwatch.sources import cdc
from spendwatch.sources.queue import ARRIVAL_ORDER, queue_transactions
from spendwatch.sources.tables import HOLDER_CHANGES_SCHEMA, QUEUE_MSGS_SCHEMA
from spendwatch.streaming.deliveries import new_deliveries
from spendwatch.streaming.history import CustomerHistory

PENDING_COLUMNS = ["delivery_tag", "queue_name", "received_at", "redelivered", "body", "userid",
                   "transaction_timestamp", "event_ts", "amount", "ip_address", "transaction_id",
                   "credit_card_number", "late"]
PENDING_SCHEMA = (
    "delivery_tag bigint, queue_name string, received_at timestamp, redelivered boolean, body string, "
    "userid double, transaction_timestamp string, event_ts timestamp, amount double, ip_address string, "
    "transaction_id int, credit_card_number string, late boolean")

#: Rows of a micro-batch that one task of a shuffle should get.
ROWS_PER_TASK = 200_000

VERSION = "struct<deleted boolean, first_name string, last_name string, email string, avg_credit_spend double>"


def _struct_fields(ddl: str) -> str:
    parts = []
    for item in ddl.split(", "):
        name, typ = item.split(" ", 1)
        parts.append(f"{name.strip('`')}: {typ}")
    return ", ".join(parts)


UNION_SCHEMA = f"c struct<{_struct_fields(HOLDER_CHANGES_SCHEMA)}>, q struct<{_struct_fields(QUEUE_MSGS_SCHEMA)}>"


def union_inputs(changes_stream: DataFrame, queue_stream: DataFrame) -> DataFrame:
    """Both inputs in one stream: ``c`` holds a change row, ``q`` a delivery."""
    c_type = changes_stream.select(F.struct(*changes_stream.columns)).schema[0].dataType
    q_type = queue_stream.select(F.struct(*queue_stream.columns)).schema[0].dataType
    c = changes_stream.select(F.struct(*changes_stream.columns).alias("c"), F.lit(None).cast(q_type).alias("q"))
    q = queue_stream.select(F.lit(None).cast(c_type).alias("c"), F.struct(*queue_stream.columns).alias("q"))
    return c.unionByName(q)


def _null_safe_join(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
    cond = reduce(lambda a, b: a & b, [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in key])
    joined = left.alias("l").join(right.alias("r"), cond, "full_outer")
    rest_l = [c for c in left.columns if c not in key]
    rest_r = [c for c in right.columns if c not in key]
    matched_r = F.col(f"r.{key[0]}").isNotNull() | F.col("r.d_rows").isNotNull()
    keys = [F.when(matched_r, F.col(f"r.{k}")).otherwise(F.col(f"l.{k}")).alias(k) for k in key]
    return joined.select(*keys, *[F.col(f"l.{c}") for c in rest_l], *[F.col(f"r.{c}") for c in rest_r])


class QueueAlertJob:
    """State and per-batch logic of the queued-transaction alert job."""

    def __init__(self, spark: SparkSession, work_dir: str, by_account: bool = False,
                 grace_seconds: int = GRACE_SECONDS):
        self.spark = spark
        self.dir = work_dir.rstrip("/")
        self.by_account = by_account
        self.grace = grace_seconds
        if by_account:
            self.doc_key = ["window_start", "window_end", "user_id"]
            self.state_key = self.doc_key
        else:
            self.doc_key = ["window_start", *fraud.ALERT_K_GROUP]
            self.state_key = self.doc_key + ["window_end"]

    def _path(self, name: str) -> str:
        return f"{self.dir}/{name}"

    def _previous(self, batch_id: int) -> dict:
        """Progress of the last completed batch before ``batch_id``."""
        path = self._path("_progress")
        if documents.path_exists(self.spark, path):
            rows = (self.spark.read.parquet(path).where(F.col(BATCH_COLUMN) < F.lit(batch_id))
                    .orderBy(F.col(BATCH_COLUMN).desc()).limit(1).collect())
            if rows:
                return rows[0].asDict()
        return {BATCH_COLUMN: None, "max_change": None, "max_event": None}

    def _state(self, name: str, prev_batch, schema: str) -> DataFrame:
        if prev_batch is None:
            return self.spark.createDataFrame([], schema)
        return documents.read_or_empty(self.spark, self._state_path(name, prev_batch), schema)

    def _state_path(self, name: str, batch_id: int) -> str:
        """Batch numbers are consecutive, so a batch never replaces the state it starts from."""
        return f"{self._path(name)}-{int(batch_id) % 2}"

    def process(self, batch: DataFrame, batch_id: int, final: bool = False) -> None:
        """Handle one micro-batch, with shuffles sized to its rows: at least the
        cluster's task slots (one wave of tasks), more for a large batch."""
        prev = self._previous(batch_id)
        batch = batch.persist()
        rows = batch.count() + self._state("pending", prev[BATCH_COLUMN], PENDING_SCHEMA).count()
        parts = max(self.spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))
        # a streaming query hands over its batches in a session of its own
        key, sessions = "spark.sql.shuffle.partitions", [self.spark, batch.sparkSession]
        before = [s.conf.get(key) for s in sessions]
        for s in sessions:
            s.conf.set(key, str(parts))
        try:
            self._process(batch, batch_id, prev, final)
        finally:
            for s, value in zip(sessions, before):
                s.conf.set(key, value)
            batch.unpersist()

    def _process(self, batch: DataFrame, batch_id: int, prev: dict, final: bool) -> None:
        spark = self.spark
        changes = cdc.table_filter(batch.where(F.col("c").isNotNull()).select("c.*"), cdc.HOLDER_TABLE_PATTERN)
        max_change = _later(prev["max_change"], changes.agg(F.max("change_ts")).first()[0])
        history = CustomerHistory(spark, self._path("history"), batch_id)
        if not changes.isEmpty():
            history.add(changes)

        msgs = batch.where(F.col("q").isNotNull()).select("q.*")
        txns = tumble(queue_transactions(new_deliveries(msgs, batch_id, self._path("seen"))), "event_ts")
        marked = watermark_before(txns, "event_ts", ARRIVAL_ORDER, "received_at")
        if prev["max_event"] is not None:
            marked = marked.withColumn("watermark", F.greatest(F.col("watermark"),
                                                               F.lit(prev["max_event"]).cast("timestamp")))
        marked = stored(marked.withColumn("late", late_flag(F.col("window_end"), F.col("watermark"), self.grace)))
        max_event = _later(prev["max_event"], marked.agg(F.max("event_ts")).first()[0])

        pending = self._state("pending", prev[BATCH_COLUMN], PENDING_SCHEMA).unionByName(
            marked.select(*PENDING_COLUMNS))

        if final:
            ready, waiting = pending, pending.where(F.lit(False))
        elif max_change is None:
            ready, waiting = pending.where(F.lit(False)), pending
        else:
            h = F.lit(max_change).cast("timestamp")
            ready, waiting = pending.where(F.col("event_ts") < h), pending.where(F.col("event_ts") >= h)
        waiting.write.mode("overwrite").parquet(self._state_path("pending", batch_id))

        ready = ready.select(*fraud.TRANSACTION_COLUMNS, *fraud.LANDING_COLUMNS, "late")
        customers = ready.select(whole_number_key("userid").alias("customer_id")).where("customer_id is not null")
        if ready.isEmpty():
            joined = ready.select("*", F.lit(None).cast("long").alias("customer_id"), F.lit(None).cast(VERSION).alias("version"))
        else:
            joined = fraud.enrich_with_versions(ready, history.versions(customers, ready.select("event_ts")), keep_unmatched=True)
        joined = stored(joined)
        enriched = fraud.enriched_rows(joined, [*fraud.LANDING_COLUMNS, "late"])
        documents.write_batch(enriched.drop("late"), self._path("enriched"), batch_id)
        late = marked.where("late").select("delivery_tag", "received_at", "body", F.lit("late").alias("reason"))
        dropped = fraud.dropped_rows(joined, history.known(customers)).select("delivery_tag", "received_at", "body", "reason")
        documents.write_batch(late.unionByName(dropped), self._path("rejects"), batch_id)

        self._update_alerts(enriched.where(~F.col("late")), batch_id, prev[BATCH_COLUMN], max_event, max_change, final)
        documents.write_batch(
            spark.range(1).select(F.lit(max_change).cast("timestamp").alias("max_change"),
                                  F.lit(max_event).cast("timestamp").alias("max_event")),
            self._path("_progress"), batch_id)

    def _group_schema(self) -> str:
        if self.by_account:
            return ("window_start timestamp, window_end timestamp, user_id bigint, "
                    "total_cents bigint, avg_credit_spend double")
        return ("window_start string, userid double, credit_card_number string, full_name string, email string, "
                "transaction_timestamp string, window_end timestamp, total_cents bigint, avg_credit_spend double")

    def _update_alerts(self, enriched: DataFrame, batch_id: int, prev_batch, max_event, max_change,
                       final: bool) -> None:
        rows = tumble(enriched, "event_ts")
        if self.by_account:
            rows = rows.withColumn("user_id", F.col("customer_id"))
        else:
            rows = rows.withColumn("window_start", format_window_start("window_start"))
        delta = rows.groupBy(*self.state_key).agg(
            F.sum(F.round(F.col("amount") * 100).try_cast("long")).alias("d_cents"),
            F.max("avg_credit_spend").alias("d_max"),
            F.count(F.lit(1)).alias("d_rows"))
        before = self._state("groups", prev_batch, self._group_schema())
        merged = _null_safe_join(before, delta, self.state_key)
        total = F.when(F.col("d_rows").isNull(), F.col("total_cents")).when(
            F.col("total_cents").isNull() & F.col("d_cents").isNull(), F.lit(None).cast("long")).otherwise(
            F.coalesce(F.col("total_cents"), F.lit(0)) + F.coalesce(F.col("d_cents"), F.lit(0)))
        was = F.coalesce(exceeds_threshold(F.col("total_cents"), F.col("avg_credit_spend")), F.lit(False))
        merged = merged.select(*self.state_key, was.alias("__was"), "d_rows",
                               total.alias("total_cents"),
                               F.greatest(F.col("avg_credit_spend"), F.col("d_max")).alias("avg_credit_spend"))
        now = F.coalesce(exceeds_threshold(F.col("total_cents"), F.col("avg_credit_spend")), F.lit(False))
        merged = merged.withColumn("__now", now).persist()
        touched = F.col("d_rows").isNotNull()
        docs = merged.where(touched & (F.col("__now") | F.col("__was"))).select(
            documents.keyed_id(self.doc_key).alias("_id"), (~F.col("__now")).alias("_deleted"), *self.doc_key,
            (F.col("total_cents").cast("double") / F.lit(100.0)).alias("total_credit_spend"), "avg_credit_spend")
        documents.write_keyed_changes(docs, self._path("alerts"), batch_id)
        documents.compact_regularly(self.spark, self._path("alerts"), batch_id)
        state = merged.select(*self.state_key, "total_cents", "avg_credit_spend")
        if not final and max_event is not None and max_change is not None:
            bound = F.col("window_end") + F.make_interval(secs=F.lit(self.grace))
            closed = (bound <= F.lit(max_event).cast("timestamp")) & \
                (F.col("window_end") <= F.lit(max_change).cast("timestamp"))
            state = state.where(~closed)
        state.write.mode("overwrite").parquet(self._state_path("groups", batch_id))
        merged.unpersist()

    def flush(self, batch_id: int) -> None:
        """Release every pending transaction once the input is complete."""
        self.process(self.spark.createDataFrame([], UNION_SCHEMA), batch_id, final=True)

    def last_batch(self):
        # with a declared schema, because the folder is there before the first batch has written its file
        return documents.read_or_empty(self.spark, self._path("_progress"), f"{BATCH_COLUMN} bigint").agg(F.max(BATCH_COLUMN)).first()[0]

    def enriched(self) -> DataFrame:
        return self.spark.read.parquet(self._path("enriched")).drop(BATCH_COLUMN)

    def alerts(self) -> DataFrame | None:
        return documents.read_keyed(self.spark, self._path("alerts"))


def _later(a, b):
    if a is None:
        return b
    if b is None:
        return a
    return max(a, b)
