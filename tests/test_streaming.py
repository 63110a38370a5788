"""Sinks replay safely, and the continuous jobs end where the batch jobs do,
whatever the micro-batch boundaries and across a stop and restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from spendwatch.operators.changes import current_customers
from spendwatch.sources.cdc import holder_events
from spendwatch.sources.queue import queue_json_decode
from spendwatch.sources.tables import read_table, stream_table

from helpers import assert_same, rows_of


def _split(spark, src_dir: str, dst_dir: str, name: str, order: str, parts: int, upto: int | None = None):
    """Copy one relation into ``parts`` files by ranges of ``order``, written in
    order so that a file stream reads them in that order."""
    df = read_table(spark, src_dir, name)
    ranked = df.withColumn("__p", F.ntile(parts).over(
        Window.orderBy(order)))
    for p in range(1, (upto or parts) + 1):
        ranked.where(F.col("__p") == p).drop("__p").coalesce(1).write.mode("append") \
            .parquet(os.path.join(dst_dir, f"{name}.parquet"))


def test_queue_ingest_restart_writes_each_record_once(spark, sf0001):
    from spendwatch.sources.queue import queue_ingest
    from spendwatch.streaming.ingest import QueueIngestJob, start_queue_ingest

    data = tempfile.mkdtemp(prefix="qi-data-")
    work = tempfile.mkdtemp(prefix="qi-work-")
    _split(spark, sf0001, data, "queue_msgs", "received_at", 3, upto=2)
    job = QueueIngestJob(spark, f"{work}/topic")
    start_queue_ingest(stream_table(spark, data, "queue_msgs", 1), job, f"{work}/ckpt").awaitTermination()
    # the last file lands while the job is stopped
    df = read_table(spark, sf0001, "queue_msgs")
    df.withColumn("__p", F.ntile(3).over(Window.orderBy("received_at"))).where("__p = 3").drop("__p") \
        .coalesce(1).write.mode("append").parquet(os.path.join(data, "queue_msgs.parquet"))
    start_queue_ingest(stream_table(spark, data, "queue_msgs", 1), job, f"{work}/ckpt").awaitTermination()
    got = job.records()
    assert got.count() == got.select("offset").distinct().count()
    assert_same(rows_of(got), rows_of(queue_ingest(df)))
