"""Queue messages copied into an append-only topic, as a continuous query.

Each micro-batch's new deliveries are numbered after the last recorded
offset in arrival order (received_at, delivery_tag, body) and written as the
batch's own partition of the topic folder; the next offset is recorded with
the batch. A replayed micro-batch rewrites the same records under the same
offsets, so after a stop and restart no record is written twice or skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwatch.operators.scan import global_row_number, time_bucket
from spendwatch.sinks import documents
from spendwatch.sinks.documents import BATCH_COLUMN
from spendwatch.sources.queue import ARRIVAL_BUCKET_SECONDS, ARRIVAL_ORDER
from spendwatch.streaming.deliveries import new_deliveries


class QueueIngestJob:
    def __init__(self, spark: SparkSession, topic_dir: str):
        self.spark = spark
        self.dir = topic_dir.rstrip("/")

    def _next_offset(self, batch_id: int) -> int:
        path = f"{self.dir}/_offsets"
        if documents.path_exists(self.spark, path):
            rows = (self.spark.read.parquet(path).where(F.col(BATCH_COLUMN) < F.lit(batch_id))
                    .orderBy(F.col(BATCH_COLUMN).desc()).limit(1).collect())
            if rows:
                return int(rows[0].next_offset)
        return 0

    def process(self, batch: DataFrame, batch_id: int) -> None:
        start = self._next_offset(batch_id)
        rows = new_deliveries(batch, batch_id, f"{self.dir}/_seen").withColumn("__bucket", time_bucket("received_at", ARRIVAL_BUCKET_SECONDS))
        ranked = global_row_number(rows, "__bucket", ARRIVAL_ORDER + ["queue_name", "redelivered"], "__rank")
        records = ranked.select(F.col("queue_name").alias("topic"), (F.col("__rank") + F.lit(start)).alias("offset"),
                                F.encode("body", "UTF-8").alias("value"), F.col("received_at").alias("timestamp"),
                                "redelivered").persist()
        count = records.count()
        documents.write_batch(records, f"{self.dir}/records", batch_id)
        documents.write_batch(self.spark.range(1).select(F.lit(start + count).cast("long").alias("next_offset")),
                               f"{self.dir}/_offsets", batch_id)
        records.unpersist()

    def records(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.dir}/records").drop(BATCH_COLUMN)


def start_queue_ingest(queue: DataFrame, job: QueueIngestJob, checkpoint: str, available_now: bool = True):
    writer = queue.writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
