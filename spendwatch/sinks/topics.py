"""Topic folders and job progress on shared storage.

A topic folder holds one sub-folder per topic (``topic=<name>``). Progress
records (the last log position written, the high-water marks of a stream) are
small tables under the job's folder, one row per completed batch, so a
restart reads the last completed batch and continues after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwatch.sinks.documents import BATCH_COLUMN, path_exists, write_batch


def write_topics(df: DataFrame, path: str, topic_col: str = "topic", batch_id: int | None = None) -> None:
    """Write records in one folder per topic.

    With ``batch_id`` these folders lie in one of the batch, and the write
    replaces an earlier one of the same batch, also for topics without records now.
    """
    if batch_id is None:
        df.write.mode("append").partitionBy(topic_col).parquet(path)
    else:
        write_batch(df, path, batch_id, by=topic_col)


def write_hashed(df: DataFrame, path: str, key_col: str, partitions: int) -> None:
    """Write records spread over ``partitions`` by a hash of the key."""
    (df.withColumn("partition", F.pmod(F.hash(F.col(key_col)), F.lit(partitions)))
       .repartition(partitions, "partition")
       .write.mode("overwrite").partitionBy("partition").parquet(path))


def record_progress(spark: SparkSession, path: str, batch_id: int, **values) -> None:
    """Record one completed batch's progress values (one row)."""
    cols = [F.lit(v).alias(k) for k, v in values.items()]
    write_batch(spark.range(1).select(*cols), path, batch_id)


def last_progress(spark: SparkSession, path: str, before: int | None = None) -> dict | None:
    """Progress values of the last completed batch (before a given one), or None before the first."""
    if not path_exists(spark, path):
        return None
    stored = spark.read.parquet(path)
    if before is not None:
        stored = stored.where(F.col(BATCH_COLUMN) < before)
    rows = stored.orderBy(F.col(BATCH_COLUMN).desc()).limit(1).collect()
    return rows[0].asDict() if rows else None
