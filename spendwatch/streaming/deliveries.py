"""Telling new deliveries of a followed queue from copies that landed before.

A copy equals its delivery in every column, the landing time included. So the hashes of all deliveries are stored by
landing day, and a micro-batch is compared with the days that its own rows name: however long the queue is followed,
nothing is kept in streaming state, and a copy that turns up weeks later is still known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwatch.sinks import documents

_SEEN = "h1 bigint, h2 bigint, batch bigint, day date"


def new_deliveries(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """The distinct rows of a micro-batch that no earlier one has had; stores their hashes below ``path``.

    A replayed micro-batch gives the same rows again.
    """
    spark = batch.sparkSession
    row = F.to_json(F.struct(*batch.columns), {"ignoreNullFields": "false"})
    marks = {"h1": F.xxhash64(row), "h2": F.xxhash64(F.lit(1), row), "day": F.to_date("received_at")}
    days = [r.day for r in batch.select(marks["day"].alias("day")).distinct().collect()]
    seen = documents.read_or_empty(spark, path, _SEEN).where(F.col("day").isin(days) & (F.col("batch") < batch_id)).select(*marks)
    # the hashes to store are made distinct by themselves, so the messages are moved once
    hashes = batch.select(*[c.alias(name) for name, c in marks.items()]).distinct()
    documents.write_batch(hashes.join(seen, list(marks), "left_anti"), path, batch_id, by="day")
    return batch.distinct().withColumns(marks).join(seen, list(marks), "left_anti").select(*batch.columns)
