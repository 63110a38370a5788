"""As-of join: each event meets the version of its key in force at its time.

Spark has no as-of join operator and a range join on ``valid_from <= t <
valid_to`` compares every event of a key with every period of that key. Here
events and versions are unioned and ordered by time; each event takes the last
version at or before it. The ordered scan is :func:`carry_scan`, split by time
buckets per key, so a key with a third of all events is still spread over many
tasks and no pair of rows is ever formed.

Ties: a version at the same instant as an event counts (versions sort first),
and versions at the same instant are ordered by their log position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwatch.operators.scan import carry_scan, time_bucket

# Default time bucket, in seconds, for splitting one key's timeline. Size it so
# that the busiest key's rows in one bucket fit a task; smaller buckets mean
# more (narrow) bucket summaries for sparse keys.
TIME_BUCKET_SECONDS = 60

# Time given to versions that hold at any time (snapshot rows).
ALWAYS = "0001-01-01 00:00:00"


def asof_join(events: DataFrame, versions: DataFrame, event_key: str, event_time: str,
              version_key: str, version_time: Column, version_order: str,
              payload: Sequence[str], bucket_seconds: int = TIME_BUCKET_SECONDS,
              keep_unmatched: bool = False) -> DataFrame:
    """Attach to each event the payload of the latest version of its key with
    ``version_time <= event_time`` (latest by time, then ``version_order``).

    ``version_time`` may be null for versions valid at any time. The result has
    every event column plus a struct column ``version`` (null when no version
    qualifies; such events are dropped unless ``keep_unmatched``). Events with a
    null key or time never match. Repeated versions change nothing. The rows of
    both sides are stored once, so pass only the columns that are needed.
    """
    ev_cols = events.columns
    ev = events.select(
        F.col(event_key).cast("long").alias("__key"),
        F.col(event_time).alias("__t"),
        F.lit(1).alias("__side"),
        F.lit(None).cast("long").alias("__ord"),
        F.struct(*[F.col(c) for c in ev_cols]).alias("__event"),
        F.lit(None).cast(versions.select(F.struct(*payload)).schema[0].dataType).alias("version"),
    )
    vt = F.coalesce(version_time, F.lit(ALWAYS).cast("timestamp"))
    if not keep_unmatched:
        ev = ev.where(F.col("__key").isNotNull() & F.col("__t").isNotNull())
    vs = versions.where(F.col(version_key).isNotNull()).select(
        F.col(version_key).cast("long").alias("__key"),
        vt.alias("__t"),
        F.lit(0).alias("__side"),
        F.col(version_order).cast("long").alias("__ord"),
        F.lit(None).cast(ev.schema["__event"].dataType).alias("__event"),
        F.struct(*payload).alias("version"),
    )
    rows = ev.unionByName(vs).withColumn("__bucket", time_bucket("__t", bucket_seconds))
    scanned = carry_scan(rows, ["__key"], "__bucket", ["__t", "__side", "__ord"], ["version"], how="last")
    out = scanned.where(F.col("__side") == 1).select("__event.*", "version")
    return out if keep_unmatched else out.where(F.col("version").isNotNull())
