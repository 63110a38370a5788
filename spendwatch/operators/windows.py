"""Event-time windows, spend totals, the alert rule and late-data rules.

Windows are tumbling, aligned to the Unix epoch, ``[start, end)``. Bounds
are computed arithmetically, so assignment is a projection and the grouping is
one ``HashAggregate`` with partial aggregation (a hot account is pre-summed in
every map task).

Money is summed as exact whole cents, and the alert comparison is decided on
that exact sum, so the result does not depend on summation order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendwatch.functions.columns import cents, exceeds_threshold
from spendwatch.operators.scan import carry_scan, time_bucket

WINDOW_SECONDS = 2 * 3600

# Lateness bound of the updating variant: a closed window may still be revised
# for this long after its end.
GRACE_SECONDS = 24 * 3600

# Arrival-time buckets for watermark scans over a whole log.
ARRIVAL_BUCKET_SECONDS = 60


def window_bounds(ts: Column | str, seconds: int = WINDOW_SECONDS) -> tuple[Column, Column]:
    ts = F.col(ts) if isinstance(ts, str) else ts
    start_s = F.floor(F.unix_seconds(ts) / F.lit(seconds)) * F.lit(seconds)
    start = F.timestamp_seconds(start_s)
    end = F.timestamp_seconds(start_s + F.lit(seconds))
    return start, end


def tumble(df: DataFrame, ts: str, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the row's single tumbling window."""
    start, end = window_bounds(ts, seconds)
    return df.withColumns({"window_start": start, "window_end": end})


def window_spend(df: DataFrame, ts: str, keys: Sequence[str | Column], amount: str = "amount",
                 threshold: str = "avg_credit_spend", seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per window and key: exact cent total, largest threshold, row count.

    Null keys form their own group. ``total_credit_spend`` is null when every
    amount is null.
    """
    windowed = tumble(df, ts, seconds)
    grouped = windowed.groupBy("window_start", "window_end", *keys).agg(
        F.sum(cents(amount)).alias("total_cents"),
        F.max(threshold).alias("avg_credit_spend"),
        F.count(F.lit(1)).alias("transactions"))
    return grouped.withColumn("total_credit_spend", F.col("total_cents").cast("double") / F.lit(100.0))


def over_threshold(spend: DataFrame) -> DataFrame:
    """Keep groups whose total is strictly above the threshold (exact cents)."""
    return spend.where(F.coalesce(exceeds_threshold(F.col("total_cents"), F.col("avg_credit_spend")),
                                  F.lit(False)))


def watermark_before(rows: DataFrame, event_ts: str, arrival_order: Sequence[str], arrival_time: str,
                     bucket_seconds: int = ARRIVAL_BUCKET_SECONDS, name: str = "watermark") -> DataFrame:
    """Add the largest ``event_ts`` among rows that arrived strictly earlier.

    A running maximum over the whole log: split into arrival-time buckets,
    carried across buckets by :func:`carry_scan`, never in one task.
    """
    r = rows.withColumns({name: F.col(event_ts), "__abucket": time_bucket(arrival_time, bucket_seconds)})
    scanned = carry_scan(r, [], "__abucket", list(arrival_order), [name], how="max", include_current=False)
    return scanned.drop("__abucket")


def late_flag(window_end: Column, watermark: Column, delay_seconds: int = 0) -> Column:
    """Late when the window end plus the delay is at or before the watermark."""
    end = window_end + F.make_interval(secs=F.lit(delay_seconds)) if delay_seconds else window_end
    return F.coalesce(end <= watermark, F.lit(False))


def alert_changes(rows: DataFrame, group: Sequence[str], order: str, amount: str = "amount",
                  threshold: str = "avg_credit_spend") -> DataFrame:
    """The change stream of an updating alert table.

    Rows are applied in ``order``; after each row its group's running totals
    decide: ``upsert`` when it passes and did not pass before or its totals
    changed, ``delete`` when it passed before and does not now, else nothing.
    Groups are small (they include the transaction's own second), so the
    window per group is cheap.
    """
    w = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = Window.partitionBy(*group).orderBy(order)
    run = rows.withColumns({
        "total_cents": F.sum(cents(amount)).over(w),
        "avg_credit_spend": F.max(threshold).over(w),
    })
    run = run.withColumn("__pass", F.coalesce(exceeds_threshold(F.col("total_cents"), F.col("avg_credit_spend")),
                                              F.lit(False)))
    run = run.withColumns({
        "__was": F.coalesce(F.lag("__pass").over(prev), F.lit(False)),
        "__prev_total": F.lag("total_cents").over(prev),
        "__prev_max": F.lag("avg_credit_spend").over(prev),
    })
    changed = ~F.col("total_cents").eqNullSafe(F.col("__prev_total")) | \
        ~F.col("avg_credit_spend").eqNullSafe(F.col("__prev_max"))
    action = (F.when(F.col("__pass") & (~F.col("__was") | changed), F.lit("upsert"))
              .when(F.col("__was") & ~F.col("__pass"), F.lit("delete")))
    out = run.withColumn("action", action).where(F.col("action").isNotNull())
    return out.withColumn("total_credit_spend", F.col("total_cents").cast("double") / F.lit(100.0)) \
        .drop("__pass", "__was", "__prev_total", "__prev_max")
