"""Ordered scans that stay parallel when one key holds a large share of rows.

A window over ``partitionBy(key).orderBy(order)`` sends every row of a key to
one task, and a window with no partition sends the whole table to one task.
The scans here split each key's ordered rows into buckets (ranges of the order
column), summarise each bucket, carry the summaries forward across buckets in
a small per-key window, and finish inside each bucket:

1. ``groupBy(key, bucket)`` summary (partial aggregation, small output);
2. a window over the summaries per key (one row per bucket, not per row);
3. join the carried value back on ``(key, bucket)`` and run the row-level
   window over ``partitionBy(key, bucket)``; the join and the window share one
   shuffle of the rows.

A bucket must never decrease as the order increases within a key.

Most keys have few rows. ``carry_scan`` splits only those with more than
``BUSY_ROWS``; all others take one plain window, with one shuffle and no
summaries.

Both scans read their rows twice, so they first store them: whatever the rows
are computed from is read and decoded once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendwatch.session import stored

#: A key with more rows than this is split into buckets.
BUSY_ROWS = 100_000


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def carry_scan(rows: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str],
               columns: Sequence[str], how: str = "last", include_current: bool = True) -> DataFrame:
    """Replace each of ``columns`` by a running value over earlier rows of its key.

    ``how='last'``: the last non-null value at or before the row in ``order``.
    ``how='max'``: the largest value.
    With ``include_current=False`` only strictly earlier rows count.
    ``order`` must be a total order within a key for a deterministic result.
    """
    if how not in ("last", "max"):
        raise ValueError(f"unknown scan {how!r}")
    keys, order = list(keys), _cols(order)
    rows = stored(rows)
    if not keys:
        return _split_scan(rows, keys, bucket, order, columns, how, include_current)
    if rows.count() <= BUSY_ROWS:
        return _key_scan(rows, keys, order, columns, how, include_current)
    busy = stored(rows.groupBy(*[F.col(k).alias(f"__busy_{k}") for k in keys]).agg(F.count("*").alias("__rows"))
                  .where(F.col("__rows") > BUSY_ROWS).drop("__rows"))
    if busy.isEmpty():
        return _key_scan(rows, keys, order, columns, how, include_current)
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__busy_{k}")) for k in keys])
    split = _split_scan(rows.join(F.broadcast(busy), same, "left_semi"), keys, bucket, order, columns, how, include_current)
    return split.unionByName(_key_scan(rows.join(F.broadcast(busy), same, "left_anti"), keys, order, columns, how, include_current))


def _running(columns: Sequence[str], how: str, parts: Sequence[str], order: list[Column], include_current: bool) -> dict[str, Column]:
    """The running value of each column within ``parts``."""
    window = Window.partitionBy(*parts).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow if include_current else -1)
    return {c: (F.last(c, ignorenulls=True) if how == "last" else F.max(c)).over(window) for c in columns}


def _key_scan(rows: DataFrame, keys: list[str], order: list[Column], columns: Sequence[str], how: str, include_current: bool) -> DataFrame:
    """Each key's rows in one task."""
    return rows.withColumns(_running(columns, how, keys, order, include_current))


def _split_scan(rows: DataFrame, keys: list[str], bucket: str, order: list[Column], columns: Sequence[str], how: str,
                include_current: bool) -> DataFrame:
    """Each bucket of a key in one task, with what the buckets before it carry over."""
    order_struct = F.struct(*order)
    if how == "last":
        summaries = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order_struct)).alias(c) for c in columns]
    else:
        summaries = [F.max(c).alias(c) for c in columns]
    per_bucket = rows.groupBy(*keys, bucket).agg(*summaries)

    over_buckets = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(bucket) \
        .rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(
        *keys, bucket,
        *[(F.last(c, ignorenulls=True) if how == "last" else F.max(c)).over(over_buckets).alias(f"__carry_{c}")
          for c in columns])

    joined = rows.join(carried, on=[*keys, bucket], how="left")
    running = _running(columns, how, [*keys, bucket], order, include_current)
    both = F.coalesce if how == "last" else F.greatest
    return joined.withColumns({c: both(running[c], F.col(f"__carry_{c}")) for c in columns}).drop(*[f"__carry_{c}" for c in columns])


def global_row_number(rows: DataFrame, bucket: str, order: Sequence[str], name: str) -> DataFrame:
    """A 0-based rank of every row in ``order`` over the whole table, without a
    single-partition window: count rows per bucket, turn the counts into
    offsets over the (few) buckets, then number rows within each bucket."""
    rows = stored(rows)
    counts = rows.groupBy(bucket).count()
    offsets = counts.select(
        bucket,
        F.coalesce(F.sum("count").over(Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__offset"))
    numbered = rows.join(offsets, on=bucket, how="inner")
    within = Window.partitionBy(bucket).orderBy(*_cols(order))
    return numbered.withColumn(name, (F.row_number().over(within) - 1 + F.col("__offset")).cast("long")) \
        .drop("__offset")


def time_bucket(ts: Column | str, seconds: int) -> Column:
    """Fixed-width buckets of a timestamp, aligned to the epoch."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def number_bucket(value: Column | str, width: int) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return F.floor(value / F.lit(width)).cast("long")
