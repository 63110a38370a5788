"""Change-log operators: from captured row events to tables.

Events are full row images with ``seq`` (log position), ``op`` (R snapshot,
I insert, U update, D delete) and ``change_ts``. Log order is ``seq``. A D
event ends a key's state: values before it never carry past it.

Every aggregation here is a single ``groupBy`` with partial (map-side)
aggregation, so a key with a very long run of changes is pre-reduced in each
map task. Running states use :func:`carry_scan`, which never puts one key's
whole history into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwatch.functions.columns import DOB_MASK
from spendwatch.operators.scan import carry_scan, number_bucket

STATE_COLUMNS = ["first_name", "last_name", "email", "avg_credit_spend"]

# Default width, in log positions, of one bucket of a key's ordered history.
SEQ_BUCKET = 1 << 22


def _is_delete(op: Column | str = "op") -> Column:
    op = F.col(op) if isinstance(op, str) else op
    return op == F.lit("D")


def latest_by_offset(events: DataFrame, key: str = "id", columns: Sequence[str] = STATE_COLUMNS,
                     order: str = "seq", op: str = "op", ignore_nulls: bool = True) -> DataFrame:
    """Per key, the last non-null value of each column in log order, counting
    only events after the key's last delete; keys whose last event is a delete
    are absent. With ``ignore_nulls=False`` it is the newest event as a whole,
    so a value that the source has cleared is null.

    One aggregation: for each column the candidates are the rows where it is
    not null and the delete rows; the highest-ordered candidate gives the value,
    and a delete candidate gives null.
    """
    return folded_state(events, key, columns, order, op, ignore_nulls).where(~F.col("deleted")).drop(order, "deleted")


def folded_state(events: DataFrame, key: str = "id", columns: Sequence[str] = STATE_COLUMNS, order: str = "seq",
                 op: str = "op", ignore_nulls: bool = True) -> DataFrame:
    """The state of every key after its last event: ``order`` of that event, whether it is ``deleted``, and the columns.

    Values are those of :func:`latest_by_offset`; a deleted key has none.
    """
    d = _is_delete(op)
    aggs = [F.max_by(F.when(~d, F.col(c)), F.when(d | F.col(c).isNotNull() | F.lit(not ignore_nulls), F.col(order))).alias(c)
            for c in columns]
    state = events.groupBy(key).agg(*aggs, F.max(order).alias(order), F.max(F.when(d, F.col(order))).alias("__last_delete"))
    return state.withColumn("deleted", F.col("__last_delete").eqNullSafe(F.col(order))).drop("__last_delete")


def current_customers(events: DataFrame, ignore_nulls: bool = True) -> DataFrame:
    """The current-customer table: one row per live customer, dob masked."""
    state = latest_by_offset(events, ignore_nulls=ignore_nulls)
    return state.select(F.col("id").alias("customer_id"), "first_name", "last_name",
                        F.lit(DOB_MASK).alias("dob"), "email", "avg_credit_spend")


def cleared_values(events: DataFrame) -> DataFrame:
    """Values that a customer's newest event no longer has but the current-customer table still shows.

    One row per customer and column, with the event that last had a value and
    the customer's next event, which cleared it. Repeated events change nothing.
    """
    d = _is_delete()
    state = events.groupBy("id").agg(
        F.max("seq").alias("last"), F.max(F.when(d, F.col("seq"))).alias("last_delete"),
        *[F.max(F.when(~d & F.col(c).isNotNull(), F.col("seq"))).alias(c) for c in STATE_COLUMNS])
    kept = state.select("id", "last", "last_delete", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("kept_seq")) for c in STATE_COLUMNS])))
    after_delete = F.col("last_delete").isNull() | ((F.col("last_delete") < F.col("kept_seq")) &
                                                    (F.col("last_delete") < F.col("last")))
    cleared = kept.where((F.col("kept_seq") < F.col("last")) & after_delete)
    later = events.select("id", "seq", "change_ts").join(cleared, "id").where(F.col("seq") > F.col("kept_seq"))
    return later.groupBy(F.col("id").alias("customer_id"), "column_name", "kept_seq").agg(
        F.min("seq").alias("cleared_seq"), F.min_by("change_ts", "seq").alias("cleared_at"))


def customers_as_of(events: DataFrame, at) -> DataFrame:
    """The current-customer table as it stood at ``at``: snapshot rows always
    count, other events when committed at or before ``at``."""
    at_col = F.lit(at).cast("timestamp") if not isinstance(at, Column) else at
    qualifying = events.where((F.col("op") == "R") | (F.col("change_ts") <= at_col))
    return current_customers(qualifying)


def customer_versions(events: DataFrame, bucket_width: int = SEQ_BUCKET, within: Sequence[str] = ()) -> DataFrame:
    """The state of each customer after every event, in log order.

    The event's ``op`` is kept. A delete row has ``deleted`` true and null values. Other rows carry, per
    column, the last non-null value since the key's last delete. Events that differ in the columns ``within``
    belong to separate histories.
    """
    d = _is_delete("op")
    cand = {f"__s_{c}": F.when(d | F.col(c).isNotNull(), F.struct(F.when(~d, F.col(c)).alias("v")))
            for c in STATE_COLUMNS}
    rows = events.select("seq", "change_ts", "op", F.col("id").alias("customer_id"), *within,
                         number_bucket("seq", bucket_width).alias("__bucket"),
                         *[v.alias(k) for k, v in cand.items()])
    filled = carry_scan(rows, ["customer_id", *within], "__bucket", ["seq"], list(cand), how="last")
    return filled.select("seq", "change_ts", "customer_id", "op", d.alias("deleted"),
                         *[F.col(f"__s_{c}")["v"].alias(c) for c in STATE_COLUMNS])


def validity_ranges(versions: DataFrame, bucket_width: int = SEQ_BUCKET) -> DataFrame:
    """Turn versions into non-overlapping validity periods per customer.

    Each event opens a period from its ``change_ts`` to the next event's
    (``valid_to`` null for the last). A snapshot row that is the customer's first
    event holds at any earlier time too, so its ``valid_from`` is null. Delete
    periods and empty periods are dropped. The next event is found with a
    reversed :func:`carry_scan`, so a customer with a long history is still
    split across tasks.
    """
    rev = versions.select(
        "*",
        (-F.unix_micros("change_ts")).alias("__neg_ts"), (-F.col("seq")).alias("__neg_seq"),
        (-number_bucket("seq", bucket_width)).alias("__neg_bucket"),
        F.col("change_ts").alias("valid_to"))
    nxt = carry_scan(rev, ["customer_id"], "__neg_bucket", ["__neg_ts", "__neg_seq"], ["valid_to"],
                     how="last", include_current=False)
    first = versions.groupBy("customer_id").agg(F.min(F.struct("change_ts", "seq", "op")).alias("e")) \
        .where(F.col("e.op") == "R").select(F.col("e.seq").alias("seq"), F.lit(True).alias("__first"))
    opened = nxt.join(first, on="seq", how="left").withColumn(
        "valid_from", F.when(F.col("__first").isNull(), F.col("change_ts")))
    empty = F.coalesce(F.col("valid_from") >= F.col("valid_to"), F.lit(False))
    return opened.where(~F.col("deleted") & ~empty).select("customer_id", "valid_from", "valid_to", "seq",
                                                            *STATE_COLUMNS)


def compact_topics(events: DataFrame, topic: Column) -> DataFrame:
    """Keep each key's newest event per topic; a delete stays as a tombstone
    with null values."""
    value_cols = ["first_name", "last_name", "dob", "email", "avg_credit_spend"]
    newest = events.withColumn("topic", topic).groupBy("topic", "id").agg(
        F.max_by(F.struct("seq", "op", "change_ts", *value_cols), F.col("seq")).alias("e"))
    tomb = F.col("e.op") == "D"
    return newest.select("topic", "id", F.col("e.seq").alias("seq"), F.col("e.op").alias("op"),
                         F.col("e.change_ts").alias("change_ts"), tomb.alias("tombstone"),
                         *[F.when(~tomb, F.col(f"e.{c}")).alias(c) for c in value_cols])


def merge_changes(target: DataFrame, events: DataFrame, key: str = "id",
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Apply insert, update and delete events to a keyed table.

    Only each key's last I/U/D event matters: I and U put the full row image at
    the key, D removes it. Keys without events keep their target row.
    """
    columns = list(columns or [c for c in target.columns if c != key])
    applied = events.where(F.col("op").isin("I", "U", "D"))
    last = applied.groupBy(key).agg(F.max_by(F.struct("op", *columns), F.col("seq")).alias("e"))
    merged = target.alias("t").join(last.alias("c"), on=key, how="full_outer")
    has_event = F.col("c.e").isNotNull()
    keep = ~has_event | (F.col("c.e.op") != "D")
    return merged.where(keep).select(
        key, *[F.when(has_event, F.col(f"c.e.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in columns])


def threshold_bump(holders: DataFrame, name: str) -> DataFrame:
    """Add one to the spend threshold of every holder whose first name equals
    ``name`` exactly; a null first name never matches."""
    hit = F.col("first_name") == F.lit(name)
    return holders.withColumn("avg_credit_spend",
                              F.when(hit, F.col("avg_credit_spend") + F.lit(1.0)).otherwise(F.col("avg_credit_spend")))


def rows_with_first_name(holders: DataFrame, name: str) -> DataFrame:
    """Holder rows whose first name equals a bound parameter (never spliced into text)."""
    return holders.sparkSession.sql("SELECT * FROM {holders} WHERE first_name = :name",
                                    args={"name": name}, holders=holders)


def newest_by_key(events: DataFrame, key: str = "id") -> DataFrame:
    """Each key's event with the largest ``seq``, as logged."""
    cols = [c for c in events.columns if c != key]
    newest = events.groupBy(key).agg(F.max_by(F.struct(*cols), F.col("seq")).alias("e"))
    return newest.select(key, "e.*")


__all__ = [
    "STATE_COLUMNS", "latest_by_offset", "current_customers", "folded_state", "cleared_values", "customers_as_of", "customer_versions",
    "validity_ranges", "compact_topics", "merge_changes", "threshold_bump", "rows_with_first_name",
    "newest_by_key",
]
