"""Change-capture and customer-table jobs over the holder table and its log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendwatch.functions.columns import DOB_MASK, full_name, mask_fields, numeric_best_fit
from spendwatch.operators import changes as ch
from spendwatch.session import use_job_settings
from spendwatch.sources import cdc
from spendwatch.sources.tables import read_table

# Snapshot time of the captured holder table.
SNAPSHOT_AT = "2026-02-28 22:00:00"

# Moment at which the current-customer table is rebuilt by customers_as_of.
AS_OF = "2026-03-15 12:00:00"

# First name whose threshold the update job raises (the parameter's default).
BUMP_FIRST_NAME = "Drogri"

# Schema ids used when publishing framed records.
HOLDER_SCHEMA_ID = 300001


def _inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    use_job_settings(spark)
    return [read_table(spark, data_dir, n) for n in names]


def cdc_snapshot(spark: SparkSession, data_dir: str, at: str = SNAPSHOT_AT) -> DataFrame:
    """Every holder row as a snapshot event stamped with the snapshot time."""
    (table,) = _inputs(spark, data_dir, "holders_t0")
    return cdc.cdc_snapshot(table, at)


def cdc_change_feed(spark: SparkSession, data_dir: str, after_seq: int | None = None) -> DataFrame:
    """Every distinct captured event after a log position (all when None)."""
    (changes,) = _inputs(spark, data_dir, "holder_changes")
    return cdc.change_feed(changes, after_seq)


def cdc_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change events that turn one day's holder table into the next day's."""
    old, new = _inputs(spark, data_dir, "holders_t0", "holders_t1")
    return cdc.snapshot_diff(old, new)


def cdc_table_filter(spark: SparkSession, data_dir: str, pattern: str = cdc.HOLDER_TABLE_PATTERN) -> DataFrame:
    """Change events of the tables whose whole qualified name matches."""
    (changes,) = _inputs(spark, data_dir, "holder_changes")
    return cdc.table_filter(changes, pattern)


def cdc_topic_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct event with its destination topic."""
    (changes,) = _inputs(spark, data_dir, "holder_changes")
    return cdc.topic_route(changes)


def cdc_lob_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large-object values of the holder table's events, as side-topic records."""
    (changes,) = _inputs(spark, data_dir, "holder_changes")
    _, side = cdc.lob_split(cdc.holder_events(changes))
    return side


def numeric_best_fit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-numeric columns of every event narrowed to their best-fitting type."""
    (changes,) = _inputs(spark, data_dir, "holder_changes")
    return numeric_best_fit(cdc.distinct_events(changes)).select("seq", "tier", "credit_limit")


def mask_dob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its date of birth masked."""
    (changes,) = _inputs(spark, data_dir, "holder_changes")
    return mask_fields(cdc.distinct_events(changes), ["DOB"], DOB_MASK).select("seq", "id", "dob", "email")


def customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table's state after each event of the log."""
    (changes,) = _inputs(spark, data_dir, "holder_changes")
    return ch.customer_versions(cdc.holder_events(changes)).drop("op")


def customer_validity_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer versions as non-overlapping validity periods."""
    (changes,) = _inputs(spark, data_dir, "holder_changes")
    return ch.validity_ranges(ch.customer_versions(cdc.holder_events(changes)))


def customer_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load verdict of every offered line: accepted, or rejected with a reason."""
    (rows,) = _inputs(spark, data_dir, "holder_load")
    return cdc.table_load(rows).select("line_no", "id", "accepted", "reason")


def customer_change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked, typed, routed change events of the holder table."""
    (changes,) = _inputs(spark, data_dir, "holder_changes")
    events, _ = cdc.capture_events(changes)
    return events


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current customer table from the masked change log."""
    (changes,) = _inputs(spark, data_dir, "holder_changes")
    return ch.current_customers(cdc.holder_rows(changes))


def customers_as_of(spark: SparkSession, data_dir: str, at: str = AS_OF) -> DataFrame:
    """The current customer table as it stood at a given moment."""
    (changes,) = _inputs(spark, data_dir, "holder_changes")
    return ch.customers_as_of(cdc.holder_rows(changes), at)


def customer_full_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full names of the current customers."""
    (changes,) = _inputs(spark, data_dir, "holder_changes")
    cur = ch.current_customers(cdc.holder_rows(changes))
    return cur.select("customer_id", full_name().alias("full_name"))


def customer_change_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic and key reduced to its newest event, deletes as tombstones."""
    (changes,) = _inputs(spark, data_dir, "holder_changes")
    return ch.compact_topics(changes, cdc.route_topic())


def holder_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yesterday's holder table with the captured inserts, updates and deletes applied."""
    target, changes = _inputs(spark, data_dir, "holders_t0", "holder_changes")
    return ch.merge_changes(target, cdc.holder_rows(changes))


def threshold_bump(spark: SparkSession, data_dir: str, name: str = BUMP_FIRST_NAME) -> DataFrame:
    """The holder table with the threshold of every holder of a first name raised by one."""
    (holders,) = _inputs(spark, data_dir, "holders_t0")
    return ch.threshold_bump(holders, name)


def customers_by_first_name(spark: SparkSession, data_dir: str, name: str = BUMP_FIRST_NAME) -> DataFrame:
    """Holder rows with a given first name, bound as a parameter."""
    (holders,) = _inputs(spark, data_dir, "holders_t0")
    return ch.rows_with_first_name(holders, name)


def keyed_publish(spark: SparkSession, data_dir: str, schema_id: int = HOLDER_SCHEMA_ID) -> DataFrame:
    """Holder rows as keyed, framed JSON records."""
    (holders,) = _inputs(spark, data_dir, "holders_t0")
    return cdc.keyed_records(holders, "id", schema_id)

