"""Change data capture of the holder table, as Spark jobs.

The capture log is a relation of full row images with ``seq`` (log position),
``op`` (R snapshot, I, U, D), ``change_ts`` and the qualified source table
(``db_name``, ``schema_name``, ``table_name``). After a restart a stretch of
the log may be delivered again: rows with equal ``seq`` are one event.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwatch.functions.columns import (DOB_MASK, full_match, mask_fields, numeric_best_fit,
                                          qualified_name, render_template)
from spendwatch.sources.tables import HOLDER_COLUMNS

# The captured customer table and the pattern that selects it.
HOLDER_TABLE_PATTERN = "FINDB[.]CORE[.]HOLDERS"

TOPIC_TEMPLATE = "${databaseName}.${schemaName}.${tableName}"
LOB_TOPIC_TEMPLATE = "${databaseName}.${schemaName}.${tableName}.${columnName}"

EVENT_COLUMNS = ["seq", "op", "change_ts", "db_name", "schema_name", "table_name"] + HOLDER_COLUMNS


def distinct_events(changes: DataFrame) -> DataFrame:
    """One row per log position: repeated deliveries of a stretch of the log collapse."""
    return changes.dropDuplicates(["seq"])


def _literal_parts(pattern: str) -> list[str] | None:
    """The three names when ``pattern`` is a plain ``A[.]B[.]C`` (letters,
    digits and underscores only), else None."""
    parts = pattern.split("[.]")
    if len(parts) == 3 and all(re.fullmatch(r"[A-Za-z0-9_]+", p) for p in parts):
        return parts
    return None


def table_filter(changes: DataFrame, pattern: str) -> DataFrame:
    """Keep events whose ``db.schema.table`` matches ``pattern`` over the whole
    name (case-sensitive); rows are returned as they are.

    A pattern that names one table literally also becomes equality predicates
    on the three name columns, which the Parquet scan can push down.
    """
    cond = full_match(qualified_name(), pattern)
    parts = _literal_parts(pattern)
    if parts:
        db, schema, table = parts
        cond = (F.col("db_name") == db) & (F.col("schema_name") == schema) & (F.col("table_name") == table) & cond
    return changes.where(cond)


def holder_rows(changes: DataFrame, pattern: str = HOLDER_TABLE_PATTERN) -> DataFrame:
    """Events of the captured customer table only, repeated deliveries included.

    Enough for every result that a repeated row cannot change, and it saves the
    shuffle that makes the events distinct.
    """
    return table_filter(changes, pattern)


def holder_events(changes: DataFrame, pattern: str = HOLDER_TABLE_PATTERN) -> DataFrame:
    """Distinct events of the captured customer table only."""
    return distinct_events(holder_rows(changes, pattern))


def route_topic(template: str = TOPIC_TEMPLATE, column_name: str | None = None) -> Column:
    values: dict[str, Column | str] = {"databaseName": F.col("db_name"), "schemaName": F.col("schema_name"),
                                       "tableName": F.col("table_name")}
    if column_name is not None:
        values["columnName"] = column_name
    return render_template(template, values)


def read_jdbc_table(spark: SparkSession, url: str, table: str, key: str, lower: int, upper: int,
                    partitions: int, properties: dict | None = None) -> DataFrame:
    """Read a source table in parallel ranges of its numeric key."""
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def cdc_snapshot(table: DataFrame, at) -> DataFrame:
    """Every row of the source table as a snapshot event (op R) stamped ``at``.

    ``seq`` is ``-1 - id``: distinct per key and below every log position
    (positions are non-negative), so snapshot events sort first.
    """
    at_col = at if isinstance(at, Column) else F.lit(at).cast("timestamp")
    return table.select((F.lit(-1) - F.col("id")).cast("long").alias("seq"), F.lit("R").alias("op"),
                        at_col.alias("change_ts"), *HOLDER_COLUMNS)


def change_feed(changes: DataFrame, after_seq: int | None = None) -> DataFrame:
    """Every distinct event after ``after_seq`` (all of them when None)."""
    rows = changes if after_seq is None else changes.where(F.col("seq") > F.lit(int(after_seq)))
    return distinct_events(rows)


def snapshot_diff(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """Change events that turn ``old`` into ``new``, compared by key.

    I for keys only in new, D for keys only in old, U for keys whose rows
    differ in any column (null-safe, exact: case, blanks and decimal values
    count). I and U carry the new row, D the old one.
    """
    cols = [c for c in new.columns if c != key]
    o = old.select(key, F.struct(*cols).alias("o"))
    n = new.select(key, F.struct(*cols).alias("n"))
    j = o.join(n, on=key, how="full_outer")
    op = (F.when(F.col("o").isNull(), F.lit("I"))
          .when(F.col("n").isNull(), F.lit("D"))
          .when(~F.col("o").eqNullSafe(F.col("n")), F.lit("U")))
    j = j.withColumn("op", op).where(F.col("op").isNotNull())
    row = F.when(F.col("op") == "D", F.col("o")).otherwise(F.col("n"))
    return j.select("op", key, *[row[c].alias(c) for c in cols])


def topic_route(changes: DataFrame, template: str = TOPIC_TEMPLATE) -> DataFrame:
    """Each distinct event with the topic named from its source table."""
    return distinct_events(changes).select("seq", route_topic(template).alias("topic"), "op", "id")


def lob_split(events: DataFrame, column: str = "notes",
              template: str = LOB_TOPIC_TEMPLATE) -> tuple[DataFrame, DataFrame]:
    """Split a large-object column off the events.

    Returns ``(main, side)``: ``main`` is every event without the column;
    ``side`` has one record per event whose value is not null, keyed by the
    row key, under the column's own topic. Values are never cut.
    """
    name = column.upper()
    side = events.where(F.col(column).isNotNull()).select(
        route_topic(template, F.lit(name)).alias("topic"), "seq", "id",
        F.lit(name).alias("column_name"), F.col(column).alias("value"))
    return events.drop(column), side


def framed_json(payload: Column, schema_id: int) -> Column:
    """Byte 0, the schema id as 4 big-endian bytes, then UTF-8 JSON of ``payload``
    with null members written out."""
    header = F.unhex(F.lit("00" + format(int(schema_id), "08x")))
    body = F.encode(F.to_json(payload, {"ignoreNullFields": "false"}), "UTF-8")
    return F.concat(header, body)


def keyed_records(rows: DataFrame, key: str, schema_id: int) -> DataFrame:
    """Encode rows as keyed records: key is the JSON object ``{KEY: value}``,
    value the framed JSON of the whole row, member names upper-cased."""
    key_json = F.encode(F.to_json(F.struct(F.col(key).alias(key.upper()))), "UTF-8")
    value = framed_json(F.struct(*[F.col(c).alias(c.upper()) for c in rows.columns]), schema_id)
    return rows.select(key, key_json.alias("key"), value.alias("value"))


def capture_events(changes: DataFrame, pattern: str = HOLDER_TABLE_PATTERN, mask: Sequence[str] = ("DOB",),
                   template: str = TOPIC_TEMPLATE, lob_column: str = "notes") -> tuple[DataFrame, DataFrame]:
    """The capture pipeline: filter tables, one row per event, mask, narrow
    exact numerics, route to topics, and split off the large-object column.

    Masking happens before anything else reads the values. Returns
    ``(events, lob_records)``.
    """
    events = holder_events(changes, pattern)
    events = mask_fields(events, list(mask), DOB_MASK)
    events = numeric_best_fit(events)
    events = events.withColumn("topic", route_topic(template))
    main, side = lob_split(events, lob_column)
    main = main.select("topic", "seq", "op", "change_ts", "id", "first_name", "last_name", "dob", "email",
                       "avg_credit_spend", "tier", "credit_limit")
    return main, side


def table_load(rows: DataFrame, key: str = "id", order: str = "line_no",
               limits: dict[str, int] | None = None) -> DataFrame:
    """Check every offered line against the table's key and length limits.

    Reasons, first that applies: ``null_id``; ``too_long`` (more characters
    than the column allows; nulls pass; nothing trimmed); ``duplicate_id`` when
    an earlier line with the same key passed the first two checks. The earliest
    otherwise valid line of a key wins. Returns every line with ``accepted`` and
    ``reason``.
    """
    limits = limits or {"first_name": 50, "last_name": 50, "email": 50, "dob": 10}
    too_long = F.lit(False)
    for c, n in limits.items():
        too_long = too_long | F.coalesce(F.char_length(F.col(c)) > F.lit(n), F.lit(False))
    pre = F.when(F.col(key).isNull(), F.lit("null_id")).when(too_long, F.lit("too_long"))
    checked = rows.withColumn("__pre", pre)
    # the first line per key that passed the first two checks: one aggregation
    winners = checked.where(F.col("__pre").isNull()).groupBy(key).agg(F.min(order).alias("__first"))
    joined = checked.join(winners, on=key, how="left")
    reason = F.when(F.col("__pre").isNotNull(), F.col("__pre")) \
        .when(F.col(order) != F.col("__first"), F.lit("duplicate_id"))
    return joined.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()) \
        .drop("__pre", "__first")
