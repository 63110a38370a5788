"""Captured customer events on disk, cut by time so that a reader opens only the periods it needs.

``events/`` holds the events by period of their commit time. ``openings/`` holds, for each period, every known
customer's state at its start. A transaction therefore needs its own period only, however far back that lies and
however long the log has become. Snapshot rows hold at any time; they form a period before all others.

A batch adds its events and folds the openings of the periods after them: normally one new opening when a period
ends. Each batch writes to a folder of its own, so a replayed one replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwatch.operators.changes import STATE_COLUMNS, customer_versions, folded_state
from spendwatch.operators.scan import time_bucket
from spendwatch.sinks import documents, topics
from spendwatch.sources.cdc import distinct_events

EVENT_COLUMNS = ["seq", "op", "change_ts", "id", *STATE_COLUMNS]
EVENT_SCHEMA = ("seq bigint, op string, change_ts timestamp, id bigint, first_name string, last_name string, "
                "email string, avg_credit_spend double, batch bigint, period bigint")
#: The period of snapshot rows.
ALWAYS = -(2**62)


class CustomerHistory:
    """The history below ``path``, in periods of ``days``, as it stood after the batches before ``batch_id``."""

    def __init__(self, spark: SparkSession, path: str, batch_id: int, days: int = 7):
        self.spark, self.path, self.batch, self.seconds = spark, path, int(batch_id), days * 86_400
        done = topics.last_progress(spark, f"{path}/_periods", before=self.batch) or {}
        #: For each period after the first, the batch that folded its opening.
        self.openings: dict[int, int] = dict(done.get("openings") or {})
        self.first, self.last = done.get("first"), done.get("last")

    def _period(self, at: Column | str) -> Column:
        return time_bucket(at, self.seconds)

    def _read(self, name: str, chosen: Column) -> DataFrame:
        return documents.read_or_empty(self.spark, f"{self.path}/{name}", EVENT_SCHEMA).where(chosen & (F.col("batch") <= self.batch))

    def _period_events(self, periods: list[int]) -> DataFrame:
        """Events of some periods, each preceded by the states at its start, which hold from then on."""
        opened = F.lit(False)
        for period in periods:
            if period in self.openings:
                opened |= (F.col("period") == period) & (F.col("batch") == self.openings[period])
        rows = self._read("events", F.col("period").isin(periods)).unionByName(self._read("openings", opened))
        return rows.select("period", *EVENT_COLUMNS)

    def add(self, changes: DataFrame) -> None:
        """Add the batch's events of the customer table; events that are stored already change nothing."""
        period = F.when(F.col("op") == "R", F.lit(ALWAYS)).otherwise(self._period("change_ts"))
        arrived = distinct_events(changes).select(*EVENT_COLUMNS, period.alias("period"))
        touched = sorted(r.period for r in arrived.select("period").distinct().collect())
        earlier = self._read("events", F.col("period").isin(touched) & (F.col("batch") < self.batch))
        fresh = arrived.join(earlier.select("period", "seq"), ["period", "seq"], "left_anti")
        documents.write_batch(fresh, f"{self.path}/events", self.batch, by="period")
        dated = [p for p in [*touched, self.first, self.last] if p is not None and p != ALWAYS]
        if dated:
            self.first, self.last = min(dated), max(dated)
            known = [ALWAYS, *range(self.first, self.last + 1)]
            changed = {r.period for r in self._read("events", F.col("batch") == self.batch).select("period").distinct().collect()}
            for before, opening in zip(known, known[1:]):
                if before in changed or opening not in self.openings:
                    self._fold(before, opening)
                    changed.add(opening)
        state = self.spark.createDataFrame([(self.first, self.last, self.openings)], "first long, last long, openings map<long,long>")
        documents.write_batch(state, f"{self.path}/_periods", self.batch)

    def _fold(self, before: int, opening: int) -> None:
        start = F.timestamp_seconds(F.lit(opening * self.seconds))
        state = folded_state(self._period_events([before]), order="seq").select(
            "seq", F.when(F.col("deleted"), "D").otherwise("U").alias("op"), start.alias("change_ts"), "id", *STATE_COLUMNS)
        state.write.mode("overwrite").parquet(f"{self.path}/openings/batch={self.batch}/period={opening}")
        self.openings[opening] = self.batch

    def versions(self, customers: DataFrame, times: DataFrame) -> DataFrame:
        """Versions (``customer_id``, ``valid_from``, ``seq``, ``deleted`` and the state columns) that hold at ``times``.

        ``customers`` and ``times`` have one column each. Only these customers and the periods of these times are read.
        """
        at = self._period(times.columns[0])
        if self.first is not None:
            at = F.when(at < self.first, F.lit(ALWAYS)).otherwise(F.least(at, F.lit(self.last)))
        else:
            at = F.lit(ALWAYS)
        periods = [r.period for r in times.select(at.cast("long").alias("period")).distinct().collect()]
        wanted = customers.toDF("id").distinct()
        events = self._period_events(periods).join(wanted, "id", "left_semi")
        return customer_versions(events, within=["period"]).withColumn(
            "valid_from", F.when(F.col("op") != "R", F.col("change_ts")))

    def known(self, customers: DataFrame) -> DataFrame:
        """Those of ``customers`` (one column) that any event has named, as ``customer_id``."""
        newest = self._period_events([ALWAYS if self.last is None else self.last]).select(F.col("id").alias("customer_id"))
        return newest.join(customers.toDF("customer_id").distinct(), "customer_id", "left_semi").distinct()
