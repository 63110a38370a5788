"""Copying a table while it changes, and following its change log from there.

A copy that is read at one moment and a log that is read from another leave a gap or undo changes. Here the table is
read in key ranges, each between two positions of the log. Rows that the log changed in between are left to the log,
because it cannot be told which of both is newer; all other rows are as new as the log's first position. After the last
range the log alone goes on. The copy is a keyed collection, so a range or a stretch of the log that is written again
after a stop changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwatch.sinks import documents, topics
from spendwatch.sources.cdc import distinct_events


class LiveCopy:
    """The copy of a table below ``path``.

    ``log()`` gives the change events of the table as they stand (``seq``, ``op``, the key and all columns);
    ``position()`` its last position at the moment. Events from before the first position are not needed.
    """

    def __init__(self, spark: SparkSession, path: str, log: Callable[[], DataFrame], position: Callable[[], int],
                 key: str = "id"):
        self.spark, self.path, self.log, self.position, self.key = spark, path, log, position, key

    def _progress(self) -> dict:
        return topics.last_progress(self.spark, f"{self.path}/_progress") or {"batch": -1, "ranges": 0, "applied": None}

    def _record(self, batch: int, ranges: int, applied: int) -> None:
        topics.record_progress(self.spark, f"{self.path}/_progress", batch, ranges=ranges, applied=applied)

    def _write(self, rows: DataFrame, batch: int) -> None:
        documents.write_keyed_changes(rows.withColumn("_id", F.col(self.key).cast("string")), f"{self.path}/table", batch)

    def _events(self, after: int, upto: int) -> DataFrame:
        return distinct_events(self.log().where((F.col("seq") > after) & (F.col("seq") <= upto)))

    def _apply(self, after: int, upto: int, columns: Sequence[str], batch: int) -> None:
        """Write each key's last change in a stretch of the log."""
        row = F.struct(F.col("seq").alias("last_seq"), (F.col("op") == "D").alias("_deleted"), *columns)
        last = self._events(after, upto).groupBy(self.key).agg(F.max_by(row, F.col("seq")).alias("e"))
        self._write(last.select("e.*"), batch)

    def copy(self, ranges: Sequence[Callable[[], DataFrame]]) -> None:
        """Read the ranges of the table that are not copied yet, in order.

        Each is a function that reads its rows when called: the table's columns and ``last_seq``, the log position
        of the change that gave the row. The same ranges must be given after a stop.
        """
        done = self._progress()
        batch, applied = int(done["batch"]) + 1, done["applied"]
        for number in range(int(done["ranges"]), len(ranges)):
            low = self.position()
            rows = ranges[number]().persist()
            rows.count()
            high = self.position()
            columns = [c for c in rows.columns if c != "last_seq"]
            self._apply(low if applied is None else applied, high, columns, batch)
            changed = self._events(low, high).select(self.key)
            kept = rows.join(changed, self.key, "left_anti").withColumn("_deleted", F.lit(False))
            self._write(kept.select("last_seq", "_deleted", *columns), batch + 1)
            self._record(batch + 1, number + 1, high)
            rows.unpersist()
            batch, applied = batch + 2, high

    def follow(self) -> None:
        """Apply what the log has gained since the last call; run it again and again once all ranges are copied."""
        done, upto = self._progress(), self.position()
        if done["applied"] is None:
            raise ValueError("no range is copied yet")
        if upto > done["applied"]:
            batch = int(done["batch"]) + 1
            columns = [c for c in self.table().columns if c != "last_seq"]
            self._apply(int(done["applied"]), upto, columns, batch)
            self._record(batch, int(done["ranges"]), upto)
            documents.compact_regularly(self.spark, f"{self.path}/table", batch)

    def table(self) -> DataFrame:
        """The copy as it stands: the table's columns and ``last_seq``."""
        live = documents.read_keyed(self.spark, f"{self.path}/table")
        return live.select(*[c for c in live.columns if c not in ("_id", "last_seq")], "last_seq")
