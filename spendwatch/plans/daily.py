"""The per-account alert job once per landing day, through named tables.

Each step fills a table that the next one reads by name: ``customer_versions``, ``transactions``,
``enriched_transactions``, ``alerts`` and ``daily_report``. The first three are partitioned by the day whose run
wrote them, so running a day again replaces what it wrote. Alerts and report are partitioned by the day of the
transactions; a run rewrites the days that its messages belong to, so a late message corrects an earlier day.

Every run looks up its customers among all versions, so these are stored in buckets by customer: the versions are read
where they lie, and only the run's own rows are moved.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwatch.functions.columns import cents, whole_number_key
from spendwatch.operators.changes import STATE_COLUMNS, customer_versions
from spendwatch.plans import fraud
from spendwatch.session import new_work_dir, stored, use_job_settings
from spendwatch.sinks.documents import path_exists
from spendwatch.sources.cdc import holder_rows
from spendwatch.sources.queue import queue_transactions
from spendwatch.sources.tables import read_table

_STATE = "first_name string, last_name string, email string, avg_credit_spend double"
TABLES = {
    "customer_versions": (f"customer_id bigint, valid_from timestamp, seq bigint, deleted boolean, {_STATE}, run_day date", ["run_day"]),
    "transactions": ("userid double, credit_card_number string, amount double, transaction_timestamp string, event_ts timestamp, "
                     "run_day date, day date", ["run_day", "day"]),
    "enriched_transactions": ("userid double, credit_card_number string, amount double, transaction_timestamp string, full_name string, "
                              "avg_credit_spend double, email string, customer_id bigint, event_ts timestamp, run_day date, day date",
                              ["run_day", "day"]),
    "alerts": ("window_start timestamp, window_end timestamp, user_id bigint, total_credit_spend double, avg_credit_spend double, day date", ["day"]),
    "daily_report": ("transactions bigint, enriched bigint, accounts bigint, total_spend double, alerts bigint, alert_spend double, day date", ["day"]),
}
#: Buckets of the customer versions; one should fit a task.
VERSION_BUCKETS = 64


class DailyJob:
    """The named tables of ``database``, stored below ``location``.

    A later session finds them by the same call, also where its catalog does not outlive a session.
    """

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark, self.database = use_job_settings(spark), database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        for name, (columns, parts) in TABLES.items():
            if not spark.catalog.tableExists(f"`{database}`.`{name}`"):
                buckets = f"CLUSTERED BY (customer_id) INTO {VERSION_BUCKETS} BUCKETS " if name == "customer_versions" else ""
                spark.sql(f"CREATE TABLE `{database}`.`{name}` ({columns}) USING parquet PARTITIONED BY ({', '.join(parts)}) {buckets}"
                          f"LOCATION '{location}/{name}'")
                if path_exists(spark, f"{location}/{name}"):
                    spark.sql(f"MSCK REPAIR TABLE `{database}`.`{name}`")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(f"`{self.database}`.`{name}`")

    def _replace(self, name: str, rows: DataFrame, day: date) -> None:
        """Replace all that an earlier run of the day wrote, also when there are no rows now."""
        columns, parts = TABLES[name]
        kept = [c for c in self.table(name).columns if c != parts[0]]
        spec = ", ".join([f"{parts[0]} = DATE '{day}'", *parts[1:]])
        self.spark.sql(f"INSERT OVERWRITE `{self.database}`.`{name}` PARTITION ({spec}) SELECT {', '.join(kept)} FROM {{rows}}", rows=rows)

    def _take_changes(self, changes: DataFrame, day: date) -> None:
        """Add the customer versions of all events that the runs before this day have not seen."""
        earlier = self.table("customer_versions").where(F.col("run_day") < F.lit(day))
        last = earlier.agg(F.max("seq")).first()[0]
        if last is not None:
            changes = changes.where(F.col("seq") > last)
        if holder_rows(changes).agg(F.max("seq")).first()[0] is None:
            if not self.table("customer_versions").where(F.col("run_day") == F.lit(day)).isEmpty():
                self._replace("customer_versions", self.spark.createDataFrame([], earlier.schema), day)
            return
        events = holder_rows(changes).select("seq", "op", "change_ts", "id", *STATE_COLUMNS).distinct()
        if last is not None:
            known = earlier.join(events.select(F.col("id").alias("customer_id")).distinct(), "customer_id", "left_semi")
            newest = known.groupBy("customer_id").agg(F.max_by(F.struct("deleted", *STATE_COLUMNS), "seq").alias("v"), F.max("seq").alias("seq"))
            events = events.unionByName(newest.select(
                "seq", F.when(F.col("v.deleted"), "D").otherwise("U").alias("op"), F.lit(None).cast("timestamp").alias("change_ts"),
                F.col("customer_id").alias("id"), *[F.col(f"v.{c}").alias(c) for c in STATE_COLUMNS]))
        versions = customer_versions(events).withColumn("valid_from", F.when(F.col("op") != "R", F.col("change_ts")))
        versions = versions.where(F.col("seq") > F.lit(-1 if last is None else last))
        self._replace("customer_versions", versions.repartition(VERSION_BUCKETS, "customer_id"), day)

    def run(self, msgs: DataFrame, changes: DataFrame, day: date) -> None:
        """Take the messages that landed on ``day`` and bring every table up to date."""
        self._take_changes(changes, day)
        start = F.lit(day).cast("timestamp")
        landed = msgs.where((F.col("received_at") >= start) & (F.col("received_at") < start + F.expr("INTERVAL 1 DAY")))
        before = self._days(F.col("run_day") == F.lit(day))
        self._replace("transactions", queue_transactions(landed).withColumn("day", F.to_date("event_ts")), day)
        txns = self.table("transactions").where(F.col("run_day") == F.lit(day))
        customers = txns.select(whole_number_key("userid").alias("customer_id")).distinct()
        versions = self.table("customer_versions").join(customers, "customer_id", "left_semi")
        joined = fraud.enrich_with_versions(txns.select(*fraud.TRANSACTION_COLUMNS, "day"), versions)
        self._replace("enriched_transactions", fraud.enriched_rows(joined, ["day"]), day)
        if days := sorted(before | self._days(F.col("run_day") == F.lit(day))):
            self._refresh(F.col("day").isin(days))

    def _days(self, chosen: Column) -> set[date]:
        return {r.day for r in self.table("transactions").where(chosen).select("day").distinct().collect()}

    def _refresh(self, chosen: Column) -> None:
        """Compute alerts and report of some days anew."""
        alerts = fraud.account_alerts(self.table("enriched_transactions").where(chosen)).withColumn("day", F.to_date("window_start"))
        alerts = alerts.persist()
        with_alerts = {r.day for r in alerts.select("day").distinct().collect()}
        for r in self.table("alerts").where(chosen).select("day").distinct().collect():
            if r.day not in with_alerts:
                self._replace("alerts", alerts.limit(0), r.day)
        self._write_days("alerts", alerts)
        alerts.unpersist()
        self._write_days("daily_report", self._report(chosen))

    def _write_days(self, name: str, rows: DataFrame) -> None:
        """Replace the days that have rows; others stay."""
        key, conf = "spark.sql.sources.partitionOverwriteMode", self.spark.conf
        before = conf.get(key)
        conf.set(key, "dynamic")
        try:
            rows.select(*self.table(name).columns).write.mode("overwrite").insertInto(f"`{self.database}`.`{name}`")
        finally:
            conf.set(key, before)

    def _report(self, chosen: Column) -> DataFrame:
        """What went in and came out, for each day that has a valid transaction."""
        taken = self.table("transactions").where(chosen).groupBy("day").agg(F.count("*").alias("transactions"))
        enriched = self.table("enriched_transactions").where(chosen).groupBy("day").agg(
            F.count("*").alias("enriched"), F.count_distinct("customer_id").alias("accounts"), (F.sum(cents("amount")) / 100.0).alias("total_spend"))
        alerts = self.table("alerts").where(chosen).groupBy("day").agg(
            F.count("*").alias("alerts"), (F.sum(cents("total_credit_spend")) / 100.0).alias("alert_spend"))
        return taken.join(enriched, "day", "left").join(alerts, "day", "left").fillna(0, ["enriched", "accounts", "alerts"])


def daily_fraud_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report after a run for every landing day, in order."""
    location = new_work_dir(spark, "daily")
    job = DailyJob(spark, location.rsplit("/", 1)[1].replace("-", "_"), location)
    changes = read_table(spark, data_dir, "holder_changes")
    # stored by landing day, so that each run opens its own day's messages only
    landed = stored(read_table(spark, data_dir, "queue_msgs").withColumn("landed", F.to_date("received_at")), by="landed")
    for r in landed.select("landed").distinct().orderBy("landed").collect():
        job.run(landed.where(F.col("landed") == F.lit(r.landed)).drop("landed"), changes, r.landed)
    return job.table("daily_report").select("day", *[c for c in job.table("daily_report").columns if c != "day"])
