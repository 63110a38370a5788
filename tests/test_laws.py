"""Laws of the change-log jobs, checked on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from spendwatch.operators import changes as ch
from spendwatch.sources import cdc
from spendwatch.sources.tables import read_table

from helpers import assert_same, rows_of


def test_feed_after_a_position_and_the_rest_make_the_log(spark, sf001):
    log = read_table(spark, sf001, "holder_changes")
    whole = rows_of(cdc.distinct_events(log))
    for p in (-1, 20_000, 200_000):
        after = cdc.change_feed(log, p)
        upto = cdc.distinct_events(log.where(F.col("seq") <= p))
        assert_same(rows_of(after.unionByName(upto)), whole)
    assert cdc.change_feed(log, log.agg(F.max("seq")).first()[0]).count() == 0


def test_compacted_topics_read_as_keyed_tables_equal_full_topics(spark, sf001):
    events = cdc.distinct_events(read_table(spark, sf001, "holder_changes")).withColumn("topic", cdc.route_topic())
    compacted = ch.compact_topics(events.drop("topic"), cdc.route_topic())
    keyed_full = events.groupBy("topic", "id").agg(F.max("seq").alias("seq"))
    assert_same(rows_of(compacted.select("topic", "id", "seq")), rows_of(keyed_full))


def test_as_of_after_every_change_is_current(spark, sf001):
    events = cdc.holder_events(read_table(spark, sf001, "holder_changes"))
    assert_same(rows_of(ch.customers_as_of(events, "2030-01-01 00:00:00")), rows_of(ch.current_customers(events)))
