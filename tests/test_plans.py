"""Physical plans of the batch queries: no Python evaluation, no Cartesian
product or nested-loop join, and results that do not depend on the number of
shuffle partitions."""

from __future__ import annotations

import re

import pytest

from spendwatch.operators import scan
from spendwatch.plans import capture, followup, fraud, intake

from helpers import assert_same, rows_of

BATCH = {
    **{name: getattr(capture, name) for name in [
        "cdc_snapshot", "cdc_change_feed", "cdc_snapshot_diff", "cdc_table_filter", "cdc_topic_route",
        "cdc_lob_split", "mask_dob", "customer_versions", "customer_validity_ranges", "customer_table_load",
        "customer_change_capture", "current_customers", "customers_as_of", "customer_full_names",
        "customer_change_compaction", "holder_table_merge", "threshold_bump", "customers_by_first_name",
        "keyed_publish"]},
    "numeric_best_fit": capture.numeric_best_fit_query,
    **{name: getattr(intake, name) for name in [
        "queue_ingest", "queue_json_decode", "parse_queue_timestamps", "assign_event_time",
        "redelivery_duplicates", "late_rows_by_window", "topic_scan", "framed_json_decode",
        "transaction_contract_check", "transaction_topic_intake", "cast_topic_timestamps", "rejects_by_reason",
        "userid_key_match"]},
    **{name: getattr(fraud, name) for name in [
        "enriched_transactions_k", "unmatched_transactions", "tumble_assign", "window_spend_as_written",
        "account_window_spend", "stolen_card_updating", "stolen_card_by_account", "enriched_transactions_f",
        "stolen_card_append", "enriched_transactions_f_asof", "join_newest_version", "stolen_card_append_asof",
        "stolen_card_append_newest", "late_rows_zero_delay", "stolen_card_by_account_topic",
        "unmatched_topic_transactions"]},
    **{name: getattr(followup, name) for name in [
        "stolen_card_list", "average_spend_refresh", "late_alert_corrections", "dead_letter_table",
        "cleared_customer_values"]},
}

FORBIDDEN = re.compile(r"BatchEvalPython|ArrowEvalPython|PythonUDF|CartesianProduct|BroadcastNestedLoopJoin")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,log_reads", [("enriched_transactions_k", 1), ("unmatched_transactions", 2)])
def test_inputs_are_decoded_once(spark, sf0001, monkeypatch, name, log_reads):
    """Counts the scans of the input tables in all plans of a query, stored intermediate rows included."""
    plans, store = [], scan.stored
    monkeypatch.setattr(scan, "stored", lambda df: (plans.append(physical_plan(df)), store(df))[1])
    plans.append(physical_plan(BATCH[name](spark, sf0001)))
    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line]
    assert sum("delivery_tag" in line and "redelivered" in line and "body" in line for line in scans) == 1
    assert sum("db_name" in line for line in scans) == log_reads


@pytest.mark.parametrize("name", sorted(BATCH))
def test_plan_has_no_python_or_cartesian(spark, sf0001, name):
    plan = physical_plan(BATCH[name](spark, sf0001))
    assert not FORBIDDEN.search(plan), FORBIDDEN.search(plan).group(0)


def test_append_alerts_are_joined_without_the_driver(spark, sf0001):
    assert "BroadcastHashJoin" not in physical_plan(fraud.stolen_card_append(spark, sf0001))


@pytest.mark.parametrize("name", ["stolen_card_by_account", "customer_versions", "late_rows_zero_delay",
                                  "queue_ingest", "stolen_card_append"])
def test_result_does_not_depend_on_partition_count(spark, sf0001, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = rows_of(BATCH[name](spark, sf0001))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = rows_of(BATCH[name](spark, sf0001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same(few, many)
