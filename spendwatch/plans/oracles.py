"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``sql/<name>.sql`` file computes one query's result over views named
after the input relations, with a different formulation from the Spark plan
(window functions, ``arg_max``, ``ASOF JOIN``). Some read a derived view:
``enriched`` (``sql/queue_enrichment.sql``), ``versions``
(``sql/customer_versions.sql``) or ``current_rows`` (``sql/current_customers.sql``).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Derived views and the files defining them.
VIEWS = {"enriched": "queue_enrichment", "versions": "customer_versions", "current_rows": "current_customers"}

# Query -> the derived views its SQL reads.
DERIVED = {
    "enriched_transactions_k": ["enriched"],
    "stolen_card_by_account": ["enriched"],
    "stolen_card_updating": ["enriched"],
    "account_window_spend": ["enriched"],
    "window_spend_as_written": ["enriched"],
    "tumble_assign": ["enriched"],
    "alert_changes_updating": ["enriched"],
    "stolen_card_list": ["enriched", "current_rows"],
    "average_spend_refresh": ["enriched", "current_rows"],
    "cleared_customer_values": ["current_rows"],
    "customer_validity_ranges": ["versions"],
    "customer_full_names": ["current_rows"],
}

PLAIN = ("current_customers", "customers_as_of", "customer_versions", "customer_table_load",
         "cdc_snapshot_diff", "customer_change_compaction", "holder_table_merge", "redelivery_duplicates",
         "cdc_table_filter", "cdc_topic_route", "cdc_lob_split", "numeric_best_fit", "mask_dob",
         "threshold_bump", "customers_by_first_name", "cdc_change_feed", "cdc_snapshot", "queue_ingest",
         "unmatched_transactions", "late_rows_by_window")


def _body(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()


def reference_sql(name: str) -> str:
    if name not in DERIVED:
        return (SQL_DIR / f"{name}.sql").read_text()
    body = _body(name)
    views = ", ".join(f"{view} AS (\n{_body(VIEWS[view])}\n)" for view in DERIVED[name])
    return f"WITH {views}," + body[len("WITH"):] if body.upper().startswith("WITH ") else f"WITH {views}\n{body}"


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in (*PLAIN, *DERIVED)}
