"""Queries without reference SQL equal a plain-Python replay of their rules on the small tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from spendwatch.plans import fraud
from spendwatch.sources import cdc, topic
from spendwatch.sources.tables import read_table

from helpers import assert_same, rows_of

HOURS_2 = dt.timedelta(hours=2)


def window_start(ts):
    return ts.replace(minute=0, second=0, microsecond=0, hour=ts.hour - ts.hour % 2)


def cents(amount):
    return None if amount is None else round(amount * 100)


def total(amounts):
    known = [cents(a) for a in amounts if a is not None]
    return sum(known) if known else None


@pytest.fixture(scope="module")
def records(spark, sf0001):
    """Valid topic transactions in arrival order."""
    rows = topic.valid_topic_transactions(read_table(spark, sf0001, "txn_topic")).collect()
    return sorted(rows, key=lambda r: (r.timestamp, r.partition, r.offset))


@pytest.fixture(scope="module")
def log(spark, sf0001):
    """The customers' events by id, in log order."""
    by_id = defaultdict(list)
    for e in sorted(cdc.holder_events(read_table(spark, sf0001, "holder_changes")).collect(), key=lambda e: e.seq):
        by_id[e.id].append(e)
    return by_id


def in_force(events, ts):
    held = [e for e in events if e.op == "R" or e.change_ts <= ts]
    return max(held, key=lambda e: (e.op != "R", e.change_ts if e.op != "R" else dt.datetime.min, e.seq), default=None)


def late_marks(records):
    newest, marks = None, []
    for r in records:
        marks.append(newest is not None and window_start(r.event_ts) + HOURS_2 <= newest)
        newest = r.event_ts if newest is None else max(newest, r.event_ts)
    return marks, newest


def test_late_rows_and_closed_totals(spark, sf0001, records):
    marks, newest = late_marks(records)
    expected = Counter((r.partition, r.offset, r.event_ts, window_start(r.event_ts) + HOURS_2, late)
                       for r, late in zip(records, marks))
    assert_same(rows_of(fraud.late_rows_zero_delay(spark, sf0001)), expected)
    groups = defaultdict(list)
    for r, late in zip(records, marks):
        if not late and window_start(r.event_ts) + HOURS_2 <= newest:
            groups[window_start(r.event_ts), r.user_id].append(r.amount)
    expected = Counter((w, w + HOURS_2, user, None if total(a) is None else total(a) / 100, len(a))
                       for (w, user), a in groups.items())
    assert expected
    assert_same(rows_of(fraud.emit_on_close(spark, sf0001)), expected)


def alerts(records, version_of, by_account=False):
    """Alert rows when each transaction meets the version that ``version_of`` gives."""
    groups = defaultdict(list)
    for r in records:
        v = version_of(r)
        if v is not None and v.op != "D":
            rest = () if by_account else (r.credit_card_number, v.first_name, v.last_name, v.email, r.event_ts)
            groups[(window_start(r.event_ts), r.user_id, *rest)].append((r.amount, v.avg_credit_spend))
    found = Counter()
    for (w, *key), rows in groups.items():
        spent, bound = total(a for a, _ in rows), max((b for _, b in rows if b is not None), default=None)
        if spent is not None and bound is not None and spent > bound * 100:
            found[(w, w + HOURS_2, *key, spent / 100, bound)] += 1
    return found


def test_topic_alerts(spark, sf0001, records, log):
    def at_time(r):
        return in_force(log[r.user_id], r.event_ts)

    def newest(r):
        return log[r.user_id][-1] if log[r.user_id] else None

    assert_same(rows_of(fraud.stolen_card_append_asof(spark, sf0001)), alerts(records, at_time))
    assert_same(rows_of(fraud.stolen_card_append_newest(spark, sf0001)), alerts(records, newest))
    by_account = alerts(records, at_time, by_account=True)
    assert by_account
    assert_same(rows_of(fraud.stolen_card_by_account_topic(spark, sf0001)), by_account)


def test_unmatched_topic_transactions(spark, sf0001, records, log):
    expected = Counter()
    for r in records:
        v = in_force(log[r.user_id], r.event_ts)
        if v is None or v.op == "D":
            reason = "deleted" if v else "not_yet_captured" if log[r.user_id] else "unknown_customer"
            expected[r.partition, r.offset, r.user_id, r.event_ts, r.amount, reason] += 1
    assert expected
    assert_same(rows_of(fraud.unmatched_topic_transactions(spark, sf0001)), expected)


def test_grace_status(spark, sf0001):
    msgs, changes = read_table(spark, sf0001, "queue_msgs"), read_table(spark, sf0001, "holder_changes")
    rows = fraud.enriched_queue_transactions(msgs, changes, arrival=True).collect()
    newest, expected = None, Counter()
    for i, r in enumerate(sorted(rows, key=lambda r: (r.received_at, r.delivery_tag, r.body))):
        end = window_start(r.event_ts) + HOURS_2
        status = ("on_time" if newest is None or end > newest
                  else "revising" if end + dt.timedelta(hours=24) > newest else "dropped")
        expected[i, r.delivery_tag, r.received_at, r.transaction_timestamp, end, status] += 1
        newest = r.event_ts if newest is None else max(newest, r.event_ts)
    assert_same(rows_of(fraud.window_grace_revisions(spark, sf0001)), expected)
