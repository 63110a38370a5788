"""Current state and versions equal a plain-Python replay of random logs with
deletes, re-inserts, null updates, replayed positions and shuffled order."""

from __future__ import annotations

import datetime as dt
import random

from spendwatch.operators import changes as ch
from spendwatch.sources.cdc import distinct_events

from helpers import assert_same, rows_of

SCHEMA = ("seq long, op string, change_ts timestamp, id long, first_name string, last_name string, "
          "email string, avg_credit_spend double")


def random_log(seed: int, keys: int = 6, n: int = 160):
    rnd = random.Random(seed)
    rows, seq = [], 0
    t0 = dt.datetime(2026, 3, 1)
    for k in range(keys):
        seq += 1
        rows.append((seq, "R", t0, k, f"f{k}", f"l{k}", f"e{k}", 100.0 + k))
    for i in range(n):
        seq += rnd.randint(1, 3)
        k = 0 if rnd.random() < 0.4 else rnd.randrange(keys)  # one busy key
        op = rnd.choice(["U", "U", "U", "D", "I"])
        vals = [rnd.choice([v, None]) for v in (f"f{i}", f"l{i}", f"e{i}", float(i))]
        rows.append((seq, op, t0 + dt.timedelta(minutes=seq), k, *vals))
    replay = rnd.sample(rows, 20)  # a replayed stretch of the log
    out = rows + replay
    rnd.shuffle(out)
    return out


def replay_state(rows):
    """Apply distinct events in seq order: a delete clears the key, values carry per column."""
    events = sorted({r[0]: r for r in rows}.values())
    state, versions = {}, []
    for seq, op, ts, k, *vals in events:
        if op == "D":
            state.pop(k, None)
            versions.append((seq, ts, k, True, None, None, None, None))
            continue
        cur = state.get(k, [None] * 4)
        cur = [v if v is not None else c for v, c in zip(vals, cur)]
        state[k] = cur
        versions.append((seq, ts, k, False, *cur))
    current = [(k, v[0], v[1], "<xxxx-xx-xx>", v[2], v[3]) for k, v in state.items()]
    return current, versions


def test_current_and_versions_match_replay(spark):
    for seed in range(4):
        rows = random_log(seed)
        df = distinct_events(spark.createDataFrame(rows, SCHEMA))
        current, versions = replay_state(rows)
        assert_same(rows_of(ch.current_customers(df)), rows_of(spark.createDataFrame(
            current, "customer_id long, first_name string, last_name string, dob string, email string, "
                     "avg_credit_spend double")))
        for width in (2, 16, 1 << 22):
            got = ch.customer_versions(df, bucket_width=width).drop("op")
            assert_same(rows_of(got), rows_of(spark.createDataFrame(
                versions, "seq long, change_ts timestamp, customer_id long, deleted boolean, first_name string, "
                          "last_name string, email string, avg_credit_spend double")))
