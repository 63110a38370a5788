-- Every holder row as a snapshot event at the snapshot time, positions below the log's.
SELECT -1 - id AS seq, 'R' AS op, TIMESTAMPTZ '2026-02-28 22:00:00+00' AS change_ts, *
FROM holders_t0
