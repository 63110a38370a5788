-- Columns that are null in a customer's newest event but still have a value in the current-customer table.
WITH log AS (
  SELECT DISTINCT id, seq, op, change_ts, first_name, last_name, email, avg_credit_spend FROM holder_changes
  WHERE db_name || '.' || schema_name || '.' || table_name = 'FINDB.CORE.HOLDERS'
    AND id IN (SELECT customer_id FROM current_rows)),
live AS (
  SELECT * FROM log WHERE seq > coalesce((SELECT max(d.seq) FROM log d WHERE d.op = 'D' AND d.id = log.id), -9e18)),
cell AS (
  SELECT id, seq, change_ts, 'first_name' AS column_name, first_name IS NULL AS gone FROM live
  UNION ALL SELECT id, seq, change_ts, 'last_name', last_name IS NULL FROM live
  UNION ALL SELECT id, seq, change_ts, 'email', email IS NULL FROM live
  UNION ALL SELECT id, seq, change_ts, 'avg_credit_spend', avg_credit_spend IS NULL FROM live),
step AS (
  SELECT *, lead(seq) OVER c AS cleared_seq, lead(change_ts) OVER c AS cleared_at,
         max(CASE WHEN NOT gone THEN seq END) OVER (PARTITION BY id, column_name) AS kept_seq
  FROM cell WINDOW c AS (PARTITION BY id, column_name ORDER BY seq))
SELECT id AS customer_id, column_name, kept_seq, cleared_seq, cleared_at FROM step
WHERE seq = kept_seq AND cleared_seq IS NOT NULL
