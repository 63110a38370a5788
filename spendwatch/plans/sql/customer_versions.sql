-- State after each event: running last non-null per column within the segment since the last delete.
WITH ev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY seq ORDER BY seq) AS rn FROM holder_changes
    WHERE db_name || '.' || schema_name || '.' || table_name = 'FINDB.CORE.HOLDERS') WHERE rn = 1),
seg AS (
  SELECT *, sum(CASE WHEN op = 'D' THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY seq) AS segment FROM ev),
w AS (
  SELECT seq, change_ts, id, op,
    last_value(CASE WHEN op <> 'D' THEN first_name END IGNORE NULLS) OVER s AS first_name,
    last_value(CASE WHEN op <> 'D' THEN last_name END IGNORE NULLS) OVER s AS last_name,
    last_value(CASE WHEN op <> 'D' THEN email END IGNORE NULLS) OVER s AS email,
    last_value(CASE WHEN op <> 'D' THEN avg_credit_spend END IGNORE NULLS) OVER s AS avg_credit_spend
  FROM seg
  WINDOW s AS (PARTITION BY id, segment ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT seq, change_ts, id AS customer_id, op = 'D' AS deleted,
       CASE WHEN op <> 'D' THEN first_name END AS first_name,
       CASE WHEN op <> 'D' THEN last_name END AS last_name,
       CASE WHEN op <> 'D' THEN email END AS email,
       CASE WHEN op <> 'D' THEN avg_credit_spend END AS avg_credit_spend
FROM w
