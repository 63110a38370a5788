-- Newest event per topic and key; deletes become tombstones with null values.
WITH ev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, db_name || '.' || schema_name || '.' || table_name AS topic,
           row_number() OVER (PARTITION BY seq ORDER BY seq) AS rn FROM holder_changes) WHERE rn = 1),
newest AS (SELECT *, row_number() OVER (PARTITION BY topic, id ORDER BY seq DESC) AS r FROM ev)
SELECT topic, id, seq, op, change_ts, op = 'D' AS tombstone,
       CASE WHEN op <> 'D' THEN first_name END AS first_name,
       CASE WHEN op <> 'D' THEN last_name END AS last_name,
       CASE WHEN op <> 'D' THEN dob END AS dob,
       CASE WHEN op <> 'D' THEN email END AS email,
       CASE WHEN op <> 'D' THEN avg_credit_spend END AS avg_credit_spend
FROM newest WHERE r = 1
