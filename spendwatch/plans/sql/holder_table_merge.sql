-- Yesterday's table with each key's last insert, update or delete applied.
WITH ev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY seq ORDER BY seq) AS rn FROM holder_changes
    WHERE db_name || '.' || schema_name || '.' || table_name = 'FINDB.CORE.HOLDERS'
      AND op IN ('I', 'U', 'D')) WHERE rn = 1),
last_ev AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS r FROM ev) WHERE r = 1)
SELECT id, first_name, last_name, dob, email, avg_credit_spend, tier, credit_limit, notes
FROM last_ev WHERE op <> 'D'
UNION ALL
SELECT t.* FROM holders_t0 t WHERE t.id NOT IN (SELECT id FROM last_ev)
