-- Current customers: rows after each key's last delete, last non-null value per column by seq.
WITH ev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY seq ORDER BY seq) AS rn FROM holder_changes
    WHERE db_name || '.' || schema_name || '.' || table_name = 'FINDB.CORE.HOLDERS') WHERE rn = 1),
marks AS (SELECT id, max(seq) FILTER (WHERE op = 'D') AS last_d, max(seq) AS last_seq FROM ev GROUP BY id),
live AS (
  SELECT e.* FROM ev e JOIN marks m USING (id)
  WHERE (m.last_d IS NULL OR m.last_d < m.last_seq) AND (m.last_d IS NULL OR e.seq > m.last_d))
SELECT id AS customer_id,
       arg_max(first_name, seq) FILTER (WHERE first_name IS NOT NULL) AS first_name,
       arg_max(last_name, seq) FILTER (WHERE last_name IS NOT NULL) AS last_name,
       '<xxxx-xx-xx>' AS dob,
       arg_max(email, seq) FILTER (WHERE email IS NOT NULL) AS email,
       arg_max(avg_credit_spend, seq) FILTER (WHERE avg_credit_spend IS NOT NULL) AS avg_credit_spend
FROM live GROUP BY id
