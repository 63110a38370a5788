-- Load verdicts: null id, then over-long text, then a repeated id whose earlier line passed.
WITH checked AS (
  SELECT *, CASE WHEN id IS NULL THEN 'null_id'
                 WHEN length(first_name) > 50 OR length(last_name) > 50 OR length(email) > 50
                      OR length(dob) > 10 THEN 'too_long' END AS pre
  FROM holder_load),
firsts AS (SELECT id, min(line_no) AS first_line FROM checked WHERE pre IS NULL GROUP BY id)
SELECT c.line_no, c.id,
       coalesce(c.pre, CASE WHEN c.line_no <> f.first_line THEN 'duplicate_id' END) IS NULL AS accepted,
       coalesce(c.pre, CASE WHEN c.line_no <> f.first_line THEN 'duplicate_id' END) AS reason
FROM checked c LEFT JOIN firsts f ON c.id = f.id
