-- Validity periods: each event's state holds from its commit time to the next event of the customer.
-- A snapshot row that comes first holds at any earlier time too.
WITH nxt AS (
  SELECT *, lead(change_ts) OVER w AS valid_to,
         CASE WHEN row_number() OVER w > 1 OR seq NOT IN (SELECT seq FROM holder_changes WHERE op = 'R')
              THEN change_ts END AS valid_from
  FROM versions WINDOW w AS (PARTITION BY customer_id ORDER BY change_ts, seq))
SELECT customer_id, valid_from, valid_to, seq, first_name, last_name, email, avg_credit_spend
FROM nxt WHERE NOT deleted AND (valid_to IS NULL OR valid_from IS NULL OR valid_to > valid_from)
