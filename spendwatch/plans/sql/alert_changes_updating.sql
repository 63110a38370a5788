-- Running totals per group in arrival order; upsert when a group starts passing or its totals change,
-- delete when it stops passing.
WITH e AS (
  SELECT *, row_number() OVER (ORDER BY received_at, delivery_tag, body, queue_name, redelivered) - 1 AS arrival_no,
         strftime(to_timestamp(floor(epoch(event_ts) / 7200) * 7200), '%Y-%m-%d %H:%M:%S') AS ws
  FROM enriched),
r AS (
  SELECT *, sum(CAST(round(amount * 100) AS BIGINT)) OVER w AS tc, max(avg_credit_spend) OVER w AS mx
  FROM e
  WINDOW w AS (PARTITION BY ws, userid, credit_card_number, full_name, email, transaction_timestamp
               ORDER BY arrival_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
p AS (SELECT *, coalesce(CAST(tc AS DECIMAL(38, 0)) > CAST(mx AS DECIMAL(38, 10)) * 100, false) AS pass FROM r),
l AS (
  SELECT *, coalesce(lag(pass) OVER w2, false) AS was, lag(tc) OVER w2 AS ptc, lag(mx) OVER w2 AS pmx
  FROM p
  WINDOW w2 AS (PARTITION BY ws, userid, credit_card_number, full_name, email, transaction_timestamp ORDER BY arrival_no)),
a AS (
  SELECT *, CASE WHEN pass AND (NOT was OR tc IS DISTINCT FROM ptc OR mx IS DISTINCT FROM pmx) THEN 'upsert'
                 WHEN was AND NOT pass THEN 'delete' END AS action
  FROM l)
SELECT arrival_no, action, ws AS window_start, userid, credit_card_number, full_name, email, transaction_timestamp,
       tc / 100.0 AS total_credit_spend, mx AS avg_credit_spend
FROM a WHERE action IS NOT NULL
