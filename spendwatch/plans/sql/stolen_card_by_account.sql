-- Per two-hour window and account, keep totals strictly above the largest threshold (exact cents).
WITH g AS (
  SELECT to_timestamp(floor(epoch(event_ts) / 7200) * 7200) AS window_start, customer_id AS user_id,
         sum(CAST(round(amount * 100) AS BIGINT)) AS cents, max(avg_credit_spend) AS avg_credit_spend
  FROM enriched GROUP BY ALL)
SELECT window_start, window_start + INTERVAL 2 HOUR AS window_end, user_id,
       cents / 100.0 AS total_credit_spend, avg_credit_spend
FROM g WHERE CAST(cents AS DECIMAL(38, 0)) > CAST(avg_credit_spend AS DECIMAL(38, 10)) * 100
