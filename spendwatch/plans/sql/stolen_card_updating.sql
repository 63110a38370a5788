-- Per two-hour window and the full group key of the updating variant, keep totals above the threshold.
WITH g AS (
  SELECT to_timestamp(floor(epoch(event_ts) / 7200) * 7200) AS ws, userid, credit_card_number, full_name, email,
         transaction_timestamp, sum(CAST(round(amount * 100) AS BIGINT)) AS cents,
         max(avg_credit_spend) AS avg_credit_spend
  FROM enriched GROUP BY ALL)
SELECT strftime(ws, '%Y-%m-%d %H:%M:%S') AS window_start, userid, credit_card_number, full_name, email,
       transaction_timestamp, cents / 100.0 AS total_credit_spend, avg_credit_spend
FROM g WHERE CAST(cents AS DECIMAL(38, 0)) > CAST(avg_credit_spend AS DECIMAL(38, 10)) * 100
