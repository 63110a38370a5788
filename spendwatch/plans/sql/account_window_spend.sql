-- Per two-hour window and account: exact total, largest threshold and row count, unfiltered.
SELECT to_timestamp(floor(epoch(event_ts) / 7200) * 7200) AS window_start,
       to_timestamp(floor(epoch(event_ts) / 7200) * 7200 + 7200) AS window_end, customer_id AS user_id,
       sum(CAST(round(amount * 100) AS BIGINT)) / 100.0 AS total_credit_spend,
       max(avg_credit_spend) AS avg_credit_spend, count(*) AS transactions
FROM enriched GROUP BY ALL
