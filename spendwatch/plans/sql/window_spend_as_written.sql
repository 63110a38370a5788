-- Spend per two-hour window and the full group key, every group returned.
SELECT to_timestamp(floor(epoch(event_ts) / 7200) * 7200) AS window_start,
       to_timestamp(floor(epoch(event_ts) / 7200) * 7200 + 7200) AS window_end,
       userid, credit_card_number, full_name, email, transaction_timestamp,
       sum(CAST(round(amount * 100) AS BIGINT)) / 100.0 AS total_credit_spend, max(avg_credit_spend) AS avg_credit_spend
FROM enriched GROUP BY ALL
