-- Each enriched transaction with the bounds of its two-hour window.
SELECT userid, transaction_timestamp, amount, to_timestamp(floor(epoch(event_ts) / 7200) * 7200) AS window_start,
       to_timestamp(floor(epoch(event_ts) / 7200) * 7200 + 7200) AS window_end
FROM enriched
