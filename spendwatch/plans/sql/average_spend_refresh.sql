-- Mean two-hour total of each current customer, from exact cents; the stored average without any total.
WITH totals AS (
  SELECT customer_id, time_bucket(INTERVAL 2 HOURS, event_ts) AS w, sum(CAST(round(amount * 100) AS BIGINT)) AS total
  FROM enriched GROUP BY ALL HAVING total IS NOT NULL)
SELECT c.customer_id, count(t.total) AS windows, c.avg_credit_spend AS previous_avg_credit_spend,
       coalesce(avg(t.total) / 100, c.avg_credit_spend) AS avg_credit_spend
FROM current_rows c LEFT JOIN totals t USING (customer_id) GROUP BY c.customer_id, c.avg_credit_spend
