-- Cards used in two-hour windows in which their account's total exceeded its threshold.
WITH rows_in AS (
  SELECT *, time_bucket(INTERVAL 2 HOURS, event_ts) AS w, CAST(round(amount * 100) AS BIGINT) AS cents FROM enriched),
marked AS (
  SELECT *, sum(cents) OVER a > 100 * max(avg_credit_spend) OVER a AS flagged FROM rows_in
  WINDOW a AS (PARTITION BY w, customer_id))
SELECT m.customer_id AS user_id, m.credit_card_number, any_value(c.first_name || ' ' || c.last_name) AS full_name,
       any_value(c.email) AS email, count(DISTINCT w) AS alert_windows, min(w) AS first_window_start,
       max(w) AS last_window_start, count(*) AS transactions, sum(cents) / 100 AS card_spend
FROM marked m LEFT JOIN current_rows c USING (customer_id)
WHERE flagged AND credit_card_number IS NOT NULL GROUP BY ALL
