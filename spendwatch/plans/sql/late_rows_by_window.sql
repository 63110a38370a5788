-- Valid deliveries with an event time, per two-hour window: all, late under zero delay, late under 24 hours.
WITH q AS (SELECT DISTINCT * FROM queue_msgs),
obj AS (SELECT * FROM q WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
typed AS (
  SELECT delivery_tag, received_at, body,
         json_type(body, '$.userid') AS u_t, json_type(body, '$.amount') AS a_t,
         json_type(body, '$.transaction_timestamp') AS ts_t, json_type(body, '$.ip_address') AS ip_t,
         json_type(body, '$.transaction_id') AS id_t, json_type(body, '$.credit_card_number') AS cc_t,
         json_extract(body, '$.transaction_id') AS id_j,
         json_extract_string(body, '$.transaction_timestamp') AS transaction_timestamp
  FROM obj),
valid AS (
  SELECT * FROM typed
  WHERE coalesce(u_t IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE'), true)
    AND coalesce(a_t IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE'), true)
    AND coalesce(ts_t IN ('NULL', 'VARCHAR'), true) AND coalesce(ip_t IN ('NULL', 'VARCHAR'), true)
    AND coalesce(cc_t IN ('NULL', 'VARCHAR'), true)
    AND coalesce(id_t = 'NULL' OR (id_t IN ('UBIGINT', 'BIGINT') AND try_cast(id_j AS INTEGER) IS NOT NULL), true)),
timed AS (
  SELECT *, CAST(try_strptime(transaction_timestamp, '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ) AS event_ts FROM valid
  WHERE regexp_full_match(transaction_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(transaction_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
marked AS (
  SELECT *, to_timestamp(floor(epoch(event_ts) / 7200) * 7200) AS window_start,
         max(event_ts) OVER (ORDER BY received_at, delivery_tag, transaction_timestamp
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM timed)
SELECT window_start, count(*) AS transactions,
       count(*) FILTER (WHERE window_start + INTERVAL 2 HOUR <= wm) AS late_zero_delay,
       count(*) FILTER (WHERE window_start + INTERVAL 26 HOUR <= wm) AS late_24h
FROM marked GROUP BY window_start
