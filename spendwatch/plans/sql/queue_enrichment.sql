-- Valid queued transactions joined (ASOF) to the customer state in force at their time.
WITH q AS (SELECT DISTINCT * FROM queue_msgs),
obj AS (SELECT * FROM q WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
typed AS (
  SELECT delivery_tag, received_at, body, queue_name, redelivered,
         json_type(body, '$.userid') AS u_type, json_type(body, '$.amount') AS a_type,
         json_type(body, '$.transaction_timestamp') AS t_type,
         json_type(body, '$.ip_address') AS ip_type, json_type(body, '$.credit_card_number') AS card_type,
         json_type(body, '$.transaction_id') AS id_type,
         json_extract_string(body, '$.transaction_timestamp') AS transaction_timestamp,
         json_extract_string(body, '$.credit_card_number') AS credit_card_number,
         json_extract(body, '$.userid') AS uj, json_extract(body, '$.amount') AS aj
  FROM obj),
txn AS (
  SELECT delivery_tag, received_at, body, queue_name, redelivered, transaction_timestamp, credit_card_number,
         CAST(uj AS DOUBLE) AS userid,
         CASE WHEN a_type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(aj AS DOUBLE) END AS amount,
         CAST(try_strptime(transaction_timestamp, '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ) AS event_ts
  FROM typed
  WHERE u_type IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND (a_type IS NULL OR a_type IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE'))
    AND coalesce(ip_type, 'NULL') IN ('NULL', 'VARCHAR') AND coalesce(card_type, 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(id_type, 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT')
    AND t_type = 'VARCHAR'
    AND regexp_full_match(transaction_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(transaction_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
keyed AS (SELECT *, CASE WHEN userid = floor(userid) THEN CAST(userid AS BIGINT) END AS customer_id FROM txn),
ev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY seq ORDER BY seq) AS rn FROM holder_changes
    WHERE db_name || '.' || schema_name || '.' || table_name = 'FINDB.CORE.HOLDERS') WHERE rn = 1),
seg AS (SELECT *, sum(CASE WHEN op = 'D' THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY seq) AS segment FROM ev),
vers AS (
  SELECT seq, id, op = 'D' AS deleted,
    CASE WHEN op = 'R' THEN TIMESTAMPTZ '0001-01-01 00:00:00+00' ELSE change_ts END AS vt,
    last_value(CASE WHEN op <> 'D' THEN first_name END IGNORE NULLS) OVER s AS first_name,
    last_value(CASE WHEN op <> 'D' THEN last_name END IGNORE NULLS) OVER s AS last_name,
    last_value(CASE WHEN op <> 'D' THEN email END IGNORE NULLS) OVER s AS email,
    last_value(CASE WHEN op <> 'D' THEN avg_credit_spend END IGNORE NULLS) OVER s AS avg_credit_spend
  FROM seg
  WINDOW s AS (PARTITION BY id, segment ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
vlast AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, vt ORDER BY seq DESC) AS r FROM vers) WHERE r = 1)
SELECT k.userid, k.credit_card_number, k.amount, k.transaction_timestamp,
       v.first_name || ' ' || v.last_name AS full_name, v.avg_credit_spend, v.email,
       k.customer_id, k.event_ts, k.delivery_tag, k.received_at, k.body, k.queue_name, k.redelivered
FROM keyed k ASOF JOIN vlast v ON k.customer_id = v.id AND k.event_ts >= v.vt
WHERE NOT v.deleted
