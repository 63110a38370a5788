-- Valid queued transactions that the as-of enrichment drops, with the first reason that applies.
WITH q AS (SELECT DISTINCT * FROM queue_msgs),
obj AS (SELECT * FROM q WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
typed AS (
  SELECT delivery_tag, received_at, body,
         json_type(body, '$.userid') AS u_type, json_type(body, '$.amount') AS a_type,
         json_type(body, '$.transaction_timestamp') AS t_type,
         json_type(body, '$.ip_address') AS ip_type, json_type(body, '$.credit_card_number') AS card_type,
         json_type(body, '$.transaction_id') AS id_type,
         json_extract_string(body, '$.transaction_timestamp') AS transaction_timestamp,
         json_extract(body, '$.userid') AS uj, json_extract(body, '$.amount') AS aj
  FROM obj),
txn AS (
  SELECT delivery_tag, received_at, transaction_timestamp, CAST(uj AS DOUBLE) AS userid,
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
vers AS (
  SELECT id, seq, op = 'D' AS deleted,
         CASE WHEN op = 'R' THEN TIMESTAMPTZ '0001-01-01 00:00:00+00' ELSE change_ts END AS vt FROM ev),
vlast AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, vt ORDER BY seq DESC) AS r FROM vers) WHERE r = 1),
j AS (SELECT k.*, v.id AS vid, v.deleted FROM keyed k ASOF LEFT JOIN vlast v ON k.customer_id = v.id AND k.event_ts >= v.vt)
SELECT delivery_tag, received_at, userid, transaction_timestamp, amount,
       CASE WHEN customer_id IS NULL THEN 'fractional_userid'
            WHEN vid IS NOT NULL THEN 'deleted'
            WHEN customer_id NOT IN (SELECT id FROM ev) THEN 'unknown_customer'
            ELSE 'not_yet_captured' END AS reason
FROM j WHERE customer_id IS NULL OR vid IS NULL OR deleted
