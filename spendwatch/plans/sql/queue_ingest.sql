-- Distinct deliveries as topic records numbered in arrival order.
SELECT queue_name AS topic,
       row_number() OVER (ORDER BY received_at, delivery_tag, body, queue_name, redelivered) - 1 AS "offset",
       encode(body) AS value, received_at AS "timestamp", redelivered
FROM (SELECT DISTINCT * FROM queue_msgs)
