-- Bodies delivered two or more times, counting rows equal in every column once.
SELECT body, count(*) AS deliveries, min(received_at) AS first_received, max(received_at) AS last_received,
       bool_or(redelivered) AS any_redelivered
FROM (SELECT DISTINCT * FROM queue_msgs) GROUP BY body HAVING count(*) >= 2
