-- The legacy report's counts: every order row x every status row x every poll.
WITH o AS (
  SELECT order_id, device_id, order_creation_time,
         date_diff('second', TIMESTAMP '1970-01-01', date_trunc('second', order_creation_time)) AS osec
  FROM dispatch_orders WHERE device_id IS NOT NULL
),
p AS (
  SELECT device_id, status_code,
         date_diff('second', TIMESTAMP '1970-01-01', date_trunc('second', creation_time)) AS psec
  FROM polling WHERE device_id IS NOT NULL AND creation_time IS NOT NULL
),
s AS (SELECT device_id FROM connectivity WHERE device_id IS NOT NULL),
triples AS (
  SELECT o.order_id, p.psec - o.osec AS d, p.status_code
  FROM o JOIN p ON o.device_id = p.device_id JOIN s ON s.device_id = o.device_id
)
SELECT order_id,
  count(CASE WHEN d BETWEEN -180 AND 0 THEN 1 END) AS polls_before_180s,
  count(CASE WHEN d BETWEEN 0 AND 180 THEN 1 END) AS polls_after_180s,
  count(CASE WHEN d BETWEEN -3600 AND 0 THEN 1 END) AS polls_before_3600s,
  count(CASE WHEN d BETWEEN -180 AND 0 AND status_code = 200 THEN 1 END) AS ok_before_180s,
  count(CASE WHEN d BETWEEN 0 AND 180 AND status_code = 200 THEN 1 END) AS ok_after_180s,
  count(CASE WHEN d BETWEEN -3600 AND 0 AND status_code = 200 THEN 1 END) AS ok_before_3600s
FROM triples GROUP BY order_id
