-- Polls per dispatched order in three windows, by brute force.
WITH o AS (
  SELECT DISTINCT order_id, device_id, order_creation_time,
         date_diff('second', TIMESTAMP '1970-01-01', date_trunc('second', order_creation_time)) AS osec
  FROM dispatch_orders WHERE device_id IS NOT NULL
),
p AS (
  SELECT DISTINCT id, device_id, creation_time, status_code, error_code,
         date_diff('second', TIMESTAMP '1970-01-01', date_trunc('second', creation_time)) AS psec
  FROM polling WHERE device_id IS NOT NULL AND creation_time IS NOT NULL
),
pairs AS (SELECT o.order_id, p.psec - o.osec AS d FROM o JOIN p ON o.device_id = p.device_id)
SELECT o.order_id,
  count(CASE WHEN d BETWEEN -180 AND 0 THEN 1 END) AS polls_before_180s,
  count(CASE WHEN d BETWEEN 0 AND 180 THEN 1 END) AS polls_after_180s,
  count(CASE WHEN d BETWEEN -3600 AND 0 THEN 1 END) AS polls_before_3600s
FROM o LEFT JOIN pairs ON pairs.order_id = o.order_id
GROUP BY o.order_id
