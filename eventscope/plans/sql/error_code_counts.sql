-- Polls per dispatched order, window and error code, by brute force.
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
w(label, lo, hi) AS (VALUES ('before_180s', -180, 0), ('after_180s', 0, 180), ('before_3600s', -3600, 0))
SELECT o.order_id, w.label AS window_label, p.error_code, count(*) AS polls
FROM o JOIN p ON o.device_id = p.device_id
JOIN w ON p.psec - o.osec BETWEEN w.lo AND w.hi
WHERE p.error_code IS NOT NULL
GROUP BY o.order_id, w.label, p.error_code
