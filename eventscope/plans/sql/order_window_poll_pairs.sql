-- Every dispatched order with every poll within three minutes either side.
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
pairs AS (
  SELECT o.order_id, p.id AS poll_id, p.psec - o.osec AS offset_seconds, p.status_code, p.error_code
  FROM o JOIN p ON o.device_id = p.device_id
  WHERE p.psec - o.osec BETWEEN -180 AND 180
),
agg AS (
  SELECT order_id, count(*) AS order_polls,
         list_sort(list_distinct(list(status_code))) AS order_status_codes
  FROM pairs GROUP BY order_id
)
SELECT pairs.*, agg.order_polls, agg.order_status_codes
FROM pairs JOIN agg USING (order_id)
