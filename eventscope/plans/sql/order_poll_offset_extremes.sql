-- Polls of the device at any time and the extreme offsets, per dispatched order.
WITH o AS (
  SELECT DISTINCT order_id, device_id, order_creation_time,
         date_diff('second', TIMESTAMP '1970-01-01', date_trunc('second', order_creation_time)) AS osec
  FROM dispatch_orders WHERE device_id IS NOT NULL
),
p AS (
  SELECT DISTINCT id, device_id, creation_time, status_code, error_code,
         date_diff('second', TIMESTAMP '1970-01-01', date_trunc('second', creation_time)) AS psec
  FROM polling WHERE device_id IS NOT NULL AND creation_time IS NOT NULL
)
SELECT o.order_id,
       count(p.id) AS total_polls,
       count(CASE WHEN p.status_code = 200 THEN 1 END) AS ok_polls,
       min(p.psec) - o.osec AS earliest_offset,
       min(CASE WHEN p.psec < o.osec THEN p.psec END) - o.osec AS earliest_before_offset,
       min(CASE WHEN p.psec > o.osec THEN p.psec END) - o.osec AS first_after_offset
FROM o LEFT JOIN p ON o.device_id = p.device_id AND o.osec IS NOT NULL
GROUP BY o.order_id, o.osec
