-- The latest poll at or before and the earliest poll after each dispatched order.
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
near AS (
  SELECT o.order_id,
         max(CASE WHEN p.psec <= o.osec THEN p.psec END) AS prev_sec,
         min(CASE WHEN p.psec > o.osec THEN p.psec END) AS next_sec
  FROM o JOIN p ON o.device_id = p.device_id GROUP BY o.order_id
)
SELECT o.order_id,
       TIMESTAMP '1970-01-01' + to_seconds(near.prev_sec) AS preceding_poll_time,
       near.prev_sec - o.osec AS preceding_offset,
       TIMESTAMP '1970-01-01' + to_seconds(near.next_sec) AS following_poll_time,
       near.next_sec - o.osec AS following_offset
FROM o LEFT JOIN near ON near.order_id = o.order_id
