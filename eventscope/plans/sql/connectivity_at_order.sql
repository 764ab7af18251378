-- The latest status change strictly before each dispatched order.
WITH o AS (
  SELECT DISTINCT order_id, device_id, order_creation_time,
         date_diff('second', TIMESTAMP '1970-01-01', date_trunc('second', order_creation_time)) AS osec
  FROM dispatch_orders WHERE device_id IS NOT NULL
),
s AS (
  SELECT DISTINCT id, device_id, conn_status_creation_time, status,
         date_diff('second', TIMESTAMP '1970-01-01', date_trunc('second', conn_status_creation_time)) AS ssec
  FROM connectivity
  WHERE device_id IS NOT NULL AND conn_status_creation_time IS NOT NULL AND status IS NOT NULL
),
ranked AS (
  SELECT o.order_id, s.status, s.ssec, o.osec,
         row_number() OVER (PARTITION BY o.order_id
                            ORDER BY s.conn_status_creation_time DESC, s.id DESC) AS rn
  FROM o JOIN s ON o.device_id = s.device_id AND s.ssec < o.osec
)
SELECT o.order_id, r.status AS conn_status,
       TIMESTAMP '1970-01-01' + to_seconds(r.ssec) AS conn_status_time,
       r.ssec - r.osec AS conn_status_offset
FROM o LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) r ON r.order_id = o.order_id
