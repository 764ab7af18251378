-- Each order's events by plain joins on order and device, numbered in time order.
WITH o AS (
  SELECT DISTINCT order_id, device_id, order_creation_time AS t,
         epoch(date_trunc('second', order_creation_time)) AS sec
  FROM dispatch_orders WHERE device_id IS NOT NULL AND order_creation_time IS NOT NULL
),
m AS (SELECT DISTINCT message_id, order_id, sender_app_type, message_sent_time FROM chat_messages WHERE message_sent_time IS NOT NULL),
s AS (SELECT DISTINCT id, device_id, conn_status_creation_time AS t, status FROM connectivity),
p AS (
  SELECT DISTINCT id, device_id, creation_time AS t, status_code, error_code FROM polling
  WHERE status_code IS NULL OR status_code = 0 OR status_code >= 500 OR error_code IS NOT NULL
),
e AS (
  SELECT order_id, t AS event_time, 'order' AS kind, order_id AS source_id, device_id AS detail, NULL AS error_code FROM o
  UNION ALL
  SELECT order_id, message_sent_time, 'chat', message_id, sender_app_type, NULL FROM m JOIN o USING (order_id)
  UNION ALL
  SELECT order_id, s.t, 'status', id, status, NULL FROM o JOIN s USING (device_id)
  WHERE epoch(date_trunc('second', s.t)) - sec BETWEEN -3600 AND 180
  UNION ALL
  SELECT order_id, p.t, 'poll', id, CAST(status_code AS VARCHAR), error_code FROM o JOIN p USING (device_id)
  WHERE epoch(date_trunc('second', p.t)) - sec BETWEEN -3600 AND 180
)
SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY event_time, kind, source_id) AS event_no,
       event_time, kind, source_id, detail, error_code
FROM e
