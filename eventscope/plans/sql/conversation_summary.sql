-- One conversation row per order with a city, by direct aggregation.
WITH m AS (
  SELECT DISTINCT * FROM chat_messages WHERE order_id IS NOT NULL AND message_sent_time IS NOT NULL
),
r AS (
  SELECT *, CASE WHEN starts_with(sender_app_type, 'Courier') THEN 'Courier'
                 WHEN starts_with(sender_app_type, 'Customer') THEN 'Customer' END AS role
  FROM m
),
last_stage AS (
  SELECT order_id, order_stage FROM (
    SELECT order_id, order_stage,
           row_number() OVER (PARTITION BY order_id ORDER BY message_sent_time DESC, message_id DESC) AS rn
    FROM r) WHERE rn = 1
),
g AS (
  SELECT order_id,
    min(CASE WHEN role = 'Courier' THEN message_sent_time END) AS a,
    min(CASE WHEN role = 'Customer' THEN message_sent_time END) AS b,
    count(CASE WHEN role = 'Courier' THEN 1 END) AS num_messages_courier,
    count(CASE WHEN role = 'Customer' THEN 1 END) AS num_messages_customer,
    min(message_sent_time) AS conversation_started_at,
    max(message_sent_time) AS last_message_time
  FROM r GROUP BY order_id
)
SELECT g.order_id, c.city_code, g.a AS first_courier_message, g.b AS first_customer_message,
  g.num_messages_courier, g.num_messages_customer,
  CASE WHEN g.a IS NULL AND g.b IS NULL THEN NULL
       WHEN g.b IS NULL THEN 'Courier' WHEN g.a IS NULL THEN 'Customer'
       WHEN g.a < g.b THEN 'Courier' ELSE 'Customer' END AS first_message_by,
  g.conversation_started_at,
  CAST(abs(epoch(g.b) - epoch(g.a)) AS BIGINT) AS first_responsetime_delay_seconds,
  g.last_message_time, l.order_stage AS last_message_order_stage
FROM g JOIN last_stage l ON l.order_id = g.order_id
 JOIN order_cities c ON c.order_id = g.order_id
