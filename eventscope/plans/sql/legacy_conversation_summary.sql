-- The legacy conversation roll-up in DuckDB SQL: every row counts.
WITH r AS (
  SELECT *, CASE WHEN starts_with(sender_app_type, 'Courier') THEN 'Courier'
                 WHEN starts_with(sender_app_type, 'Customer') THEN 'Customer' END AS role
  FROM chat_messages WHERE order_id IS NOT NULL
),
g AS (
  SELECT r.order_id, c.city_code,
    min(CASE WHEN role = 'Courier' THEN message_sent_time END) AS a,
    min(CASE WHEN role = 'Customer' THEN message_sent_time END) AS b,
    count(CASE WHEN role = 'Courier' THEN 1 END) AS num_messages_courier,
    count(CASE WHEN role = 'Customer' THEN 1 END) AS num_messages_customer,
    min(message_sent_time) AS conversation_started_at,
    max(message_sent_time) AS last_message_time,
    max(order_stage) AS last_message_order_stage
  FROM r JOIN order_cities c ON c.order_id = r.order_id
  GROUP BY r.order_id, c.city_code
)
SELECT order_id, city_code, a AS first_courier_message, b AS first_customer_message,
  num_messages_courier, num_messages_customer,
  CASE WHEN a < b THEN 'Courier' ELSE 'Customer' END AS first_message_by,
  conversation_started_at,
  CAST(epoch(conversation_started_at) - epoch(CASE WHEN a < b THEN a ELSE b END) AS BIGINT)
    AS first_responsetime_delay_seconds,
  last_message_time, last_message_order_stage
FROM g
