-- Per courier and order stage: orders, messages by role, answered customer messages
-- (a courier message of the same order and courier at or after them) and mean reply time.
WITH m AS (
  SELECT DISTINCT * FROM chat_messages
  WHERE order_id IS NOT NULL AND courier_id IS NOT NULL AND message_sent_time IS NOT NULL
),
r AS (
  SELECT c.message_id,
    (SELECT min(x.message_sent_time) FROM m x
     WHERE x.order_id = c.order_id AND x.courier_id = c.courier_id
       AND starts_with(x.sender_app_type, 'Courier')
       AND x.message_sent_time >= c.message_sent_time) AS reply
  FROM m c WHERE starts_with(c.sender_app_type, 'Customer')
)
SELECT m.courier_id, m.order_stage,
  count(DISTINCT m.order_id) AS orders,
  count(*) AS messages,
  count(CASE WHEN starts_with(m.sender_app_type, 'Courier') THEN 1 END) AS courier_messages,
  count(CASE WHEN starts_with(m.sender_app_type, 'Customer') THEN 1 END) AS customer_messages,
  count(r.reply) AS answered_customer_messages,
  avg((epoch_us(r.reply) - epoch_us(m.message_sent_time)) / 1e6) AS mean_reply_seconds
FROM m LEFT JOIN r ON m.message_id = r.message_id
GROUP BY m.courier_id, m.order_stage
