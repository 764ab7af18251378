-- The merges' log from all messages at once: each message's batch is a running maximum.
WITH arrived AS (
  SELECT DISTINCT message_id, order_id, sender_app_type, message_sent_time,
         max(CAST(message_sent_time AS DATE)) OVER (ORDER BY message_id RANGE UNBOUNDED PRECEDING) AS batch_date
  FROM chat_messages
),
m AS (
  SELECT arrived.*, CAST(sender_app_type LIKE 'Courier%' OR sender_app_type LIKE 'Customer%' AS INT) AS has_role
  FROM arrived WHERE message_sent_time IS NOT NULL AND order_id IN (SELECT order_id FROM order_cities)
),
first AS (SELECT order_id, min(batch_date) AS first_date FROM m GROUP BY order_id),
d AS (
  SELECT batch_date, count(*) AS messages, count(DISTINCT CASE WHEN batch_date = first_date THEN order_id END) AS inserted_orders,
         count(DISTINCT CASE WHEN batch_date > first_date THEN order_id END) AS updated_orders,
         coalesce(sum(has_role), 0) AS roles
  FROM m JOIN first USING (order_id) GROUP BY batch_date
)
SELECT batch_date, messages, inserted_orders, updated_orders,
       CAST(sum(inserted_orders) OVER (ORDER BY batch_date) AS BIGINT) AS table_rows,
       CAST(sum(roles) OVER (ORDER BY batch_date) AS BIGINT) AS table_messages
FROM d
