-- Per courier: conversations, own messages, customer-opened and answered conversations.
WITH m AS (
  SELECT DISTINCT * FROM chat_messages
  WHERE order_id IS NOT NULL AND courier_id IS NOT NULL AND message_sent_time IS NOT NULL
),
conv AS (
  SELECT order_id, courier_id,
    min(CASE WHEN starts_with(sender_app_type, 'Customer') THEN message_sent_time END) AS cust,
    min(CASE WHEN starts_with(sender_app_type, 'Courier') THEN message_sent_time END) AS cour,
    count(CASE WHEN starts_with(sender_app_type, 'Courier') THEN 1 END) AS n_courier
  FROM m GROUP BY order_id, courier_id
),
f AS (
  SELECT *, cust IS NOT NULL AND (cour IS NULL OR cour > cust) AS customer_first FROM conv
)
SELECT courier_id, count(*) AS conversations, CAST(sum(n_courier) AS BIGINT) AS courier_messages,
  count(CASE WHEN customer_first THEN 1 END) AS customer_first,
  count(CASE WHEN customer_first AND cour IS NOT NULL THEN 1 END) AS answered,
  avg(CASE WHEN customer_first AND cour IS NOT NULL
           THEN (epoch_us(cour) - epoch_us(cust)) / 1e6 END) AS mean_response_seconds
FROM f GROUP BY courier_id
