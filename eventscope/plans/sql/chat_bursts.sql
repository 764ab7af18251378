-- Bursts of each order's chat, split at silences of more than ten minutes.
WITH m AS (
  SELECT DISTINCT * FROM chat_messages WHERE order_id IS NOT NULL AND message_sent_time IS NOT NULL
),
g AS (
  SELECT *, CASE WHEN lag(message_sent_time) OVER w IS NULL
                   OR (epoch_us(message_sent_time) - epoch_us(lag(message_sent_time) OVER w)) / 1e6 > 600
                 THEN 1 ELSE 0 END AS start
  FROM m WINDOW w AS (PARTITION BY order_id ORDER BY message_sent_time, message_id)
),
n AS (
  SELECT *, CAST(sum(start) OVER (PARTITION BY order_id ORDER BY message_sent_time, message_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS burst_no
  FROM g
)
SELECT order_id, burst_no, min(message_sent_time) AS burst_start, max(message_sent_time) AS burst_end,
  count(*) AS messages,
  count(CASE WHEN starts_with(sender_app_type, 'Courier') THEN 1 END) AS courier_messages,
  count(CASE WHEN starts_with(sender_app_type, 'Customer') THEN 1 END) AS customer_messages
FROM n GROUP BY order_id, burst_no
