-- Clean messages: one per id, with order and time, role and date added.
SELECT DISTINCT message_id, sender_app_type, customer_id, from_id, to_id, chat_started_by_message,
  order_id, order_stage, courier_id, message_sent_time,
  CASE WHEN starts_with(sender_app_type, 'Courier') THEN 'Courier'
       WHEN starts_with(sender_app_type, 'Customer') THEN 'Customer' END AS role,
  CAST(message_sent_time AS DATE) AS message_date
FROM chat_messages WHERE order_id IS NOT NULL AND message_sent_time IS NOT NULL
