-- Each distinct message's sender role.
SELECT DISTINCT message_id, order_id,
  CASE WHEN starts_with(sender_app_type, 'Courier') THEN 'Courier'
       WHEN starts_with(sender_app_type, 'Customer') THEN 'Customer' END AS role
FROM chat_messages
