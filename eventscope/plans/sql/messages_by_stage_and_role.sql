-- Messages and distinct orders per stage and sender role.
WITH m AS (SELECT DISTINCT * FROM chat_messages)
SELECT order_stage,
  CASE WHEN starts_with(sender_app_type, 'Courier') THEN 'Courier'
       WHEN starts_with(sender_app_type, 'Customer') THEN 'Customer' ELSE 'Other' END AS role,
  count(*) AS messages, count(DISTINCT order_id) AS orders
FROM m GROUP BY 1, 2
