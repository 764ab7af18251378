-- Daily chat KPIs per city from the conversation rows.
SELECT city_code, CAST(conversation_started_at AS DATE) AS conv_date,
  count(*) AS conversations,
  count(CASE WHEN first_message_by = 'Courier' THEN 1 END) AS courier_first,
  count(CASE WHEN first_message_by = 'Customer' THEN 1 END) AS customer_first,
  avg(first_responsetime_delay_seconds) AS mean_delay_seconds,
  avg(num_messages_courier + num_messages_customer) AS mean_messages
FROM ({{conversation_summary}}) GROUP BY 1, 2
