-- Chat volume per connectivity band in the three minutes before the order.
WITH r AS (
  SELECT order_id,
    CASE WHEN polls_before_180s = 0 THEN 'blind'
         WHEN ok_before_180s < polls_before_180s OR no_error_before_180s < polls_before_180s THEN 'flaky'
         ELSE 'healthy' END AS band
  FROM ({{order_connectivity_report}}) WHERE order_creation_time IS NOT NULL
),
c AS (SELECT order_id, num_messages_courier + num_messages_customer AS n
      FROM ({{conversation_summary_all_orders}}))
SELECT band, count(*) AS orders, count(c.order_id) AS chat_orders, avg(c.n) AS mean_messages
FROM r LEFT JOIN c USING (order_id) GROUP BY band
