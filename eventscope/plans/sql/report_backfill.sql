-- Every dated report partition: all orders with a time.
SELECT *, CAST(order_creation_time AS DATE) AS order_date FROM ({{order_connectivity_report}})
WHERE order_creation_time IS NOT NULL
