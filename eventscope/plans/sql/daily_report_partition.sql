-- The report partition of orders created on 2026-03-05.
SELECT *, CAST(order_creation_time AS DATE) AS order_date FROM ({{order_connectivity_report}})
WHERE CAST(order_creation_time AS DATE) = DATE '2026-03-05'
