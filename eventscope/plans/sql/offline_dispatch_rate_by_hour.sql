-- Orders dispatched to an offline device, by hour of day.
WITH h AS (
  SELECT CAST(hour(order_creation_time) AS INTEGER) AS hour_of_day, count(*) AS orders,
    count(CASE WHEN upper(trim(conn_status)) = 'OFFLINE' THEN 1 END) AS offline_orders,
    count(CASE WHEN conn_status IS NULL THEN 1 END) AS unknown_orders
  FROM ({{order_connectivity_report}}) WHERE order_creation_time IS NOT NULL GROUP BY 1
)
SELECT hour_of_day, orders, offline_orders, unknown_orders, offline_orders / orders AS offline_share FROM h
