-- Per device and day: orders, blind, offline and error-amid dispatches.
SELECT device_id, CAST(order_creation_time AS DATE) AS order_date, count(*) AS orders,
  count(CASE WHEN polls_before_180s = 0 THEN 1 END) AS blind_orders,
  count(CASE WHEN upper(trim(conn_status)) = 'OFFLINE' THEN 1 END) AS offline_orders,
  count(CASE WHEN no_error_before_180s < polls_before_180s THEN 1 END) AS error_orders,
  CAST(sum(polls_before_3600s) AS BIGINT) AS polls_before_3600s
FROM ({{order_connectivity_report}}) WHERE order_creation_time IS NOT NULL GROUP BY 1, 2
