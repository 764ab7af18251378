-- Daily per-city blind and offline dispatch counts from the report rows.
SELECT c.city_code, CAST(r.order_creation_time AS DATE) AS order_date, count(*) AS orders,
  count(CASE WHEN r.polls_before_180s = 0 THEN 1 END) AS blind_orders,
  count(CASE WHEN upper(trim(r.conn_status)) = 'OFFLINE' THEN 1 END) AS offline_orders,
  avg(r.polls_before_180s) AS mean_polls_before_180s
FROM ({{order_connectivity_report}}) r JOIN order_cities c ON c.order_id = r.order_id
WHERE r.order_creation_time IS NOT NULL
GROUP BY 1, 2
