-- The twenty devices with the highest share of blind dispatches (20+ orders).
WITH d AS (
  SELECT device_id, count(*) AS orders, count(CASE WHEN polls_before_180s = 0 THEN 1 END) AS blind_orders
  FROM ({{order_connectivity_report}}) WHERE order_creation_time IS NOT NULL GROUP BY device_id HAVING count(*) >= 20
),
r AS (
  SELECT CAST(row_number() OVER (ORDER BY blind_orders / orders DESC, orders DESC, device_id) AS INTEGER) AS rank,
         device_id, orders, blind_orders, blind_orders / orders AS blind_share
  FROM d
)
SELECT * FROM r WHERE rank <= 20
