-- Per device and day: closed offline intervals shorter than 60 seconds (flaps), their
-- seconds, and distinct dispatched orders created in [offline_at, online_at + 60 s).
WITH iv AS ({{device_offline_intervals}}),
f AS (SELECT * FROM iv WHERE online_at IS NOT NULL AND offline_seconds < 60),
o AS (
  SELECT DISTINCT order_id, device_id, order_creation_time FROM dispatch_orders
  WHERE device_id IS NOT NULL AND order_creation_time IS NOT NULL
),
m AS (
  SELECT f.device_id, CAST(f.offline_at AS DATE) AS flap_date, o.order_id
  FROM f JOIN o ON o.device_id = f.device_id
    AND o.order_creation_time >= f.offline_at
    AND o.order_creation_time < f.online_at + INTERVAL 60 SECOND
),
mc AS (SELECT device_id, flap_date, count(DISTINCT order_id) AS n FROM m GROUP BY device_id, flap_date),
fc AS (
  SELECT device_id, CAST(offline_at AS DATE) AS flap_date, count(*) AS flaps,
    sum(offline_seconds) AS flap_seconds
  FROM f GROUP BY device_id, CAST(offline_at AS DATE)
)
SELECT fc.device_id, fc.flap_date, fc.flaps, fc.flap_seconds, coalesce(mc.n, 0) AS orders_near_flaps
FROM fc LEFT JOIN mc ON mc.device_id = fc.device_id AND mc.flap_date = fc.flap_date
