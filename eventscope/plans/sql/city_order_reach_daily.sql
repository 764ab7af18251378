-- Each order's wait for its device's next OK poll, by a plain join; exact quantiles, which
-- the approximate ones equal for groups of up to ten thousand orders.
WITH o AS (
  SELECT DISTINCT order_id, device_id, CAST(order_creation_time AS DATE) AS order_date,
         epoch(date_trunc('second', order_creation_time)) AS sec
  FROM dispatch_orders WHERE device_id IS NOT NULL AND order_creation_time IS NOT NULL
),
p AS (
  SELECT device_id, epoch(date_trunc('second', creation_time)) AS sec FROM polling
  WHERE status_code = 200 AND creation_time IS NOT NULL
),
w AS (
  SELECT order_id, order_date, CAST(min(p.sec) - o.sec AS BIGINT) AS wait
  FROM o LEFT JOIN p ON p.device_id = o.device_id AND p.sec >= o.sec GROUP BY order_id, order_date, o.sec
)
SELECT city_code, order_date, count(*) AS orders, count(wait) AS reached_orders,
       count(CASE WHEN wait <= 180 THEN 1 END) AS reached_180s,
       quantile_disc(wait, 0.5) AS p50_wait_seconds, quantile_disc(wait, 0.9) AS p90_wait_seconds
FROM w JOIN order_cities USING (order_id) GROUP BY city_code, order_date
