-- Devices offline at once, by comparing every moment that can be a peak (interval
-- starts and hour starts) with every interval; open intervals end at 2026-03-09.
WITH iv AS (
  SELECT offline_at AS s, coalesce(online_at, TIMESTAMP '2026-03-09 00:00:00') AS e
  FROM ({{device_offline_intervals}})
  WHERE coalesce(online_at, TIMESTAMP '2026-03-09 00:00:00') > offline_at
),
h AS (
  SELECT unnest(generate_series(date_trunc('hour', min(s)), max(e), INTERVAL 1 HOUR)) AS hour_start FROM iv
),
m AS (SELECT DISTINCT s AS t FROM iv UNION SELECT hour_start FROM h),
c AS (SELECT date_trunc('hour', t) AS hour_start, t, count(*) AS n FROM m JOIN iv ON s <= t AND t < e GROUP BY t),
top AS (SELECT hour_start, max(n) AS peak_devices, arg_min(t, (-n, t)) AS peak_at FROM c GROUP BY hour_start),
spent AS (
  SELECT hour_start,
         sum(epoch_us(least(e, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(s, hour_start))) / 1e6 AS device_seconds
  FROM h JOIN iv ON s < hour_start + INTERVAL 1 HOUR AND e > hour_start GROUP BY hour_start
)
SELECT hour_start, peak_devices, peak_at, device_seconds FROM top JOIN spent USING (hour_start)
