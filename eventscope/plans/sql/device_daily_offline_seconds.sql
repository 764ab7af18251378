-- Offline seconds per device and calendar day; open intervals end at 2026-03-09.
WITH iv AS ({{device_offline_intervals}}),
b AS (
  SELECT device_id, offline_at, coalesce(online_at, TIMESTAMP '2026-03-09 00:00:00') AS e FROM iv
  WHERE coalesce(online_at, TIMESTAMP '2026-03-09 00:00:00') > offline_at
),
d AS (
  SELECT device_id, offline_at, e,
         unnest(generate_series(CAST(CAST(offline_at AS DATE) AS TIMESTAMP),
                                CAST(CAST(e AS DATE) AS TIMESTAMP), INTERVAL 1 DAY)) AS day
  FROM b
),
o AS (
  SELECT device_id, CAST(day AS DATE) AS offline_date,
         (epoch_us(least(e, day + INTERVAL 1 DAY)) - epoch_us(greatest(offline_at, day))) / 1e6 AS s
  FROM d
)
SELECT device_id, offline_date, sum(s) AS offline_seconds FROM o WHERE s > 0 GROUP BY 1, 2
