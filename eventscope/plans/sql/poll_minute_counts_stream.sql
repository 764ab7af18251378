-- Polls per device and minute over the whole table.
WITH p AS (SELECT DISTINCT * FROM polling WHERE device_id IS NOT NULL AND creation_time IS NOT NULL)
SELECT device_id, date_trunc('minute', creation_time) AS poll_minute, count(*) AS polls,
  count(CASE WHEN status_code = 200 THEN 1 END) AS ok,
  count(CASE WHEN status_code IS NULL OR status_code <> 200 THEN 1 END) AS failed
FROM p GROUP BY 1, 2
