-- For each ONLINE row, the device's first OK poll at or after it.
WITH s AS (
  SELECT DISTINCT id, device_id, conn_status_creation_time AS t, upper(trim(status)) AS st
  FROM connectivity
  WHERE device_id IS NOT NULL AND conn_status_creation_time IS NOT NULL AND status IS NOT NULL
),
p AS (SELECT DISTINCT id, device_id, creation_time FROM polling
      WHERE device_id IS NOT NULL AND creation_time IS NOT NULL AND status_code = 200)
SELECT s.id AS status_id, s.device_id, s.t AS online_at, min(p.creation_time) AS first_ok_poll_time,
       (epoch_us(min(p.creation_time)) - epoch_us(s.t)) / 1e6 AS seconds_to_ok
FROM s LEFT JOIN p ON p.device_id = s.device_id AND p.creation_time >= s.t
WHERE s.st = 'ONLINE'
GROUP BY s.id, s.device_id, s.t
