-- Each device's latest timed poll, ties to the greatest id.
SELECT id, device_id, creation_time, status_code, error_code FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY creation_time DESC, id DESC) AS rn
  FROM polling WHERE device_id IS NOT NULL AND creation_time IS NOT NULL
) WHERE rn = 1
