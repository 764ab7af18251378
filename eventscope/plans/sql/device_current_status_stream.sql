-- Each device's latest status row by time, then greatest id.
SELECT device_id, status, conn_status_creation_time AS status_time, id AS status_id FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY conn_status_creation_time DESC, id DESC) AS rn
  FROM connectivity
  WHERE device_id IS NOT NULL AND conn_status_creation_time IS NOT NULL AND status IS NOT NULL
) WHERE rn = 1
