-- Each device's state at the end of each date with an event, from its whole history.
WITH p AS (
  SELECT device_id, creation_time AS t, CAST(creation_time AS DATE) AS d FROM polling
  WHERE device_id IS NOT NULL AND creation_time IS NOT NULL
),
s AS (
  SELECT id, device_id, conn_status_creation_time AS t, CAST(conn_status_creation_time AS DATE) AS d, status FROM connectivity
  WHERE device_id IS NOT NULL AND conn_status_creation_time IS NOT NULL AND status IS NOT NULL
),
days AS (SELECT device_id, d FROM p UNION SELECT device_id, d FROM s),
polled AS (
  SELECT days.device_id, days.d, min(CASE WHEN p.d = days.d THEN t END) AS first_poll_time, max(t) AS last_poll_time
  FROM days JOIN p ON p.device_id = days.device_id AND p.d <= days.d GROUP BY ALL
),
changed AS (
  SELECT days.device_id, days.d, arg_max(status, (t, id)) AS conn_status, max(t) AS conn_status_time
  FROM days JOIN s ON s.device_id = days.device_id AND s.d <= days.d GROUP BY ALL
)
SELECT device_id, d AS state_date, first_poll_time, last_poll_time, conn_status, conn_status_time
FROM days LEFT JOIN polled USING (device_id, d) LEFT JOIN changed USING (device_id, d)
