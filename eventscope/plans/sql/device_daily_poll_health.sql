-- Daily poll health per device.
WITH p AS (SELECT DISTINCT * FROM polling WHERE device_id IS NOT NULL AND creation_time IS NOT NULL)
SELECT device_id, CAST(creation_time AS DATE) AS poll_date, count(*) AS polls,
  count(CASE WHEN status_code = 200 THEN 1 END) AS ok,
  count(CASE WHEN status_code = 0 THEN 1 END) AS no_response,
  count(CASE WHEN status_code >= 400 THEN 1 END) AS http_errors,
  count(error_code) AS error_polls,
  min(creation_time) AS first_poll, max(creation_time) AS last_poll
FROM p GROUP BY 1, 2
