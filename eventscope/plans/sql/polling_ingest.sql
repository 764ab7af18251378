-- Clean polls: one per id, with device and time, dated.
SELECT DISTINCT id, device_id, creation_time, status_code, error_code, CAST(creation_time AS DATE) AS poll_date
FROM polling WHERE device_id IS NOT NULL AND creation_time IS NOT NULL
