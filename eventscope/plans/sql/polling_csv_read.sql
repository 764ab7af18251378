-- Polls as read back from a CSV export where empty text became an empty field.
SELECT id, nullif(device_id, '') AS device_id, creation_time, status_code, nullif(error_code, '') AS error_code
FROM polling
