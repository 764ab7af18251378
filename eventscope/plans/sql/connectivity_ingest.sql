-- Clean status changes: one per id, valid rows, status normalised.
SELECT DISTINCT id, device_id, conn_status_creation_time, upper(trim(status)) AS status
FROM connectivity
WHERE device_id IS NOT NULL AND conn_status_creation_time IS NOT NULL AND status IS NOT NULL
  AND upper(trim(status)) IN ('ONLINE', 'OFFLINE')
