-- Gaps of more than a minute between a device's consecutive distinct poll times.
WITH t AS (SELECT DISTINCT device_id, creation_time FROM polling
           WHERE device_id IS NOT NULL AND creation_time IS NOT NULL),
l AS (SELECT device_id, lag(creation_time) OVER (PARTITION BY device_id ORDER BY creation_time) AS gap_start,
             creation_time AS gap_end FROM t)
SELECT device_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM l WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 > 60
