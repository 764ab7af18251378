-- Device-minutes with five or more bad polls over the whole table.
WITH p AS (SELECT DISTINCT * FROM polling WHERE device_id IS NOT NULL AND creation_time IS NOT NULL)
SELECT device_id, date_trunc('minute', creation_time) AS poll_minute, count(*) AS polls,
  count(CASE WHEN status_code IS NULL OR status_code = 0 OR status_code >= 500 OR error_code IS NOT NULL
             THEN 1 END) AS bad_polls
FROM p GROUP BY 1, 2
HAVING count(CASE WHEN status_code IS NULL OR status_code = 0 OR status_code >= 500 OR error_code IS NOT NULL
                  THEN 1 END) >= 5
