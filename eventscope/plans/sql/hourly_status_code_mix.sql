-- Polls and distinct devices per hour and status code.
WITH p AS (SELECT DISTINCT * FROM polling WHERE creation_time IS NOT NULL)
SELECT date_trunc('hour', creation_time) AS poll_hour, status_code,
       count(*) AS polls, count(DISTINCT device_id) AS devices
FROM p GROUP BY 1, 2
