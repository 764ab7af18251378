-- Polls made while the device's status log said it was offline.
WITH iv AS ({{device_offline_intervals}}),
p AS (SELECT DISTINCT id, device_id, creation_time, status_code FROM polling
      WHERE device_id IS NOT NULL AND creation_time IS NOT NULL),
d AS (
  SELECT iv.device_id, count(*) AS polls_during,
         count(CASE WHEN p.status_code = 200 THEN 1 END) AS ok_during
  FROM iv JOIN p ON p.device_id = iv.device_id AND p.creation_time >= iv.offline_at
                AND (iv.online_at IS NULL OR p.creation_time < iv.online_at)
  GROUP BY iv.device_id
),
n AS (SELECT device_id, count(*) AS intervals FROM iv GROUP BY device_id)
SELECT n.device_id, n.intervals, coalesce(d.polls_during, 0) AS polls_during,
       coalesce(d.ok_during, 0) AS ok_during
FROM n LEFT JOIN d USING (device_id)
