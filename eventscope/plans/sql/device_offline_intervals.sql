-- Offline intervals from the status log: an OFFLINE row after a non-OFFLINE
-- row opens one; the first later ONLINE row closes it.
WITH s AS (
  SELECT DISTINCT id, device_id, conn_status_creation_time AS t, upper(trim(status)) AS st
  FROM connectivity
  WHERE device_id IS NOT NULL AND conn_status_creation_time IS NOT NULL AND status IS NOT NULL
),
v AS (SELECT * FROM s WHERE st IN ('ONLINE', 'OFFLINE')),
l AS (SELECT *, lag(st) OVER (PARTITION BY device_id ORDER BY t, id) AS prev FROM v),
opens AS (SELECT device_id, t, id FROM l WHERE st = 'OFFLINE' AND (prev IS NULL OR prev <> 'OFFLINE')),
closes AS (SELECT device_id, t, id FROM v WHERE st = 'ONLINE')
SELECT o.device_id, o.t AS offline_at, min(c.t) AS online_at,
       (epoch_us(min(c.t)) - epoch_us(o.t)) / 1e6 AS offline_seconds
FROM opens o LEFT JOIN closes c
  ON c.device_id = o.device_id AND (c.t > o.t OR (c.t = o.t AND c.id > o.id))
GROUP BY o.device_id, o.t, o.id
