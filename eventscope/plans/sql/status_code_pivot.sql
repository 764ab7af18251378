-- Polls per dispatched order and window for each known status code, zero-filled.
WITH o AS (
  SELECT DISTINCT order_id, device_id, order_creation_time,
         date_diff('second', TIMESTAMP '1970-01-01', date_trunc('second', order_creation_time)) AS osec
  FROM dispatch_orders WHERE device_id IS NOT NULL
),
p AS (
  SELECT DISTINCT id, device_id, creation_time, status_code, error_code,
         date_diff('second', TIMESTAMP '1970-01-01', date_trunc('second', creation_time)) AS psec
  FROM polling WHERE device_id IS NOT NULL AND creation_time IS NOT NULL
),
w(label, lo, hi) AS (VALUES ('before_180s', -180, 0), ('after_180s', 0, 180), ('before_3600s', -3600, 0)),
inw AS (
  SELECT o.order_id, w.label, p.status_code
  FROM o JOIN p ON o.device_id = p.device_id JOIN w ON p.psec - o.osec BETWEEN w.lo AND w.hi
),
c AS (
  SELECT order_id, label,
    count(CASE WHEN status_code = 0 THEN 1 END) AS c_0,
    count(CASE WHEN status_code = 200 THEN 1 END) AS c_200,
    count(CASE WHEN status_code = 304 THEN 1 END) AS c_304,
    count(CASE WHEN status_code = 401 THEN 1 END) AS c_401,
    count(CASE WHEN status_code = 429 THEN 1 END) AS c_429,
    count(CASE WHEN status_code = 502 THEN 1 END) AS c_502,
    count(CASE WHEN status_code = 503 THEN 1 END) AS c_503,
    count(CASE WHEN status_code = 504 THEN 1 END) AS c_504,
    count(CASE WHEN status_code NOT IN (0, 200, 304, 401, 429, 502, 503, 504) THEN 1 END) AS c_other
  FROM inw GROUP BY order_id, label
)
SELECT o.order_id, w.label AS window_label,
  coalesce(c_0, 0) AS c_0, coalesce(c_200, 0) AS c_200, coalesce(c_304, 0) AS c_304,
  coalesce(c_401, 0) AS c_401, coalesce(c_429, 0) AS c_429, coalesce(c_502, 0) AS c_502,
  coalesce(c_503, 0) AS c_503, coalesce(c_504, 0) AS c_504, coalesce(c_other, 0) AS c_other
FROM o CROSS JOIN w LEFT JOIN c ON c.order_id = o.order_id AND c.label = w.label
