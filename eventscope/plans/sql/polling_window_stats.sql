-- Nine poll metrics per dispatched order and window, by brute force.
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
pairs AS (
  SELECT o.order_id, p.status_code, p.error_code, p.psec - o.osec AS d
  FROM o JOIN p ON o.device_id = p.device_id
),
w(label, lo, hi) AS (VALUES ('before_180s', -180, 0), ('after_180s', 0, 180), ('before_3600s', -3600, 0)),
inw AS (SELECT pairs.*, w.label FROM pairs JOIN w ON pairs.d BETWEEN w.lo AND w.hi),
basic AS (
  SELECT order_id, label, count(*) AS polls,
         count(CASE WHEN status_code = 200 THEN 1 END) AS ok,
         count(CASE WHEN error_code IS NULL THEN 1 END) AS no_error
  FROM inw GROUP BY order_id, label
),
sc AS (SELECT order_id, label, status_code, count(*) AS n FROM inw
       WHERE status_code IS NOT NULL GROUP BY order_id, label, status_code),
ec AS (SELECT order_id, label, error_code, count(*) AS n FROM inw
       WHERE error_code IS NOT NULL GROUP BY order_id, label, error_code),
st AS (SELECT order_id, label, count(*) AS types,
              string_agg(CAST(status_code AS VARCHAR), ', ' ORDER BY status_code) AS codes,
              string_agg(CAST(status_code AS VARCHAR) || ':' || CAST(n AS VARCHAR), ', ' ORDER BY status_code) AS counts
       FROM sc GROUP BY order_id, label),
et AS (SELECT order_id, label, count(*) AS types,
              string_agg(error_code, ', ' ORDER BY error_code) AS codes,
              string_agg(error_code || ':' || CAST(n AS VARCHAR), ', ' ORDER BY error_code) AS counts
       FROM ec GROUP BY order_id, label)
SELECT o.order_id, w.label AS window_label,
       coalesce(b.polls, 0) AS polls, coalesce(b.ok, 0) AS ok, coalesce(b.no_error, 0) AS no_error,
       coalesce(st.types, 0) AS status_types, coalesce(et.types, 0) AS error_types,
       coalesce(st.codes, '') AS status_codes, coalesce(et.codes, '') AS error_codes,
       coalesce(st.counts, '') AS status_counts, coalesce(et.counts, '') AS error_counts
FROM o CROSS JOIN w
LEFT JOIN basic b ON b.order_id = o.order_id AND b.label = w.label
LEFT JOIN st ON st.order_id = o.order_id AND st.label = w.label
LEFT JOIN et ON et.order_id = o.order_id AND et.label = w.label
