-- The connectivity report by brute force: every order paired with every poll
-- of its device, then filtered and counted.  DuckDB dialect.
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
       FROM ec GROUP BY order_id, label),
m AS (
  SELECT b.order_id, b.label, b.polls, b.ok, b.no_error,
         coalesce(st.types, 0) AS st_types, coalesce(et.types, 0) AS et_types,
         coalesce(st.codes, '') AS st_codes, coalesce(et.codes, '') AS et_codes,
         coalesce(st.counts, '') AS st_counts, coalesce(et.counts, '') AS et_counts
  FROM basic b
  LEFT JOIN st ON st.order_id = b.order_id AND st.label = b.label
  LEFT JOIN et ON et.order_id = b.order_id AND et.label = b.label
),
wide AS (
  SELECT order_id,
    max(CASE WHEN label = 'before_180s' THEN polls END) AS polls_before_180s,
    max(CASE WHEN label = 'before_180s' THEN ok END) AS ok_before_180s,
    max(CASE WHEN label = 'before_180s' THEN no_error END) AS no_error_before_180s,
    max(CASE WHEN label = 'before_180s' THEN st_types END) AS status_types_before_180s,
    max(CASE WHEN label = 'before_180s' THEN et_types END) AS error_types_before_180s,
    max(CASE WHEN label = 'before_180s' THEN st_codes END) AS status_codes_before_180s,
    max(CASE WHEN label = 'before_180s' THEN et_codes END) AS error_codes_before_180s,
    max(CASE WHEN label = 'before_180s' THEN st_counts END) AS status_counts_before_180s,
    max(CASE WHEN label = 'before_180s' THEN et_counts END) AS error_counts_before_180s,
    max(CASE WHEN label = 'after_180s' THEN polls END) AS polls_after_180s,
    max(CASE WHEN label = 'after_180s' THEN ok END) AS ok_after_180s,
    max(CASE WHEN label = 'after_180s' THEN no_error END) AS no_error_after_180s,
    max(CASE WHEN label = 'after_180s' THEN st_types END) AS status_types_after_180s,
    max(CASE WHEN label = 'after_180s' THEN et_types END) AS error_types_after_180s,
    max(CASE WHEN label = 'after_180s' THEN st_codes END) AS status_codes_after_180s,
    max(CASE WHEN label = 'after_180s' THEN et_codes END) AS error_codes_after_180s,
    max(CASE WHEN label = 'after_180s' THEN st_counts END) AS status_counts_after_180s,
    max(CASE WHEN label = 'after_180s' THEN et_counts END) AS error_counts_after_180s,
    max(CASE WHEN label = 'before_3600s' THEN polls END) AS polls_before_3600s,
    max(CASE WHEN label = 'before_3600s' THEN ok END) AS ok_before_3600s,
    max(CASE WHEN label = 'before_3600s' THEN no_error END) AS no_error_before_3600s,
    max(CASE WHEN label = 'before_3600s' THEN st_types END) AS status_types_before_3600s,
    max(CASE WHEN label = 'before_3600s' THEN et_types END) AS error_types_before_3600s,
    max(CASE WHEN label = 'before_3600s' THEN st_codes END) AS status_codes_before_3600s,
    max(CASE WHEN label = 'before_3600s' THEN et_codes END) AS error_codes_before_3600s,
    max(CASE WHEN label = 'before_3600s' THEN st_counts END) AS status_counts_before_3600s,
    max(CASE WHEN label = 'before_3600s' THEN et_counts END) AS error_counts_before_3600s
  FROM m GROUP BY order_id
),
near AS (
  SELECT o.order_id,
         max(CASE WHEN p.psec <= o.osec THEN p.psec END) AS prev_sec,
         min(CASE WHEN p.psec > o.osec THEN p.psec END) AS next_sec
  FROM o JOIN p ON o.device_id = p.device_id GROUP BY o.order_id
),
s AS (
  SELECT id, device_id, conn_status_creation_time, status,
         date_diff('second', TIMESTAMP '1970-01-01', date_trunc('second', conn_status_creation_time)) AS ssec
  FROM connectivity
  WHERE device_id IS NOT NULL AND conn_status_creation_time IS NOT NULL AND status IS NOT NULL
),
conn AS (
  SELECT order_id, status, ssec FROM (
    SELECT o.order_id, s.status, s.ssec,
           row_number() OVER (PARTITION BY o.order_id
                              ORDER BY s.conn_status_creation_time DESC, s.id DESC) AS rn
    FROM o JOIN s ON o.device_id = s.device_id AND s.ssec < o.osec
  ) WHERE rn = 1
)
SELECT o.order_id, o.device_id, o.order_creation_time,
  coalesce(polls_before_180s, 0) AS polls_before_180s, coalesce(ok_before_180s, 0) AS ok_before_180s,
  coalesce(no_error_before_180s, 0) AS no_error_before_180s,
  coalesce(status_types_before_180s, 0) AS status_types_before_180s,
  coalesce(error_types_before_180s, 0) AS error_types_before_180s,
  coalesce(status_codes_before_180s, '') AS status_codes_before_180s,
  coalesce(error_codes_before_180s, '') AS error_codes_before_180s,
  coalesce(status_counts_before_180s, '') AS status_counts_before_180s,
  coalesce(error_counts_before_180s, '') AS error_counts_before_180s,
  coalesce(polls_after_180s, 0) AS polls_after_180s, coalesce(ok_after_180s, 0) AS ok_after_180s,
  coalesce(no_error_after_180s, 0) AS no_error_after_180s,
  coalesce(status_types_after_180s, 0) AS status_types_after_180s,
  coalesce(error_types_after_180s, 0) AS error_types_after_180s,
  coalesce(status_codes_after_180s, '') AS status_codes_after_180s,
  coalesce(error_codes_after_180s, '') AS error_codes_after_180s,
  coalesce(status_counts_after_180s, '') AS status_counts_after_180s,
  coalesce(error_counts_after_180s, '') AS error_counts_after_180s,
  coalesce(polls_before_3600s, 0) AS polls_before_3600s, coalesce(ok_before_3600s, 0) AS ok_before_3600s,
  coalesce(no_error_before_3600s, 0) AS no_error_before_3600s,
  coalesce(status_types_before_3600s, 0) AS status_types_before_3600s,
  coalesce(error_types_before_3600s, 0) AS error_types_before_3600s,
  coalesce(status_codes_before_3600s, '') AS status_codes_before_3600s,
  coalesce(error_codes_before_3600s, '') AS error_codes_before_3600s,
  coalesce(status_counts_before_3600s, '') AS status_counts_before_3600s,
  coalesce(error_counts_before_3600s, '') AS error_counts_before_3600s,
  TIMESTAMP '1970-01-01' + to_seconds(near.prev_sec) AS preceding_poll_time,
  TIMESTAMP '1970-01-01' + to_seconds(near.next_sec) AS following_poll_time,
  conn.status AS conn_status,
  TIMESTAMP '1970-01-01' + to_seconds(conn.ssec) AS conn_status_time
FROM o
LEFT JOIN wide ON wide.order_id = o.order_id
LEFT JOIN near ON near.order_id = o.order_id
LEFT JOIN conn ON conn.order_id = o.order_id
