-- The legacy 19-column report by brute force: counts over every order row x
-- status row x poll, distinct codes per window, the device's earliest poll as
-- "preceding", its earliest status before the order as "most recent".
WITH c AS ({{legacy_overcount_poll_counts}}),
o AS (
  SELECT DISTINCT order_id, device_id, order_creation_time,
         date_diff('second', TIMESTAMP '1970-01-01', date_trunc('second', order_creation_time)) AS osec
  FROM dispatch_orders WHERE device_id IS NOT NULL
),
p AS (
  SELECT device_id, status_code, error_code,
         date_diff('second', TIMESTAMP '1970-01-01', date_trunc('second', creation_time)) AS psec
  FROM polling WHERE device_id IS NOT NULL AND creation_time IS NOT NULL
),
fp AS (SELECT device_id, min(psec) AS first_poll FROM p GROUP BY device_id),
s AS (
  SELECT id, device_id, conn_status_creation_time AS t, status,
         date_diff('second', TIMESTAMP '1970-01-01', date_trunc('second', conn_status_creation_time)) AS ssec
  FROM connectivity WHERE device_id IS NOT NULL AND conn_status_creation_time IS NOT NULL
),
fs AS (
  SELECT device_id, status, ssec FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY t, id) AS rn FROM s
  ) WHERE rn = 1
),
pairs AS (SELECT o.order_id, p.status_code, p.error_code, p.psec - o.osec AS d, p.psec, o.osec
          FROM o JOIN p ON p.device_id = o.device_id),
k AS (
  SELECT order_id,
    count(DISTINCT CASE WHEN d BETWEEN -180 AND 0 THEN status_code END) AS st1,
    count(DISTINCT CASE WHEN d BETWEEN 0 AND 180 THEN status_code END) AS st2,
    count(DISTINCT CASE WHEN d BETWEEN -3600 AND 0 THEN status_code END) AS st3,
    count(DISTINCT CASE WHEN d BETWEEN -180 AND 0 THEN error_code END) AS er1,
    count(DISTINCT CASE WHEN d BETWEEN 0 AND 180 THEN error_code END) AS er2,
    count(DISTINCT CASE WHEN d BETWEEN -3600 AND 0 THEN error_code END) AS er3,
    min(CASE WHEN psec > osec THEN psec END) AS next_sec
  FROM pairs GROUP BY order_id
)
SELECT o.order_id, o.device_id,
  c.polls_before_180s AS poll_events_3m_beforeOCT,
  c.polls_after_180s AS poll_events_3m_afterOCT,
  c.polls_before_3600s AS poll_events_1h_beforeOCT,
  coalesce(k.st1, 0) AS typesOf_status_codes_3m_beforeOCT,
  coalesce(k.st2, 0) AS typesOf_status_codes_3m_afterOCT,
  coalesce(k.st3, 0) AS typesOf_status_codes_1h_beforeOCT,
  coalesce(k.er1, 0) AS typesOf_error_codes_3m_beforeOCT,
  coalesce(k.er2, 0) AS typesOf_error_codes_3m_afterOCT,
  coalesce(k.er3, 0) AS typesOf_error_codes_1h_beforeOCT,
  c.ok_before_180s AS ok_responses_3m_beforeOCT,
  c.ok_after_180s AS ok_responses_3m_afterOCT,
  c.ok_before_3600s AS ok_responses_1h_beforeOCT,
  o.order_creation_time,
  TIMESTAMP '1970-01-01' + to_seconds(fp.first_poll) AS immed_preceding_polling_event_CT,
  TIMESTAMP '1970-01-01' + to_seconds(k.next_sec) AS immed_following_polling_event_CT,
  fs.status AS most_recent_conn_status,
  TIMESTAMP '1970-01-01' + to_seconds(fs.ssec) AS most_recent_conn_status_time
FROM o
JOIN c ON c.order_id = o.order_id
JOIN fp ON fp.device_id = o.device_id
JOIN fs ON fs.device_id = o.device_id
LEFT JOIN k ON k.order_id = o.order_id
WHERE fs.ssec < o.osec
