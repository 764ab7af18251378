-- Report parts where orders divisible by 10 appear in two parts.
WITH r AS ({{order_connectivity_report}})
SELECT * FROM r UNION ALL SELECT * FROM r WHERE order_id % 10 = 0
