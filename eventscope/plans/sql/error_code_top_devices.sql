-- The ten devices raising each normalised error code most often.
WITH p AS (SELECT DISTINCT * FROM polling WHERE device_id IS NOT NULL),
c AS (SELECT upper(trim(error_code)) AS code, device_id, count(*) AS polls FROM p
      WHERE error_code IS NOT NULL AND trim(error_code) <> '' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY code ORDER BY polls DESC, device_id) AS rk FROM c)
SELECT code AS error_code, CAST(rk AS INTEGER) AS rank, device_id, polls FROM r WHERE rk <= 10
