-- The exported or streamed report equals the report itself.
SELECT * FROM ({{order_connectivity_report}})
