-- The first ten report rows by order_id.
SELECT * FROM ({{order_connectivity_report}}) ORDER BY order_id LIMIT 10
