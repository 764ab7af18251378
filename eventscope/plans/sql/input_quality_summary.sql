-- Rows, NULLs, distinct values and repeated rows per column of the raw tables.
SELECT 'polling' AS table_name, 'id' AS column_name, count(*) AS row_count,
  count(*) - count(id) AS null_count, count(DISTINCT id) AS distinct_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM polling)) AS repeated_rows
FROM polling
UNION ALL
SELECT 'polling' AS table_name, 'device_id' AS column_name, count(*) AS row_count,
  count(*) - count(device_id) AS null_count, count(DISTINCT device_id) AS distinct_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM polling)) AS repeated_rows
FROM polling
UNION ALL
SELECT 'polling' AS table_name, 'creation_time' AS column_name, count(*) AS row_count,
  count(*) - count(creation_time) AS null_count, count(DISTINCT creation_time) AS distinct_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM polling)) AS repeated_rows
FROM polling
UNION ALL
SELECT 'polling' AS table_name, 'status_code' AS column_name, count(*) AS row_count,
  count(*) - count(status_code) AS null_count, count(DISTINCT status_code) AS distinct_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM polling)) AS repeated_rows
FROM polling
UNION ALL
SELECT 'polling' AS table_name, 'error_code' AS column_name, count(*) AS row_count,
  count(*) - count(error_code) AS null_count, count(DISTINCT error_code) AS distinct_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM polling)) AS repeated_rows
FROM polling
UNION ALL
SELECT 'connectivity' AS table_name, 'id' AS column_name, count(*) AS row_count,
  count(*) - count(id) AS null_count, count(DISTINCT id) AS distinct_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM connectivity)) AS repeated_rows
FROM connectivity
UNION ALL
SELECT 'connectivity' AS table_name, 'device_id' AS column_name, count(*) AS row_count,
  count(*) - count(device_id) AS null_count, count(DISTINCT device_id) AS distinct_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM connectivity)) AS repeated_rows
FROM connectivity
UNION ALL
SELECT 'connectivity' AS table_name, 'conn_status_creation_time' AS column_name, count(*) AS row_count,
  count(*) - count(conn_status_creation_time) AS null_count, count(DISTINCT conn_status_creation_time) AS distinct_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM connectivity)) AS repeated_rows
FROM connectivity
UNION ALL
SELECT 'connectivity' AS table_name, 'status' AS column_name, count(*) AS row_count,
  count(*) - count(status) AS null_count, count(DISTINCT status) AS distinct_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM connectivity)) AS repeated_rows
FROM connectivity
UNION ALL
SELECT 'dispatch_orders' AS table_name, 'order_id' AS column_name, count(*) AS row_count,
  count(*) - count(order_id) AS null_count, count(DISTINCT order_id) AS distinct_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dispatch_orders)) AS repeated_rows
FROM dispatch_orders
UNION ALL
SELECT 'dispatch_orders' AS table_name, 'device_id' AS column_name, count(*) AS row_count,
  count(*) - count(device_id) AS null_count, count(DISTINCT device_id) AS distinct_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dispatch_orders)) AS repeated_rows
FROM dispatch_orders
UNION ALL
SELECT 'dispatch_orders' AS table_name, 'order_creation_time' AS column_name, count(*) AS row_count,
  count(*) - count(order_creation_time) AS null_count, count(DISTINCT order_creation_time) AS distinct_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dispatch_orders)) AS repeated_rows
FROM dispatch_orders
UNION ALL
SELECT 'chat_messages' AS table_name, 'message_id' AS column_name, count(*) AS row_count,
  count(*) - count(message_id) AS null_count, count(DISTINCT message_id) AS distinct_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM chat_messages)) AS repeated_rows
FROM chat_messages
UNION ALL
SELECT 'chat_messages' AS table_name, 'sender_app_type' AS column_name, count(*) AS row_count,
  count(*) - count(sender_app_type) AS null_count, count(DISTINCT sender_app_type) AS distinct_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM chat_messages)) AS repeated_rows
FROM chat_messages
UNION ALL
SELECT 'chat_messages' AS table_name, 'customer_id' AS column_name, count(*) AS row_count,
  count(*) - count(customer_id) AS null_count, count(DISTINCT customer_id) AS distinct_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM chat_messages)) AS repeated_rows
FROM chat_messages
UNION ALL
SELECT 'chat_messages' AS table_name, 'from_id' AS column_name, count(*) AS row_count,
  count(*) - count(from_id) AS null_count, count(DISTINCT from_id) AS distinct_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM chat_messages)) AS repeated_rows
FROM chat_messages
UNION ALL
SELECT 'chat_messages' AS table_name, 'to_id' AS column_name, count(*) AS row_count,
  count(*) - count(to_id) AS null_count, count(DISTINCT to_id) AS distinct_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM chat_messages)) AS repeated_rows
FROM chat_messages
UNION ALL
SELECT 'chat_messages' AS table_name, 'chat_started_by_message' AS column_name, count(*) AS row_count,
  count(*) - count(chat_started_by_message) AS null_count, count(DISTINCT chat_started_by_message) AS distinct_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM chat_messages)) AS repeated_rows
FROM chat_messages
UNION ALL
SELECT 'chat_messages' AS table_name, 'order_id' AS column_name, count(*) AS row_count,
  count(*) - count(order_id) AS null_count, count(DISTINCT order_id) AS distinct_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM chat_messages)) AS repeated_rows
FROM chat_messages
UNION ALL
SELECT 'chat_messages' AS table_name, 'order_stage' AS column_name, count(*) AS row_count,
  count(*) - count(order_stage) AS null_count, count(DISTINCT order_stage) AS distinct_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM chat_messages)) AS repeated_rows
FROM chat_messages
UNION ALL
SELECT 'chat_messages' AS table_name, 'courier_id' AS column_name, count(*) AS row_count,
  count(*) - count(courier_id) AS null_count, count(DISTINCT courier_id) AS distinct_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM chat_messages)) AS repeated_rows
FROM chat_messages
UNION ALL
SELECT 'chat_messages' AS table_name, 'message_sent_time' AS column_name, count(*) AS row_count,
  count(*) - count(message_sent_time) AS null_count, count(DISTINCT message_sent_time) AS distinct_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM chat_messages)) AS repeated_rows
FROM chat_messages
UNION ALL
SELECT 'order_cities' AS table_name, 'order_id' AS column_name, count(*) AS row_count,
  count(*) - count(order_id) AS null_count, count(DISTINCT order_id) AS distinct_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_cities)) AS repeated_rows
FROM order_cities
UNION ALL
SELECT 'order_cities' AS table_name, 'city_code' AS column_name, count(*) AS row_count,
  count(*) - count(city_code) AS null_count, count(DISTINCT city_code) AS distinct_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_cities)) AS repeated_rows
FROM order_cities
