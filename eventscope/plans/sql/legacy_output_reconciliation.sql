-- Legacy and corrected outputs as one row per order and column, compared by value.
WITH
old_chat AS (SELECT order_id, v.* FROM ({{legacy_conversation_summary}}), LATERAL (VALUES
    ('city_code', CAST(city_code AS VARCHAR)),
    ('first_courier_message', strftime(first_courier_message, '%Y-%m-%d %H:%M:%S.%f')),
    ('first_customer_message', strftime(first_customer_message, '%Y-%m-%d %H:%M:%S.%f')),
    ('num_messages_courier', CAST(num_messages_courier AS VARCHAR)),
    ('num_messages_customer', CAST(num_messages_customer AS VARCHAR)),
    ('first_message_by', CAST(first_message_by AS VARCHAR)),
    ('conversation_started_at', strftime(conversation_started_at, '%Y-%m-%d %H:%M:%S.%f')),
    ('first_responsetime_delay_seconds', CAST(first_responsetime_delay_seconds AS VARCHAR)),
    ('last_message_time', strftime(last_message_time, '%Y-%m-%d %H:%M:%S.%f')),
    ('last_message_order_stage', CAST(last_message_order_stage AS VARCHAR))) AS v(column_name, value)),
new_chat AS (SELECT order_id, v.* FROM ({{conversation_summary}}), LATERAL (VALUES
    ('city_code', CAST(city_code AS VARCHAR)),
    ('first_courier_message', strftime(first_courier_message, '%Y-%m-%d %H:%M:%S.%f')),
    ('first_customer_message', strftime(first_customer_message, '%Y-%m-%d %H:%M:%S.%f')),
    ('num_messages_courier', CAST(num_messages_courier AS VARCHAR)),
    ('num_messages_customer', CAST(num_messages_customer AS VARCHAR)),
    ('first_message_by', CAST(first_message_by AS VARCHAR)),
    ('conversation_started_at', strftime(conversation_started_at, '%Y-%m-%d %H:%M:%S.%f')),
    ('first_responsetime_delay_seconds', CAST(first_responsetime_delay_seconds AS VARCHAR)),
    ('last_message_time', strftime(last_message_time, '%Y-%m-%d %H:%M:%S.%f')),
    ('last_message_order_stage', CAST(last_message_order_stage AS VARCHAR))) AS v(column_name, value)),
old_polls AS (SELECT order_id, v.* FROM ({{legacy_overcount_poll_counts}}), LATERAL (VALUES
    ('polls_before_180s', CAST(polls_before_180s AS VARCHAR)),
    ('polls_after_180s', CAST(polls_after_180s AS VARCHAR)),
    ('polls_before_3600s', CAST(polls_before_3600s AS VARCHAR)),
    ('ok_before_180s', CAST(ok_before_180s AS VARCHAR)),
    ('ok_after_180s', CAST(ok_after_180s AS VARCHAR)),
    ('ok_before_3600s', CAST(ok_before_3600s AS VARCHAR))) AS v(column_name, value)),
new_polls AS (SELECT order_id, v.* FROM ({{order_connectivity_report}}), LATERAL (VALUES
    ('polls_before_180s', CAST(polls_before_180s AS VARCHAR)),
    ('polls_after_180s', CAST(polls_after_180s AS VARCHAR)),
    ('polls_before_3600s', CAST(polls_before_3600s AS VARCHAR)),
    ('ok_before_180s', CAST(ok_before_180s AS VARCHAR)),
    ('ok_after_180s', CAST(ok_after_180s AS VARCHAR)),
    ('ok_before_3600s', CAST(ok_before_3600s AS VARCHAR))) AS v(column_name, value)),
old AS (SELECT 'conversations' AS report, * FROM old_chat UNION ALL SELECT 'connectivity', * FROM old_polls),
new AS (SELECT 'conversations' AS report, * FROM new_chat UNION ALL SELECT 'connectivity', * FROM new_polls)
SELECT report, order_id, column_name, old.value AS legacy_value, new.value AS corrected_value
FROM old JOIN new USING (report, order_id, column_name) WHERE old.value IS DISTINCT FROM new.value
UNION ALL
SELECT DISTINCT report, order_id, 'order_id', CAST(order_id AS VARCHAR), NULL FROM old
WHERE (report, order_id) NOT IN (SELECT report, order_id FROM new)
UNION ALL
SELECT DISTINCT report, order_id, 'order_id', NULL, CAST(order_id AS VARCHAR) FROM new
WHERE (report, order_id) NOT IN (SELECT report, order_id FROM old)
