-- Exact repeats and conflicting repeats in the three keyless tables.
SELECT 'invoice_items' AS table_name, (SELECT count(*) FROM invoice_items)::BIGINT AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_items))::BIGINT AS distinct_rows,
       ((SELECT count(*) FROM invoice_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_items)))::BIGINT AS repeated_rows,
       (SELECT count(*) FROM (SELECT invoice_id, lower(regexp_replace(item_type, '^\s+|\s+$', '', 'g')) FROM (SELECT DISTINCT * FROM invoice_items) GROUP BY ALL HAVING count(*) >= 2))::BIGINT AS conflicting_keys
UNION ALL
SELECT 'credit_histories' AS table_name, (SELECT count(*) FROM credit_histories)::BIGINT AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM credit_histories))::BIGINT AS distinct_rows,
       ((SELECT count(*) FROM credit_histories) - (SELECT count(*) FROM (SELECT DISTINCT * FROM credit_histories)))::BIGINT AS repeated_rows,
       (SELECT count(*) FROM (SELECT credit_id, changed_at, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) FROM (SELECT DISTINCT * FROM credit_histories) GROUP BY ALL HAVING count(*) >= 2))::BIGINT AS conflicting_keys
UNION ALL
SELECT 'credit_chat' AS table_name, (SELECT count(*) FROM credit_chat)::BIGINT AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM credit_chat))::BIGINT AS distinct_rows,
       ((SELECT count(*) FROM credit_chat) - (SELECT count(*) FROM (SELECT DISTINCT * FROM credit_chat)))::BIGINT AS repeated_rows,
       (SELECT count(*) FROM (SELECT credit_id, user_id, message_time FROM (SELECT DISTINCT * FROM credit_chat) GROUP BY ALL HAVING count(*) >= 2))::BIGINT AS conflicting_keys
