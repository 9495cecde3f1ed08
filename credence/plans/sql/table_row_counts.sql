-- Row counts of the five migrated tables.
SELECT 'credits' AS table_name, count(*)::BIGINT AS row_count FROM credits
UNION ALL
SELECT 'leads' AS table_name, count(*)::BIGINT AS row_count FROM leads
UNION ALL
SELECT 'invoices' AS table_name, count(*)::BIGINT AS row_count FROM invoices
UNION ALL
SELECT 'wallet_transactions' AS table_name, count(*)::BIGINT AS row_count FROM wallet_transactions
UNION ALL
SELECT 'sellers' AS table_name, count(*)::BIGINT AS row_count FROM sellers
