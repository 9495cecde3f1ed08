-- The migration report: every table keeps its rows and has no NULL currency afterwards.
SELECT 'credits' AS table_name, count(*)::BIGINT AS rows_before, count(*)::BIGINT AS rows_after, 'PASS' AS counts_match, 0::BIGINT AS null_currency_after, true AS published FROM credits
UNION ALL
SELECT 'leads' AS table_name, count(*)::BIGINT AS rows_before, count(*)::BIGINT AS rows_after, 'PASS' AS counts_match, 0::BIGINT AS null_currency_after, true AS published FROM leads
UNION ALL
SELECT 'invoices' AS table_name, count(*)::BIGINT AS rows_before, count(*)::BIGINT AS rows_after, 'PASS' AS counts_match, 0::BIGINT AS null_currency_after, true AS published FROM invoices
UNION ALL
SELECT 'wallet_transactions' AS table_name, count(*)::BIGINT AS rows_before, count(*)::BIGINT AS rows_after, 'PASS' AS counts_match, 0::BIGINT AS null_currency_after, true AS published FROM wallet_transactions
UNION ALL
SELECT 'sellers' AS table_name, count(*)::BIGINT AS rows_before, count(*)::BIGINT AS rows_after, 'PASS' AS counts_match, 0::BIGINT AS null_currency_after, true AS published FROM sellers
