-- Per table: does the currency column hold only USD, without NULLs?
SELECT 'credits' AS table_name, true AS has_column, count(DISTINCT currency)::BIGINT AS distinct_values,
       count(*) FILTER (WHERE currency IS NULL)::BIGINT AS null_values,
       CASE WHEN count(*) > 0 AND count(*) FILTER (WHERE currency IS NULL) = 0 AND count(DISTINCT currency) = 1
                 AND coalesce(bool_and(currency = 'USD'), false) THEN 'PASS' ELSE 'FAIL' END AS result
FROM credits
UNION ALL
SELECT 'leads' AS table_name, true AS has_column, count(DISTINCT currency)::BIGINT AS distinct_values,
       count(*) FILTER (WHERE currency IS NULL)::BIGINT AS null_values,
       CASE WHEN count(*) > 0 AND count(*) FILTER (WHERE currency IS NULL) = 0 AND count(DISTINCT currency) = 1
                 AND coalesce(bool_and(currency = 'USD'), false) THEN 'PASS' ELSE 'FAIL' END AS result
FROM leads
UNION ALL
SELECT 'invoices' AS table_name, true AS has_column, count(DISTINCT currency)::BIGINT AS distinct_values,
       count(*) FILTER (WHERE currency IS NULL)::BIGINT AS null_values,
       CASE WHEN count(*) > 0 AND count(*) FILTER (WHERE currency IS NULL) = 0 AND count(DISTINCT currency) = 1
                 AND coalesce(bool_and(currency = 'USD'), false) THEN 'PASS' ELSE 'FAIL' END AS result
FROM invoices
UNION ALL
SELECT 'wallet_transactions' AS table_name, true AS has_column, count(DISTINCT currency)::BIGINT AS distinct_values,
       count(*) FILTER (WHERE currency IS NULL)::BIGINT AS null_values,
       CASE WHEN count(*) > 0 AND count(*) FILTER (WHERE currency IS NULL) = 0 AND count(DISTINCT currency) = 1
                 AND coalesce(bool_and(currency = 'USD'), false) THEN 'PASS' ELSE 'FAIL' END AS result
FROM wallet_transactions
UNION ALL
SELECT 'sellers' AS table_name, true AS has_column, count(DISTINCT preferred_currency)::BIGINT AS distinct_values,
       count(*) FILTER (WHERE preferred_currency IS NULL)::BIGINT AS null_values,
       CASE WHEN count(*) > 0 AND count(*) FILTER (WHERE preferred_currency IS NULL) = 0 AND count(DISTINCT preferred_currency) = 1
                 AND coalesce(bool_and(preferred_currency = 'USD'), false) THEN 'PASS' ELSE 'FAIL' END AS result
FROM sellers
