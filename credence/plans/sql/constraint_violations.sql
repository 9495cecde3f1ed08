-- Rows breaking the migrated schema's constraints.
SELECT DISTINCT * FROM (
SELECT 'credits' AS table_name, credit_id::VARCHAR AS row_key, 'currency_domain' AS violation FROM credits
WHERE currency IS NOT NULL AND currency NOT IN ('USD', 'EUR', 'SAR', 'AED')
UNION ALL SELECT 'credits', credit_id::VARCHAR, 'currency_missing' FROM credits WHERE currency IS NULL
UNION ALL SELECT 'credits', credit_id::VARCHAR, 'duplicate_key' FROM credits WHERE credit_id IN (SELECT credit_id FROM credits GROUP BY credit_id HAVING count(*) > 1)
UNION ALL
SELECT 'leads' AS table_name, lead_id::VARCHAR AS row_key, 'currency_domain' AS violation FROM leads
WHERE currency IS NOT NULL AND currency NOT IN ('USD', 'EUR', 'SAR', 'AED')
UNION ALL SELECT 'leads', lead_id::VARCHAR, 'currency_missing' FROM leads WHERE currency IS NULL
UNION ALL SELECT 'leads', lead_id::VARCHAR, 'duplicate_key' FROM leads WHERE lead_id IN (SELECT lead_id FROM leads GROUP BY lead_id HAVING count(*) > 1)
UNION ALL
SELECT 'invoices' AS table_name, invoice_id::VARCHAR AS row_key, 'currency_domain' AS violation FROM invoices
WHERE currency IS NOT NULL AND currency NOT IN ('USD', 'EUR', 'SAR', 'AED')
UNION ALL SELECT 'invoices', invoice_id::VARCHAR, 'currency_missing' FROM invoices WHERE currency IS NULL
UNION ALL SELECT 'invoices', invoice_id::VARCHAR, 'duplicate_key' FROM invoices WHERE invoice_id IN (SELECT invoice_id FROM invoices GROUP BY invoice_id HAVING count(*) > 1)
UNION ALL
SELECT 'wallet_transactions' AS table_name, transaction_id::VARCHAR AS row_key, 'currency_domain' AS violation FROM wallet_transactions
WHERE currency IS NOT NULL AND currency NOT IN ('USD', 'EUR', 'SAR', 'AED')
UNION ALL SELECT 'wallet_transactions', transaction_id::VARCHAR, 'currency_missing' FROM wallet_transactions WHERE currency IS NULL
UNION ALL SELECT 'wallet_transactions', transaction_id::VARCHAR, 'duplicate_key' FROM wallet_transactions WHERE transaction_id IN (SELECT transaction_id FROM wallet_transactions GROUP BY transaction_id HAVING count(*) > 1)
UNION ALL
SELECT 'sellers' AS table_name, seller_id::VARCHAR AS row_key, 'currency_domain' AS violation FROM sellers
WHERE preferred_currency IS NOT NULL AND preferred_currency NOT IN ('USD', 'EUR', 'SAR', 'AED')
UNION ALL SELECT 'sellers', seller_id::VARCHAR, 'currency_missing' FROM sellers WHERE preferred_currency IS NULL
UNION ALL SELECT 'sellers', seller_id::VARCHAR, 'duplicate_key' FROM sellers WHERE seller_id IN (SELECT seller_id FROM sellers GROUP BY seller_id HAVING count(*) > 1)
UNION ALL
SELECT 'exchange_rates', rate_id::VARCHAR, 'currency_domain' FROM exchange_rates
WHERE (from_currency IS NOT NULL AND from_currency NOT IN ('USD', 'EUR', 'SAR', 'AED'))
   OR (to_currency IS NOT NULL AND to_currency NOT IN ('USD', 'EUR', 'SAR', 'AED'))
UNION ALL SELECT 'exchange_rates', rate_id::VARCHAR, 'rate_not_positive' FROM exchange_rates WHERE rate <= 0
UNION ALL SELECT 'exchange_rates', rate_id::VARCHAR, 'required_missing' FROM exchange_rates
WHERE rate_id IS NULL OR from_currency IS NULL OR to_currency IS NULL OR rate IS NULL OR effective_date IS NULL
UNION ALL SELECT 'exchange_rates', e.rate_id::VARCHAR, 'duplicate_pair_date' FROM exchange_rates e
WHERE (SELECT count(*) FROM exchange_rates x WHERE x.from_currency = e.from_currency AND x.to_currency = e.to_currency
       AND x.effective_date = e.effective_date) > 1
UNION ALL SELECT 'exchange_rates', rate_id::VARCHAR, 'duplicate_key' FROM exchange_rates
WHERE rate_id IN (SELECT rate_id FROM exchange_rates GROUP BY rate_id HAVING count(*) > 1)
)
