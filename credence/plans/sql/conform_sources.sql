-- Per conformed table and declared column: its type, rows and NULL values (the stored tables already match their declarations).
SELECT 'sellers' AS table_name, 'seller_id' AS column_name, 'bigint' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE seller_id IS NULL)::BIGINT AS null_values FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_name' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE seller_name IS NULL)::BIGINT AS null_values FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'market' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE market IS NULL)::BIGINT AS null_values FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'signup_date' AS column_name, 'date' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE signup_date IS NULL)::BIGINT AS null_values FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'credit_limit' AS column_name, 'decimal(18,2)' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE credit_limit IS NULL)::BIGINT AS null_values FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'avg_weekly_leads' AS column_name, 'bigint' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE avg_weekly_leads IS NULL)::BIGINT AS null_values FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'initial_wallet' AS column_name, 'decimal(18,2)' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE initial_wallet IS NULL)::BIGINT AS null_values FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'am_id' AS column_name, 'bigint' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE am_id IS NULL)::BIGINT AS null_values FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'sam_id' AS column_name, 'bigint' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE sam_id IS NULL)::BIGINT AS null_values FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'preferred_currency' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE preferred_currency IS NULL)::BIGINT AS null_values FROM sellers
UNION ALL
SELECT 'credits' AS table_name, 'credit_id' AS column_name, 'bigint' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE credit_id IS NULL)::BIGINT AS null_values FROM credits
UNION ALL
SELECT 'credits' AS table_name, 'seller_id' AS column_name, 'bigint' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE seller_id IS NULL)::BIGINT AS null_values FROM credits
UNION ALL
SELECT 'credits' AS table_name, 'amount' AS column_name, 'decimal(18,2)' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE amount IS NULL)::BIGINT AS null_values FROM credits
UNION ALL
SELECT 'credits' AS table_name, 'issue_date' AS column_name, 'date' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE issue_date IS NULL)::BIGINT AS null_values FROM credits
UNION ALL
SELECT 'credits' AS table_name, 'due_date' AS column_name, 'date' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE due_date IS NULL)::BIGINT AS null_values FROM credits
UNION ALL
SELECT 'credits' AS table_name, 'status' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE status IS NULL)::BIGINT AS null_values FROM credits
UNION ALL
SELECT 'credits' AS table_name, 'currency' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE currency IS NULL)::BIGINT AS null_values FROM credits
UNION ALL
SELECT 'leads' AS table_name, 'lead_id' AS column_name, 'bigint' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE lead_id IS NULL)::BIGINT AS null_values FROM leads
UNION ALL
SELECT 'leads' AS table_name, 'seller_id' AS column_name, 'bigint' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE seller_id IS NULL)::BIGINT AS null_values FROM leads
UNION ALL
SELECT 'leads' AS table_name, 'created_at' AS column_name, 'timestamp_ntz' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE created_at IS NULL)::BIGINT AS null_values FROM leads
UNION ALL
SELECT 'leads' AS table_name, 'amount' AS column_name, 'decimal(18,2)' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE amount IS NULL)::BIGINT AS null_values FROM leads
UNION ALL
SELECT 'leads' AS table_name, 'status' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE status IS NULL)::BIGINT AS null_values FROM leads
UNION ALL
SELECT 'leads' AS table_name, 'shipping_status' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE shipping_status IS NULL)::BIGINT AS null_values FROM leads
UNION ALL
SELECT 'leads' AS table_name, 'tracking_number' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE tracking_number IS NULL)::BIGINT AS null_values FROM leads
UNION ALL
SELECT 'leads' AS table_name, 'currency' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE currency IS NULL)::BIGINT AS null_values FROM leads
UNION ALL
SELECT 'invoices' AS table_name, 'invoice_id' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE invoice_id IS NULL)::BIGINT AS null_values FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'seller_id' AS column_name, 'bigint' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE seller_id IS NULL)::BIGINT AS null_values FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'period_start' AS column_name, 'date' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE period_start IS NULL)::BIGINT AS null_values FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'period_end' AS column_name, 'date' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE period_end IS NULL)::BIGINT AS null_values FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'sales_amount' AS column_name, 'decimal(18,2)' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE sales_amount IS NULL)::BIGINT AS null_values FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'fees' AS column_name, 'decimal(18,2)' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE fees IS NULL)::BIGINT AS null_values FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'credits_due' AS column_name, 'decimal(18,2)' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE credits_due IS NULL)::BIGINT AS null_values FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'from_balance' AS column_name, 'decimal(18,2)' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE from_balance IS NULL)::BIGINT AS null_values FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'total' AS column_name, 'decimal(18,2)' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE total IS NULL)::BIGINT AS null_values FROM invoices
UNION ALL
SELECT 'invoices' AS table_name, 'currency' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE currency IS NULL)::BIGINT AS null_values FROM invoices
UNION ALL
SELECT 'invoice_items' AS table_name, 'invoice_id' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE invoice_id IS NULL)::BIGINT AS null_values FROM invoice_items
UNION ALL
SELECT 'invoice_items' AS table_name, 'item_type' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE item_type IS NULL)::BIGINT AS null_values FROM invoice_items
UNION ALL
SELECT 'invoice_items' AS table_name, 'amount' AS column_name, 'decimal(18,2)' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE amount IS NULL)::BIGINT AS null_values FROM invoice_items
UNION ALL
SELECT 'wallet_transactions' AS table_name, 'transaction_id' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE transaction_id IS NULL)::BIGINT AS null_values FROM wallet_transactions
UNION ALL
SELECT 'wallet_transactions' AS table_name, 'seller_id' AS column_name, 'bigint' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE seller_id IS NULL)::BIGINT AS null_values FROM wallet_transactions
UNION ALL
SELECT 'wallet_transactions' AS table_name, 'type' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE type IS NULL)::BIGINT AS null_values FROM wallet_transactions
UNION ALL
SELECT 'wallet_transactions' AS table_name, 'amount' AS column_name, 'decimal(18,2)' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE amount IS NULL)::BIGINT AS null_values FROM wallet_transactions
UNION ALL
SELECT 'wallet_transactions' AS table_name, 'created_at' AS column_name, 'timestamp_ntz' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE created_at IS NULL)::BIGINT AS null_values FROM wallet_transactions
UNION ALL
SELECT 'wallet_transactions' AS table_name, 'currency' AS column_name, 'string' AS data_type, count(*)::BIGINT AS row_count, count(*) FILTER (WHERE currency IS NULL)::BIGINT AS null_values FROM wallet_transactions
