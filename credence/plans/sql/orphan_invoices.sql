-- Rows of invoices whose seller is NULL or unknown.
SELECT 'invoices' AS entity, 'invalid_seller_id' AS issue, f.invoice_id::VARCHAR AS id, 'Critical' AS severity,
       'seller_id ' || coalesce(f.seller_id::VARCHAR, 'NULL') || ' not found in sellers' AS detail
FROM invoices f
WHERE NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = f.seller_id)
