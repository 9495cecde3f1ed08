-- Rows of wallet_transactions whose seller is NULL or unknown.
SELECT 'wallet' AS entity, 'invalid_seller_id' AS issue, f.transaction_id::VARCHAR AS id, 'Warning' AS severity,
       'seller_id ' || coalesce(f.seller_id::VARCHAR, 'NULL') || ' not found in sellers' AS detail
FROM wallet_transactions f
WHERE NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = f.seller_id)
