-- Rows of credits whose seller is NULL or unknown.
SELECT 'credits' AS entity, 'invalid_seller_id' AS issue, f.credit_id::VARCHAR AS id, 'Critical' AS severity,
       'seller_id ' || coalesce(f.seller_id::VARCHAR, 'NULL') || ' not found in sellers' AS detail
FROM credits f
WHERE NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = f.seller_id)
