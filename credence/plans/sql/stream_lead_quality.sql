-- Orphan leads and leads created before signup.
-- Rows of leads whose seller is NULL or unknown.
SELECT 'leads' AS entity, 'invalid_seller_id' AS issue, f.lead_id::VARCHAR AS id, 'Critical' AS severity,
       'seller_id ' || coalesce(f.seller_id::VARCHAR, 'NULL') || ' not found in sellers' AS detail
FROM leads f
WHERE NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = f.seller_id)
UNION ALL
-- Leads created before their known seller's signup day.
SELECT 'leads' AS entity, 'lead_before_signup' AS issue, l.lead_id::VARCHAR AS id, 'Warning' AS severity,
       'created ' || strftime(l.created_at, '%Y-%m-%d %H:%M:%S') || ' before signup ' || s.signup_date::VARCHAR AS detail
FROM leads l JOIN sellers s ON l.seller_id = s.seller_id
WHERE l.created_at < s.signup_date::TIMESTAMP
