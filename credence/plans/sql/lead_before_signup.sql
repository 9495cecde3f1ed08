-- Leads created before their known seller's signup day.
SELECT 'leads' AS entity, 'lead_before_signup' AS issue, l.lead_id::VARCHAR AS id, 'Warning' AS severity,
       'created ' || strftime(l.created_at, '%Y-%m-%d %H:%M:%S') || ' before signup ' || s.signup_date::VARCHAR AS detail
FROM leads l JOIN sellers s ON l.seller_id = s.seller_id
WHERE l.created_at < s.signup_date::TIMESTAMP
