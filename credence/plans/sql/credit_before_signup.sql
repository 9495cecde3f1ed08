-- Credits issued before their known seller's signup day.
SELECT 'credits' AS entity, 'credit_before_signup' AS issue, c.credit_id::VARCHAR AS id, 'Warning' AS severity,
       'issued ' || c.issue_date::VARCHAR || ' before signup ' || s.signup_date::VARCHAR AS detail
FROM credits c JOIN sellers s ON c.seller_id = s.seller_id
WHERE c.issue_date < s.signup_date
