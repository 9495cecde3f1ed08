-- Sellers with an approved or deposit credit and no leads.
SELECT 'sellers' AS entity, 'active_credit_no_leads' AS issue, s.seller_id::VARCHAR AS id, 'Warning' AS severity,
       'active credit but no leads' AS detail
FROM sellers s
WHERE EXISTS (SELECT 1 FROM credits c WHERE c.seller_id = s.seller_id
              AND lower(regexp_replace(c.status, '^\s+|\s+$', '', 'g')) IN ('approved', 'deposit'))
  AND NOT EXISTS (SELECT 1 FROM leads l WHERE l.seller_id = s.seller_id)
