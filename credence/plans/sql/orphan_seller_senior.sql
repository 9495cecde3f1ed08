-- Sellers whose senior account manager is NULL or unknown; nothing when there are no seniors.
SELECT 'sellers' AS entity, 'invalid_sam_id' AS issue, s.seller_id::VARCHAR AS id, 'Warning' AS severity,
       'sam_id ' || coalesce(s.sam_id::VARCHAR, 'NULL') || ' not found in senior_account_managers' AS detail
FROM sellers s
WHERE (SELECT count(*) FROM senior_account_managers) > 0
  AND NOT EXISTS (SELECT 1 FROM senior_account_managers a WHERE a.sam_id = s.sam_id)
