-- Sellers whose account manager is NULL or unknown; nothing when there are no managers.
SELECT 'sellers' AS entity, 'invalid_am_id' AS issue, s.seller_id::VARCHAR AS id, 'Warning' AS severity,
       'am_id ' || coalesce(s.am_id::VARCHAR, 'NULL') || ' not found in account_managers' AS detail
FROM sellers s
WHERE (SELECT count(*) FROM account_managers) > 0
  AND NOT EXISTS (SELECT 1 FROM account_managers a WHERE a.am_id = s.am_id)
