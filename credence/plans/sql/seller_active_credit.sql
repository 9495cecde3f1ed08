-- Each seller with a flag: holds an approved or deposit credit.
SELECT s.seller_id,
       EXISTS (SELECT 1 FROM credits c WHERE c.seller_id = s.seller_id
               AND lower(regexp_replace(c.status, '^\s+|\s+$', '', 'g')) IN ('approved', 'deposit')) AS has_active_credit
FROM sellers s
