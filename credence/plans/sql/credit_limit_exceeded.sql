-- Sellers whose lifetime credit of every status is above their limit.
WITH t AS (SELECT seller_id, sum(amount) AS s FROM credits WHERE seller_id IS NOT NULL GROUP BY seller_id)
SELECT 'sellers' AS entity, 'credit_limit_exceeded' AS issue, s.seller_id::VARCHAR AS id, 'Critical' AS severity,
       'credit ' || t.s::DECIMAL(28,2)::VARCHAR || ' over limit ' || s.credit_limit::VARCHAR AS detail
FROM sellers s JOIN t ON s.seller_id = t.seller_id
WHERE s.credit_limit IS NOT NULL AND t.s > s.credit_limit
