-- Seller ids with at least ten leads and a confirmation rate below 10% or above 90%.
WITH g AS (
    SELECT seller_id, count(*) AS n,
           count(*) FILTER (WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'confirmed') AS k
    FROM leads WHERE seller_id IS NOT NULL GROUP BY seller_id
)
SELECT 'sellers' AS entity, 'conversion_extreme' AS issue, seller_id::VARCHAR AS id, 'Info' AS severity,
       k::VARCHAR || ' of ' || n::VARCHAR || ' leads confirmed' AS detail
FROM g WHERE n >= 10 AND (k * 10 < n OR k * 10 > 9 * n)
