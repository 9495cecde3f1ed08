-- Share of credits in the approved set per seller market; orphan credits form the NULL market.
WITH c AS (
    SELECT lower(regexp_replace(c.status, '^\s+|\s+$', '', 'g')) AS st,
           upper(regexp_replace(s.market, '^\s+|\s+$', '', 'g')) AS market
    FROM credits c LEFT JOIN sellers s ON c.seller_id = s.seller_id
), g AS (
    SELECT market, count(*) AS total, count(*) FILTER (WHERE st IN ('approved', 'paid', 'deposit')) AS approved
    FROM c GROUP BY market
)
SELECT market,
       total::BIGINT AS total_credits,
       approved::BIGINT AS approved_credits,
       ((approved * 20000 + total) // (2 * total))::DOUBLE / 10000 AS approval_rate,
       (((approved * 2000 + total) // (2 * total)) // 10)::VARCHAR || '.' || (((approved * 2000 + total) // (2 * total)) % 10)::VARCHAR || '%' AS approval_pct
FROM g
