-- Nested health record for seller 7, id 0 and the three smallest seller ids.
WITH ids AS (
    SELECT 7 AS seller_id UNION SELECT 0 UNION SELECT * FROM (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL ORDER BY seller_id LIMIT 3)
), c AS (
    SELECT seller_id, count(*) AS n, sum(amount) AS s,
           count(*) FILTER (WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'paid') AS paid,
           count(*) FILTER (WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) <> 'cancelled') AS nonc
    FROM credits WHERE seller_id IS NOT NULL GROUP BY seller_id
), l AS (
    SELECT seller_id, count(*) AS n,
           count(*) FILTER (WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'confirmed') AS k
    FROM leads WHERE seller_id IS NOT NULL GROUP BY seller_id
), w AS (
    SELECT seller_id, sum(amount) AS bal, avg(amount)::DOUBLE AS w FROM wallet_transactions WHERE seller_id IS NOT NULL GROUP BY seller_id
), m AS (
    SELECT s.seller_id, s.seller_name,
           CASE WHEN c.n > 0 AND s.credit_limit > 0 THEN c.s::DOUBLE / s.credit_limit::DOUBLE END AS u,
           CASE WHEN c.nonc > 0 THEN c.paid::DOUBLE / c.nonc END AS r,
           CASE WHEN l.n > 0 THEN l.k::DOUBLE / l.n END AS cv,
           w.w, w.bal
    FROM sellers s JOIN ids ON s.seller_id = ids.seller_id
    LEFT JOIN c ON s.seller_id = c.seller_id LEFT JOIN l ON s.seller_id = l.seller_id
    LEFT JOIN w ON s.seller_id = w.seller_id
)
SELECT seller_id, seller_name,
       round(40.0 * coalesce(r, 0.0) + 30.0 * coalesce(cv, 0.0) + 20.0 * (1.0 - coalesce(u, 0.0))
             + CASE WHEN w > 0 THEN 10.0 ELSE 0.0 END)::BIGINT AS health_score,
       struct_pack(
           credit_utilization_rate := u,
           payment_reliability_score := coalesce(r, 0.0),
           lead_conversion_rate := coalesce(cv, 0.0),
           wallet_health := struct_pack(
               current_balance := coalesce(bal, 0)::DECIMAL(28,2),
               avg_weekly_change := coalesce(w, 0.0),
               trend := CASE WHEN w > 0 THEN 'improving' ELSE 'declining' END)) AS metrics,
       CASE WHEN coalesce(u > 0.9, false) OR coalesce(r, 1.0) < 0.5 THEN 'high'
            WHEN coalesce(u > 0.7, false) OR coalesce(r, 1.0) < 0.7 THEN 'medium' ELSE 'low' END AS risk_level,
       TIMESTAMP '2025-12-01 00:00:00' AS last_updated
FROM m
