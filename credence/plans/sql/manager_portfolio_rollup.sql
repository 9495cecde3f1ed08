-- Per account manager: sellers, mean health score, high-risk sellers and total credit.
WITH c AS (
    SELECT seller_id, count(*) AS n, sum(amount) AS s,
           count(*) FILTER (WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'paid') AS paid,
           count(*) FILTER (WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) <> 'cancelled') AS nonc
    FROM credits WHERE seller_id IS NOT NULL GROUP BY seller_id
), l AS (
    SELECT seller_id, count(*) AS n,
           count(*) FILTER (WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'confirmed') AS k
    FROM leads WHERE seller_id IS NOT NULL GROUP BY seller_id
), w AS (
    SELECT seller_id, avg(amount)::DOUBLE AS w FROM wallet_transactions WHERE seller_id IS NOT NULL GROUP BY seller_id
), m AS (
    SELECT s.seller_id, s.am_id, coalesce(c.s, 0) AS credit_total,
           CASE WHEN c.n > 0 AND s.credit_limit > 0 THEN c.s::DOUBLE / s.credit_limit::DOUBLE END AS u,
           CASE WHEN c.nonc > 0 THEN c.paid::DOUBLE / c.nonc END AS r,
           CASE WHEN l.n > 0 THEN l.k::DOUBLE / l.n END AS cv, w.w
    FROM sellers s LEFT JOIN c ON s.seller_id = c.seller_id LEFT JOIN l ON s.seller_id = l.seller_id
    LEFT JOIN w ON s.seller_id = w.seller_id
), h AS (
    SELECT am_id, credit_total,
           round(40.0 * coalesce(r, 0.0) + 30.0 * coalesce(cv, 0.0) + 20.0 * (1.0 - coalesce(u, 0.0))
                 + CASE WHEN w > 0 THEN 10.0 ELSE 0.0 END)::BIGINT AS score,
           CASE WHEN coalesce(u > 0.9, false) OR coalesce(r, 1.0) < 0.5 THEN 'high'
                WHEN coalesce(u > 0.7, false) OR coalesce(r, 1.0) < 0.7 THEN 'medium' ELSE 'low' END AS risk
    FROM m WHERE am_id IS NOT NULL
)
SELECT h.am_id, a.sam_id, count(*)::BIGINT AS sellers, avg(score)::DOUBLE AS avg_health_score,
       count(*) FILTER (WHERE risk = 'high')::BIGINT AS high_risk, sum(credit_total)::DECIMAL(28,2) AS total_credit
FROM h LEFT JOIN account_managers a ON h.am_id = a.am_id
GROUP BY h.am_id, a.sam_id
