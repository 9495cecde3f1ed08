-- Seller health with credits converted to the preferred currency, plus a USD total.
WITH lr AS (
    SELECT from_currency, to_currency, rate, effective_date FROM (
        SELECT *, row_number() OVER (PARTITION BY from_currency, to_currency ORDER BY effective_date DESC, rate DESC) AS rn
        FROM exchange_rates WHERE effective_date <= DATE '2025-12-01'
    ) WHERE rn = 1
), cc AS (
    SELECT c.seller_id, c.amount, coalesce(upper(regexp_replace(c.currency, '^\s+|\s+$', '', 'g')), 'USD') AS cur, lower(regexp_replace(c.status, '^\s+|\s+$', '', 'g')) AS st FROM credits c WHERE c.seller_id IS NOT NULL
), s AS (
    SELECT seller_id, credit_limit, coalesce(upper(regexp_replace(preferred_currency, '^\s+|\s+$', '', 'g')), 'USD') AS pref FROM sellers
), ct AS (
    SELECT s.seller_id, count(cc.seller_id) AS n, count(*) FILTER (WHERE cc.st = 'paid') AS paid,
           sum(cc.amount * coalesce(lp.rate, 1)) AS total_pref, sum(cc.amount * coalesce(lu.rate, 1)) AS total_usd
    FROM s JOIN cc ON cc.seller_id = s.seller_id
    LEFT JOIN lr lp ON lp.from_currency = cc.cur AND lp.to_currency = s.pref
    LEFT JOIN lr lu ON lu.from_currency = cc.cur AND lu.to_currency = 'USD'
    GROUP BY s.seller_id
), l AS (
    SELECT seller_id, count(*) AS n, count(*) FILTER (WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'confirmed') AS k
    FROM leads WHERE seller_id IS NOT NULL GROUP BY seller_id
), w AS (
    SELECT seller_id, avg(amount)::DOUBLE AS w FROM wallet_transactions WHERE seller_id IS NOT NULL GROUP BY seller_id
), m AS (
    SELECT s.seller_id, s.pref,
           CASE WHEN ct.n > 0 AND s.credit_limit > 0 THEN ct.total_pref::DOUBLE / s.credit_limit::DOUBLE END AS u,
           CASE WHEN ct.n > 0 THEN ct.paid::DOUBLE / ct.n END AS r,
           CASE WHEN l.n > 0 THEN l.k::DOUBLE / l.n END AS cv, w.w,
           ct.total_pref, ct.total_usd
    FROM s LEFT JOIN ct ON s.seller_id = ct.seller_id LEFT JOIN l ON s.seller_id = l.seller_id LEFT JOIN w ON s.seller_id = w.seller_id
)
SELECT seller_id, pref AS preferred_currency,
       round(40.0 * coalesce(r, 0.0) + 30.0 * coalesce(cv, 0.0) + 20.0 * (1.0 - coalesce(u, 0.0))
             + CASE WHEN w > 0 THEN 10.0 ELSE 0.0 END)::BIGINT AS health_score,
       u AS utilization, coalesce(r, 0.0) AS reliability, coalesce(cv, 0.0) AS conversion,
       total_pref::DECIMAL(38,8) AS total_issued, total_usd::DECIMAL(38,8) AS total_issued_usd,
       CASE WHEN w > 0 THEN 'improving' ELSE 'declining' END AS trend,
       CASE WHEN coalesce(u > 0.9, false) OR coalesce(r, 1.0) < 0.5 THEN 'high'
            WHEN coalesce(u > 0.7, false) OR coalesce(r, 1.0) < 0.7 THEN 'medium' ELSE 'low' END AS risk_level
FROM m
