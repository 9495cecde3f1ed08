-- Lifetime credit over the limit, capped at the 95th percentile of all defined ratios.
WITH t AS (
    SELECT seller_id, sum(amount) AS s FROM credits WHERE seller_id IS NOT NULL GROUP BY seller_id
), b AS (
    SELECT s.seller_id, s.credit_limit, coalesce(t.s, 0)::DECIMAL(28,2) AS total_credit,
           CASE WHEN s.credit_limit > 0 THEN coalesce(t.s, 0)::DOUBLE / s.credit_limit::DOUBLE END AS raw
    FROM sellers s LEFT JOIN t ON s.seller_id = t.seller_id
), cap AS (
    SELECT quantile_cont(raw, 0.95) AS cap FROM b WHERE raw IS NOT NULL
)
SELECT seller_id, credit_limit, total_credit,
       CASE WHEN raw IS NOT NULL THEN least(raw, coalesce(cap, raw)) END AS utilization
FROM b CROSS JOIN cap
