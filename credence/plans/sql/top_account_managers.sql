-- The five managers whose sellers hold the most credit, with mean capped utilization.
WITH t AS (
    SELECT seller_id, sum(amount) AS s FROM credits WHERE seller_id IS NOT NULL GROUP BY seller_id
), b AS (
    SELECT s.seller_id, s.am_id, coalesce(t.s, 0)::DECIMAL(28,2) AS total_credit,
           CASE WHEN s.credit_limit > 0 THEN coalesce(t.s, 0)::DOUBLE / s.credit_limit::DOUBLE END AS raw
    FROM sellers s LEFT JOIN t ON s.seller_id = t.seller_id
), cap AS (
    SELECT quantile_cont(raw, 0.95) AS cap FROM b WHERE raw IS NOT NULL
), u AS (
    SELECT b.*, CASE WHEN raw IS NOT NULL THEN least(raw, coalesce(cap, raw)) END AS utilization FROM b CROSS JOIN cap
), g AS (
    SELECT am_id, sum(total_credit)::DECIMAL(28,2) AS total_credit, avg(utilization) AS avg_utilization,
           count(DISTINCT seller_id) AS sellers
    FROM u WHERE am_id IS NOT NULL GROUP BY am_id
), r AS (
    SELECT g.*, row_number() OVER (ORDER BY total_credit DESC, avg_utilization DESC NULLS LAST, am_id) AS rank FROM g
)
SELECT r.rank::BIGINT AS rank, r.am_id, m.am_name, m.am_email, r.total_credit, r.avg_utilization, r.sellers::BIGINT AS sellers
FROM r LEFT JOIN account_managers m ON r.am_id = m.am_id
WHERE r.rank <= 5
