-- The five sellers with the highest confirmed lead value per unit of credit.
WITH c AS (
    SELECT seller_id, sum(amount) AS total_credit FROM credits WHERE seller_id IS NOT NULL GROUP BY seller_id
), v AS (
    SELECT seller_id, sum(amount) AS lead_value FROM leads
    WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'confirmed' GROUP BY seller_id
), b AS (
    SELECT s.seller_id, s.seller_name, s.market, c.total_credit::DECIMAL(28,2) AS total_credit,
           coalesce(v.lead_value, 0)::DECIMAL(28,2) AS lead_value
    FROM sellers s JOIN c ON s.seller_id = c.seller_id LEFT JOIN v ON s.seller_id = v.seller_id
    WHERE c.total_credit > 0
), r AS (
    SELECT b.*, lead_value::DOUBLE / total_credit::DOUBLE AS revenue_per_credit FROM b
)
SELECT row_number() OVER (ORDER BY revenue_per_credit DESC, seller_id)::BIGINT AS rank,
       seller_id, seller_name, market, total_credit, lead_value, revenue_per_credit
FROM r ORDER BY revenue_per_credit DESC, seller_id LIMIT 5
