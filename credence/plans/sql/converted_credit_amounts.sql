-- Each credit of a known seller in every currency its own converts to (2 dp, halves up).
WITH lr AS (
    SELECT from_currency, to_currency, rate, effective_date FROM (
        SELECT *, row_number() OVER (PARTITION BY from_currency, to_currency ORDER BY effective_date DESC, rate DESC) AS rn
        FROM exchange_rates WHERE effective_date <= DATE '2025-12-01'
    ) WHERE rn = 1
), c AS (
    SELECT c.credit_id, c.seller_id, s.preferred_currency, c.amount, coalesce(upper(regexp_replace(c.currency, '^\s+|\s+$', '', 'g')), 'USD') AS currency
    FROM credits c JOIN sellers s ON c.seller_id = s.seller_id
)
SELECT c.credit_id, c.seller_id, c.preferred_currency, c.currency, lr.to_currency AS target_currency,
       CASE WHEN c.amount IS NOT NULL THEN (floor(c.amount * lr.rate * 100 + 0.5)::DECIMAL(38,0) * 0.01)::DECIMAL(28,2) END AS converted_amount
FROM c JOIN lr ON lr.from_currency = c.currency
