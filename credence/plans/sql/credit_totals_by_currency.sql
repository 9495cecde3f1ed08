-- Credit totals per currency, in that currency and in USD.
WITH lr AS (
    SELECT from_currency, to_currency, rate, effective_date FROM (
        SELECT *, row_number() OVER (PARTITION BY from_currency, to_currency ORDER BY effective_date DESC, rate DESC) AS rn
        FROM exchange_rates WHERE effective_date <= DATE '2025-12-01'
    ) WHERE rn = 1
), c AS (
    SELECT amount, coalesce(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), 'USD') AS cur FROM credits
)
SELECT c.cur AS currency, sum(c.amount)::DECIMAL(28,2) AS total_in_currency,
       sum(c.amount * coalesce(lr.rate, 1))::DECIMAL(38,8) AS total_in_usd
FROM c LEFT JOIN lr ON lr.from_currency = c.cur AND lr.to_currency = 'USD'
GROUP BY c.cur
