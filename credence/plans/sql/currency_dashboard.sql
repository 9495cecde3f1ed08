-- Company dashboard in long form (metric, currency, value).
WITH lr AS (
    SELECT from_currency, to_currency, rate, effective_date FROM (
        SELECT *, row_number() OVER (PARTITION BY from_currency, to_currency ORDER BY effective_date DESC, rate DESC) AS rn
        FROM exchange_rates WHERE effective_date <= DATE '2025-12-01'
    ) WHERE rn = 1
), c AS (
    SELECT amount, coalesce(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), 'USD') AS cur FROM credits WHERE amount IS NOT NULL
), i AS (
    SELECT sales_amount AS amount, coalesce(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), 'USD') AS cur FROM invoices WHERE sales_amount IS NOT NULL
)
SELECT 'credits_issued' AS metric, cur AS currency, sum(amount)::DECIMAL(38,8) AS value FROM c GROUP BY cur
UNION ALL
SELECT 'credits_issued_usd', NULL, sum(c.amount * coalesce(lr.rate, 1))::DECIMAL(38,8)
FROM c LEFT JOIN lr ON lr.from_currency = c.cur AND lr.to_currency = 'USD'
UNION ALL
SELECT 'sales', cur, sum(amount)::DECIMAL(38,8) FROM i GROUP BY cur
UNION ALL
SELECT 'sales_usd', NULL, sum(i.amount * coalesce(lr.rate, 1))::DECIMAL(38,8)
FROM i LEFT JOIN lr ON lr.from_currency = i.cur AND lr.to_currency = 'USD'
UNION ALL
SELECT 'active_sellers', NULL, count(*)::DECIMAL(38,8) FROM sellers s
WHERE EXISTS (SELECT 1 FROM credits x WHERE x.seller_id = s.seller_id AND lower(regexp_replace(x.status, '^\s+|\s+$', '', 'g')) IN ('approved', 'deposit'))
UNION ALL
SELECT 'sellers', coalesce(upper(regexp_replace(preferred_currency, '^\s+|\s+$', '', 'g')), 'USD'), count(*)::DECIMAL(38,8) FROM sellers GROUP BY coalesce(upper(regexp_replace(preferred_currency, '^\s+|\s+$', '', 'g')), 'USD')
