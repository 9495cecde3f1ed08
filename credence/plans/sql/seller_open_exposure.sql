-- Open (approved or deposit) credit per seller in the preferred currency against the credit limit.
WITH lr AS (
    SELECT from_currency, to_currency, rate FROM (
        SELECT *, row_number() OVER (PARTITION BY from_currency, to_currency ORDER BY effective_date DESC, rate DESC) AS rn
        FROM exchange_rates WHERE effective_date <= DATE '2025-12-01'
    ) WHERE rn = 1
), c AS (
    SELECT s.seller_id, coalesce(upper(regexp_replace(s.preferred_currency, '^\s+|\s+$', '', 'g')), 'USD') AS pref,
           s.credit_limit, c.amount, coalesce(upper(regexp_replace(c.currency, '^\s+|\s+$', '', 'g')), 'USD') AS cur
    FROM credits c JOIN sellers s ON c.seller_id = s.seller_id
    WHERE lower(regexp_replace(c.status, '^\s+|\s+$', '', 'g')) IN ('approved', 'deposit') AND c.amount IS NOT NULL
), g AS (
    SELECT c.seller_id, c.pref, any_value(c.credit_limit) AS credit_limit, count(*) AS n,
           sum(c.amount * coalesce(lr.rate, 1))::DECIMAL(38,8) AS open_credit
    FROM c LEFT JOIN lr ON lr.from_currency = c.cur AND lr.to_currency = c.pref
    GROUP BY c.seller_id, c.pref
)
SELECT seller_id, pref AS preferred_currency, n::BIGINT AS open_credits, open_credit, credit_limit,
       CASE WHEN credit_limit > 0 THEN open_credit::DOUBLE / credit_limit::DOUBLE END AS exposure,
       CASE WHEN credit_limit > 0 THEN open_credit::DOUBLE / credit_limit::DOUBLE > 1 END AS over_limit
FROM g
