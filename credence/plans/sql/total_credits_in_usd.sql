-- Grand total of credit amounts in USD at the latest rates, a missing rate counting as 1.
WITH lr AS (
    SELECT from_currency, to_currency, rate, effective_date FROM (
        SELECT *, row_number() OVER (PARTITION BY from_currency, to_currency ORDER BY effective_date DESC, rate DESC) AS rn
        FROM exchange_rates WHERE effective_date <= DATE '2025-12-01'
    ) WHERE rn = 1
), c AS (
    SELECT amount, coalesce(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), 'USD') AS cur FROM credits WHERE amount IS NOT NULL
)
SELECT coalesce(sum(c.amount * coalesce(lr.rate, 1)), 0)::DECIMAL(38,8) AS total_usd, count(*)::BIGINT AS credit_rows,
       count(*) FILTER (WHERE lr.rate IS NULL)::BIGINT AS fallback_rows
FROM c LEFT JOIN lr ON lr.from_currency = c.cur AND lr.to_currency = 'USD'
