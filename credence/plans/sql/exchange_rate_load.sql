-- Accepted rates renumbered 1..n by (effective_date, from, to), created at 2025-12-01.
WITH a AS (
    SELECT * FROM exchange_rates
    WHERE from_currency IN ('USD', 'EUR', 'SAR', 'AED') AND to_currency IN ('USD', 'EUR', 'SAR', 'AED') AND rate > 0
      AND rate_id IS NOT NULL AND rate IS NOT NULL AND effective_date IS NOT NULL
), k AS (
    SELECT *, row_number() OVER (PARTITION BY from_currency, to_currency, effective_date ORDER BY rate_id) AS rn FROM a
)
SELECT row_number() OVER (ORDER BY effective_date, from_currency, to_currency)::BIGINT AS rate_id,
       from_currency, to_currency, rate, effective_date, TIMESTAMP '2025-12-01 00:00:00' AS created_at
FROM k WHERE rn = 1
