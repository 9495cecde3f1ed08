-- Credits whose amount lies strictly outside the interpolated 1st-99th percentiles.
WITH f AS (
    SELECT quantile_cont(amount::DOUBLE, 0.01) AS lo, quantile_cont(amount::DOUBLE, 0.99) AS hi
    FROM credits WHERE amount IS NOT NULL
)
SELECT 'credits' AS entity, 'amount_outlier' AS issue, c.credit_id::VARCHAR AS id, 'Info' AS severity,
       'amount ' || c.amount::VARCHAR || ' outside the percentile fences' AS detail
FROM credits c CROSS JOIN f
WHERE c.amount IS NOT NULL AND (c.amount::DOUBLE < f.lo OR c.amount::DOUBLE > f.hi)
