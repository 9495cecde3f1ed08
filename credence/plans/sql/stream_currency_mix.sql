-- Credits per currency in every seven-day window [d, d + 7) containing their issue date.
WITH c AS (SELECT issue_date, coalesce(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), 'USD') AS currency FROM credits WHERE issue_date IS NOT NULL),
k AS (SELECT range::INTEGER AS k FROM range(0, 7))
SELECT (c.issue_date - k.k)::DATE AS window_start, (c.issue_date - k.k + 7)::DATE AS window_end, c.currency,
       count(*)::BIGINT AS credit_count
FROM c CROSS JOIN k GROUP BY ALL
