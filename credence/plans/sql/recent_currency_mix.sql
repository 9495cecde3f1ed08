-- Credits issued in the seven days up to 2025-12-01, per currency.
SELECT coalesce(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), 'USD') AS currency, count(*)::BIGINT AS credit_count FROM credits
WHERE issue_date > DATE '2025-12-01' - 7 AND issue_date <= DATE '2025-12-01'
GROUP BY coalesce(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), 'USD')
