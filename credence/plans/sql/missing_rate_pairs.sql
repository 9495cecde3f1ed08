-- Currency pairs in use without a latest rate, with the credits using each.
WITH lr AS (
    SELECT from_currency, to_currency, rate, effective_date FROM (
        SELECT *, row_number() OVER (PARTITION BY from_currency, to_currency ORDER BY effective_date DESC, rate DESC) AS rn
        FROM exchange_rates WHERE effective_date <= DATE '2025-12-01'
    ) WHERE rn = 1
), c AS (
    SELECT c.credit_id, coalesce(upper(regexp_replace(c.currency, '^\s+|\s+$', '', 'g')), 'USD') AS cur, s.seller_id IS NOT NULL AS known, coalesce(upper(regexp_replace(s.preferred_currency, '^\s+|\s+$', '', 'g')), 'USD') AS pref
    FROM credits c LEFT JOIN sellers s ON c.seller_id = s.seller_id
), p AS (
    SELECT credit_id, cur AS f, 'USD' AS t FROM c
    UNION
    SELECT credit_id, cur, pref FROM c WHERE known
)
SELECT f AS from_currency, t AS to_currency, count(*)::BIGINT AS credit_rows FROM p
WHERE NOT EXISTS (SELECT 1 FROM lr WHERE lr.from_currency = p.f AND lr.to_currency = p.t)
GROUP BY f, t
