-- Per seller with credits: total credit in the preferred currency.
WITH lr AS (
    SELECT from_currency, to_currency, rate, effective_date FROM (
        SELECT *, row_number() OVER (PARTITION BY from_currency, to_currency ORDER BY effective_date DESC, rate DESC) AS rn
        FROM exchange_rates WHERE effective_date <= DATE '2025-12-01'
    ) WHERE rn = 1
), c AS (
    SELECT s.seller_id, coalesce(upper(regexp_replace(s.preferred_currency, '^\s+|\s+$', '', 'g')), 'USD') AS pref, c.amount, coalesce(upper(regexp_replace(c.currency, '^\s+|\s+$', '', 'g')), 'USD') AS cur
    FROM sellers s JOIN credits c ON c.seller_id = s.seller_id
)
SELECT c.seller_id, c.pref AS preferred_currency, sum(c.amount * coalesce(lr.rate, 1))::DECIMAL(38,8) AS total_in_preferred
FROM c LEFT JOIN lr ON lr.from_currency = c.cur AND lr.to_currency = c.pref
GROUP BY c.seller_id, c.pref
