-- Per market: sellers, paid and non-cancelled credits, mean wallet transaction, payment success rate.
WITH s AS (
    SELECT seller_id, upper(regexp_replace(market, '^\s+|\s+$', '', 'g')) AS market FROM sellers
    WHERE upper(regexp_replace(market, '^\s+|\s+$', '', 'g')) IS NOT NULL
), c AS (
    SELECT seller_id,
           count(*) FILTER (WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'paid') AS paid,
           count(*) FILTER (WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) <> 'cancelled') AS nonc
    FROM credits GROUP BY seller_id
), w AS (
    SELECT seller_id, sum(amount) AS ws, count(amount) AS wn FROM wallet_transactions GROUP BY seller_id
), g AS (
    SELECT s.market, count(*) AS total_sellers, coalesce(sum(c.paid), 0) AS paid, coalesce(sum(c.nonc), 0) AS nonc,
           sum(w.ws) AS ws, sum(w.wn) AS wn
    FROM s LEFT JOIN c ON s.seller_id = c.seller_id LEFT JOIN w ON s.seller_id = w.seller_id
    GROUP BY s.market
)
SELECT market, total_sellers::BIGINT AS total_sellers, paid::BIGINT AS paid_credits, nonc::BIGINT AS total_credits,
       CASE WHEN wn > 0 THEN sign(ws * 100)::BIGINT * ((abs((ws * 100)::BIGINT) * 2 + wn) // (2 * wn))::DOUBLE / 100 END AS avg_wallet_change,
       CASE WHEN nonc > 0 THEN ((paid * 200 + nonc) // (2 * nonc))::DOUBLE / 100 END AS payment_success_rate
FROM g
