-- Confirmed leads in the 30 days before and after each granted credit, per market.
WITH c AS (
    SELECT credit_id, c.seller_id, issue_date, upper(regexp_replace(market, '^\s+|\s+$', '', 'g')) AS market
    FROM credits c JOIN sellers s USING (seller_id)
    WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) IN ('approved', 'paid', 'deposit')
      AND signup_date <= issue_date - 30 AND issue_date + 30 <= DATE '2025-12-01'
), l AS (
    SELECT seller_id, created_at, coalesce(amount, 0) AS amount FROM leads WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'confirmed'
), p AS (
    SELECT c.credit_id, c.market,
           count(l.seller_id) FILTER (WHERE created_at < issue_date) AS before, count(l.seller_id) FILTER (WHERE created_at >= issue_date) AS after,
           coalesce(sum(amount) FILTER (WHERE created_at < issue_date), 0) AS value_before, coalesce(sum(amount) FILTER (WHERE created_at >= issue_date), 0) AS value_after
    FROM c LEFT JOIN l ON l.seller_id = c.seller_id AND created_at >= issue_date - 30 AND created_at < issue_date + 30
    GROUP BY c.credit_id, c.market
)
SELECT market, count(*) AS credits, sum(before)::BIGINT AS leads_before, sum(after)::BIGINT AS leads_after,
       sum(value_before)::DECIMAL(28,2) AS value_before, sum(value_after)::DECIMAL(28,2) AS value_after,
       count(*) FILTER (WHERE after > before) AS credits_up, sum(after)::DOUBLE / nullif(sum(before), 0) - 1 AS uplift
FROM p GROUP BY market
