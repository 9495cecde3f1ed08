-- Per market and month of issue, the share of credit repaid by the end of each month since.
WITH lr AS (
    SELECT from_currency, arg_max(rate, effective_date) AS rate FROM exchange_rates
    WHERE to_currency = 'USD' AND effective_date <= DATE '2025-12-01' GROUP BY from_currency
), paid AS (
    SELECT credit_id, min(changed_at) AS repaid_at FROM credit_histories WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'paid' GROUP BY credit_id
), c AS (
    SELECT upper(regexp_replace(s.market, '^\s+|\s+$', '', 'g')) AS market, date_trunc('month', c.issue_date)::DATE AS issue_month, repaid_at,
           c.amount * coalesce(rate, 1) AS usd, repaid_at IS NULL AND lower(regexp_replace(c.status, '^\s+|\s+$', '', 'g')) = 'paid' AS undated
    FROM credits c LEFT JOIN sellers s USING (seller_id) LEFT JOIN paid USING (credit_id)
    LEFT JOIN lr ON from_currency = coalesce(upper(regexp_replace(c.currency, '^\s+|\s+$', '', 'g')), 'USD')
    WHERE lower(regexp_replace(c.status, '^\s+|\s+$', '', 'g')) IN ('approved', 'paid', 'deposit') AND c.amount > 0 AND c.issue_date IS NOT NULL
), rows AS (
    SELECT market, issue_month, unnest(range(datediff('month', issue_month, DATE '2025-12-01'))) AS months_since
    FROM (SELECT DISTINCT market, issue_month FROM c)
)
SELECT r.market, r.issue_month, r.months_since,
       count(*) FILTER (WHERE NOT undated)::BIGINT AS credits, coalesce(sum(usd) FILTER (WHERE NOT undated), 0)::DECIMAL(38,8) AS amount_usd,
       count(*) FILTER (WHERE repaid_at < r.issue_month + to_months((r.months_since + 1)::INTEGER))::BIGINT AS repaid_credits,
       coalesce(sum(usd) FILTER (WHERE repaid_at < r.issue_month + to_months((r.months_since + 1)::INTEGER)), 0)::DECIMAL(38,8) AS repaid_usd,
       coalesce(sum(usd) FILTER (WHERE repaid_at < r.issue_month + to_months((r.months_since + 1)::INTEGER)), 0)::DOUBLE
           / nullif(coalesce(sum(usd) FILTER (WHERE NOT undated), 0)::DOUBLE, 0) AS repaid_share,
       count(*) FILTER (WHERE undated)::BIGINT AS undated
FROM rows r JOIN c ON c.market IS NOT DISTINCT FROM r.market AND c.issue_month = r.issue_month
GROUP BY r.market, r.issue_month, r.months_since
