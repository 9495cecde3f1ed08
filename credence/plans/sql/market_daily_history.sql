-- Daily activity per market, its money in US dollars at the rates of the day.
WITH facts AS (
    SELECT 'c' AS kind, seller_id, issue_date AS day, currency, amount, NULL AS fees, NULL AS status FROM credits
    UNION ALL SELECT 'l', seller_id, created_at::DATE, currency, amount, NULL, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) FROM leads
    UNION ALL SELECT 'i', seller_id, period_start, currency, sales_amount, fees, NULL FROM invoices
    UNION ALL SELECT 'w', seller_id, created_at::DATE, currency, amount, NULL, NULL FROM wallet_transactions
), coded AS (
    SELECT *, coalesce(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), 'USD') AS code FROM facts WHERE day IS NOT NULL
), days AS (
    SELECT code, day, coalesce((SELECT arg_max(rate, effective_date) FROM exchange_rates WHERE from_currency = code AND to_currency = 'USD' AND effective_date <= day), 1) AS rate
    FROM (SELECT DISTINCT code, day FROM coded)
), f AS (
    SELECT kind, day, status, upper(regexp_replace(s.market, '^\s+|\s+$', '', 'g')) AS market, amount * rate AS usd, fees * rate AS fees_usd
    FROM coded JOIN days USING (code, day) LEFT JOIN sellers s USING (seller_id)
)
SELECT market, day,
       count(*) FILTER (WHERE kind = 'c') AS credits, coalesce(sum(usd) FILTER (WHERE kind = 'c'), 0)::DECIMAL(38,8) AS credits_usd,
       count(*) FILTER (WHERE kind = 'l') AS leads, count(*) FILTER (WHERE status = 'confirmed') AS confirmed_leads,
       coalesce(sum(usd) FILTER (WHERE status = 'confirmed'), 0)::DECIMAL(38,8) AS confirmed_leads_usd,
       count(*) FILTER (WHERE kind = 'i') AS invoices, coalesce(sum(usd) FILTER (WHERE kind = 'i'), 0)::DECIMAL(38,8) AS sales_usd,
       coalesce(sum(fees_usd), 0)::DECIMAL(38,8) AS fees_usd,
       count(*) FILTER (WHERE kind = 'w') AS wallet_transactions, coalesce(sum(usd) FILTER (WHERE kind = 'w'), 0)::DECIMAL(38,8) AS wallet_usd
FROM f GROUP BY market, day
