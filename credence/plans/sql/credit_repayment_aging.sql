-- Credits settled by the repayments withheld on invoices, oldest credit first, in US dollars.
WITH lr AS (
    SELECT from_currency, arg_max(rate, effective_date) AS rate FROM exchange_rates
    WHERE to_currency = 'USD' AND effective_date <= DATE '2025-12-01' GROUP BY from_currency
), c AS (
    SELECT credit_id, seller_id, issue_date, due_date, amount * coalesce(rate, 1) AS usd
    FROM credits LEFT JOIN lr ON from_currency = coalesce(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), 'USD')
    WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) IN ('approved', 'paid', 'deposit')
      AND seller_id IS NOT NULL AND amount > 0 AND issue_date <= DATE '2025-12-01'
), r AS (
    SELECT seller_id, greatest(0, sum(coalesce(credits_due, 0) * coalesce(rate, 1))) AS repaid
    FROM invoices LEFT JOIN lr ON from_currency = coalesce(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), 'USD')
    WHERE period_end <= DATE '2025-12-01' AND seller_id IS NOT NULL GROUP BY seller_id
), s AS (
    SELECT c.*, least(usd, greatest(0, coalesce(repaid, 0) - coalesce((
        SELECT sum(x.usd) FROM c x WHERE x.seller_id = c.seller_id AND (x.issue_date, x.credit_id) < (c.issue_date, c.credit_id)), 0))) AS part
    FROM c LEFT JOIN r ON c.seller_id = r.seller_id
)
SELECT credit_id, seller_id, usd::DECIMAL(38,8) AS amount_usd, part::DECIMAL(38,8) AS repaid_usd, (usd - part)::DECIMAL(38,8) AS outstanding_usd,
       CASE WHEN usd > part AND due_date < DATE '2025-12-01' THEN DATE '2025-12-01' - due_date ELSE 0 END::INTEGER AS days_overdue
FROM s
