-- Issue counts by entity, issue type and severity.
WITH ledger AS (
    SELECT * FROM (
        -- Sellers whose account manager is NULL or unknown; nothing when there are no managers.
        SELECT 'sellers' AS entity, 'invalid_am_id' AS issue, s.seller_id::VARCHAR AS id, 'Warning' AS severity,
               'am_id ' || coalesce(s.am_id::VARCHAR, 'NULL') || ' not found in account_managers' AS detail
        FROM sellers s
        WHERE (SELECT count(*) FROM account_managers) > 0
          AND NOT EXISTS (SELECT 1 FROM account_managers a WHERE a.am_id = s.am_id)
    )
    UNION ALL
    SELECT * FROM (
        -- Sellers whose senior account manager is NULL or unknown; nothing when there are no seniors.
        SELECT 'sellers' AS entity, 'invalid_sam_id' AS issue, s.seller_id::VARCHAR AS id, 'Warning' AS severity,
               'sam_id ' || coalesce(s.sam_id::VARCHAR, 'NULL') || ' not found in senior_account_managers' AS detail
        FROM sellers s
        WHERE (SELECT count(*) FROM senior_account_managers) > 0
          AND NOT EXISTS (SELECT 1 FROM senior_account_managers a WHERE a.sam_id = s.sam_id)
    )
    UNION ALL
    SELECT * FROM (
        -- Rows of credits whose seller is NULL or unknown.
        SELECT 'credits' AS entity, 'invalid_seller_id' AS issue, f.credit_id::VARCHAR AS id, 'Critical' AS severity,
               'seller_id ' || coalesce(f.seller_id::VARCHAR, 'NULL') || ' not found in sellers' AS detail
        FROM credits f
        WHERE NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = f.seller_id)
    )
    UNION ALL
    SELECT * FROM (
        -- Rows of invoices whose seller is NULL or unknown.
        SELECT 'invoices' AS entity, 'invalid_seller_id' AS issue, f.invoice_id::VARCHAR AS id, 'Critical' AS severity,
               'seller_id ' || coalesce(f.seller_id::VARCHAR, 'NULL') || ' not found in sellers' AS detail
        FROM invoices f
        WHERE NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = f.seller_id)
    )
    UNION ALL
    SELECT * FROM (
        -- Rows of leads whose seller is NULL or unknown.
        SELECT 'leads' AS entity, 'invalid_seller_id' AS issue, f.lead_id::VARCHAR AS id, 'Critical' AS severity,
               'seller_id ' || coalesce(f.seller_id::VARCHAR, 'NULL') || ' not found in sellers' AS detail
        FROM leads f
        WHERE NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = f.seller_id)
    )
    UNION ALL
    SELECT * FROM (
        -- Rows of wallet_transactions whose seller is NULL or unknown.
        SELECT 'wallet' AS entity, 'invalid_seller_id' AS issue, f.transaction_id::VARCHAR AS id, 'Warning' AS severity,
               'seller_id ' || coalesce(f.seller_id::VARCHAR, 'NULL') || ' not found in sellers' AS detail
        FROM wallet_transactions f
        WHERE NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = f.seller_id)
    )
    UNION ALL
    SELECT * FROM (
        -- Sellers whose lifetime credit of every status is above their limit.
        WITH t AS (SELECT seller_id, sum(amount) AS s FROM credits WHERE seller_id IS NOT NULL GROUP BY seller_id)
        SELECT 'sellers' AS entity, 'credit_limit_exceeded' AS issue, s.seller_id::VARCHAR AS id, 'Critical' AS severity,
               'credit ' || t.s::DECIMAL(28,2)::VARCHAR || ' over limit ' || s.credit_limit::VARCHAR AS detail
        FROM sellers s JOIN t ON s.seller_id = t.seller_id
        WHERE s.credit_limit IS NOT NULL AND t.s > s.credit_limit
    )
    UNION ALL
    SELECT * FROM (
        -- Invoices whose settled total differs from sales - fees - credits_due - |from_balance| (0 when a term is NULL).
        WITH e AS (
            SELECT invoice_id, coalesce(total, 0)::DECIMAL(28,2) AS invoice_total,
                   (CASE WHEN sales_amount IS NULL OR fees IS NULL OR credits_due IS NULL OR from_balance IS NULL THEN 0
                         ELSE sales_amount - fees - credits_due - abs(from_balance) END)::DECIMAL(22,2) AS expected
            FROM invoices
        )
        SELECT 'invoices' AS entity, 'arithmetic_error' AS issue, invoice_id AS id, 'Critical' AS severity,
               'total ' || invoice_total::VARCHAR || ' expected ' || expected::VARCHAR AS detail
        FROM e WHERE round(invoice_total - expected, 2) <> 0
    )
    UNION ALL
    SELECT * FROM (
        -- Leads created before their known seller's signup day.
        SELECT 'leads' AS entity, 'lead_before_signup' AS issue, l.lead_id::VARCHAR AS id, 'Warning' AS severity,
               'created ' || strftime(l.created_at, '%Y-%m-%d %H:%M:%S') || ' before signup ' || s.signup_date::VARCHAR AS detail
        FROM leads l JOIN sellers s ON l.seller_id = s.seller_id
        WHERE l.created_at < s.signup_date::TIMESTAMP
    )
    UNION ALL
    SELECT * FROM (
        -- Credits issued before their known seller's signup day.
        SELECT 'credits' AS entity, 'credit_before_signup' AS issue, c.credit_id::VARCHAR AS id, 'Warning' AS severity,
               'issued ' || c.issue_date::VARCHAR || ' before signup ' || s.signup_date::VARCHAR AS detail
        FROM credits c JOIN sellers s ON c.seller_id = s.seller_id
        WHERE c.issue_date < s.signup_date
    )
    UNION ALL
    SELECT * FROM (
        -- Credits due before they were issued.
        SELECT 'credits' AS entity, 'due_before_issue' AS issue, credit_id::VARCHAR AS id, 'Warning' AS severity,
               'due ' || due_date::VARCHAR || ' before issue ' || issue_date::VARCHAR AS detail
        FROM credits WHERE due_date < issue_date
    )
    UNION ALL
    SELECT * FROM (
        -- Sellers whose wallet sum and invoice total sum differ beyond 0.01 and 0.5% of the (signed) invoice sum.
        WITH w AS (SELECT seller_id, sum(amount) AS w FROM wallet_transactions WHERE seller_id IS NOT NULL GROUP BY seller_id),
        v AS (SELECT seller_id, sum(coalesce(total, 0)) AS v FROM invoices WHERE seller_id IS NOT NULL GROUP BY seller_id),
        b AS (
            SELECT coalesce(w.seller_id, v.seller_id) AS seller_id,
                   coalesce(w.w, 0)::DECIMAL(30,2) AS w, coalesce(v.v, 0)::DECIMAL(30,2) AS v
            FROM w FULL OUTER JOIN v ON w.seller_id = v.seller_id
        ), d AS (SELECT *, (w - v) AS d FROM b)
        SELECT 'wallet' AS entity, 'wallet_invoice_mismatch' AS issue, seller_id::VARCHAR AS id, 'Warning' AS severity,
               'wallet ' || w::VARCHAR || ' invoices ' || v::VARCHAR || ' difference ' || d::VARCHAR AS detail
        FROM d WHERE abs(d) > 0.01 AND v > 0 AND abs(d) > 0.005 * v
    )
    UNION ALL
    SELECT * FROM (
        -- Credits whose amount lies strictly outside the interpolated 1st-99th percentiles.
        WITH f AS (
            SELECT quantile_cont(amount::DOUBLE, 0.01) AS lo, quantile_cont(amount::DOUBLE, 0.99) AS hi
            FROM credits WHERE amount IS NOT NULL
        )
        SELECT 'credits' AS entity, 'amount_outlier' AS issue, c.credit_id::VARCHAR AS id, 'Info' AS severity,
               'amount ' || c.amount::VARCHAR || ' outside the percentile fences' AS detail
        FROM credits c CROSS JOIN f
        WHERE c.amount IS NOT NULL AND (c.amount::DOUBLE < f.lo OR c.amount::DOUBLE > f.hi)
    )
    UNION ALL
    SELECT * FROM (
        -- Sellers with an approved or deposit credit and no leads.
        SELECT 'sellers' AS entity, 'active_credit_no_leads' AS issue, s.seller_id::VARCHAR AS id, 'Warning' AS severity,
               'active credit but no leads' AS detail
        FROM sellers s
        WHERE EXISTS (SELECT 1 FROM credits c WHERE c.seller_id = s.seller_id
                      AND lower(regexp_replace(c.status, '^\s+|\s+$', '', 'g')) IN ('approved', 'deposit'))
          AND NOT EXISTS (SELECT 1 FROM leads l WHERE l.seller_id = s.seller_id)
    )
    UNION ALL
    SELECT * FROM (
        -- Invoices whose fees are below 5% or above 40% of non-zero sales.
        SELECT 'invoices' AS entity, 'fee_ratio_outlier' AS issue, invoice_id AS id, 'Info' AS severity,
               'fees ' || fees::VARCHAR || ' of sales ' || sales_amount::VARCHAR AS detail
        FROM invoices
        WHERE fees IS NOT NULL AND sales_amount IS NOT NULL AND sales_amount <> 0
          AND (fees::DOUBLE / sales_amount::DOUBLE < 0.05 OR fees::DOUBLE / sales_amount::DOUBLE > 0.40)
    )
    UNION ALL
    SELECT * FROM (
        -- Seller ids with at least ten leads and a confirmation rate below 10% or above 90%.
        WITH g AS (
            SELECT seller_id, count(*) AS n,
                   count(*) FILTER (WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'confirmed') AS k
            FROM leads WHERE seller_id IS NOT NULL GROUP BY seller_id
        )
        SELECT 'sellers' AS entity, 'conversion_extreme' AS issue, seller_id::VARCHAR AS id, 'Info' AS severity,
               k::VARCHAR || ' of ' || n::VARCHAR || ' leads confirmed' AS detail
        FROM g WHERE n >= 10 AND (k * 10 < n OR k * 10 > 9 * n)
    )
    UNION ALL
    SELECT * FROM (
        -- Credits whose recorded status differs from the status implied by history, repayments and due date.
        WITH c AS (
            SELECT credit_id, seller_id, amount, issue_date, due_date,
                   lead(issue_date) OVER (PARTITION BY seller_id ORDER BY issue_date NULLS LAST, credit_id) AS next_issue
            FROM credits WHERE seller_id IS NOT NULL
        ), w AS (
            SELECT *, CASE WHEN next_issue IS NULL THEN due_date WHEN due_date IS NULL THEN next_issue
                           ELSE least(next_issue, due_date) END AS window_end
            FROM c
        ), ws AS (
            SELECT w.credit_id, w.amount, w.due_date,
                   coalesce((SELECT sum(coalesce(i.total, 0)) FROM invoices i
                             WHERE i.seller_id = w.seller_id AND i.period_start IS NOT NULL
                               AND (w.issue_date IS NULL OR i.period_start >= w.issue_date)
                               AND (w.window_end IS NULL OR i.period_start < w.window_end)), 0)::DECIMAL(28,2) AS invoice_sum
            FROM w WHERE w.amount IS NOT NULL
        ), h AS (
            SELECT credit_id, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS st, changed_at
            FROM credit_histories WHERE status IS NOT NULL AND changed_at IS NOT NULL
        ), latest AS (
            SELECT credit_id, st FROM (SELECT *, row_number() OVER (PARTITION BY credit_id ORDER BY changed_at DESC, st DESC) AS rn FROM h) WHERE rn = 1
        ), e AS (
            SELECT ws.*, lower(regexp_replace(cr.status, '^\s+|\s+$', '', 'g')) AS actual,
                   CASE WHEN latest.st IN ('paid', 'cancelled') THEN latest.st
                        WHEN ws.due_date < DATE '2025-12-01' AND ws.invoice_sum = 0 THEN 'cancelled'
                        WHEN ws.invoice_sum >= ws.amount THEN 'paid'
                        WHEN ws.invoice_sum > 0 THEN 'approved'
                        ELSE 'inreview' END AS expected
            FROM ws JOIN credits cr ON ws.credit_id = cr.credit_id LEFT JOIN latest ON ws.credit_id = latest.credit_id
        )
        SELECT 'credits' AS entity, 'status_mismatch' AS issue, credit_id::VARCHAR AS id, 'Warning' AS severity,
               'status ' || coalesce(actual, 'NULL') || ' expected ' || expected || ' (window sum ' || invoice_sum::VARCHAR
               || ', amount ' || amount::VARCHAR || ')' AS detail
        FROM e WHERE actual IS DISTINCT FROM expected
    )
)
SELECT entity, issue, severity, count(*)::BIGINT AS issue_count FROM ledger GROUP BY entity, issue, severity
