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
