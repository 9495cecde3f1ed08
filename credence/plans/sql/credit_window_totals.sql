-- Per credit: the seller's invoice totals from its issue date up to the earlier of the next credit's issue and its due date.
WITH c AS (
    SELECT credit_id, seller_id, amount, issue_date, due_date,
           lead(issue_date) OVER (PARTITION BY seller_id ORDER BY issue_date NULLS LAST, credit_id) AS next_issue
    FROM credits WHERE seller_id IS NOT NULL
), w AS (
    SELECT *, CASE WHEN next_issue IS NULL THEN due_date WHEN due_date IS NULL THEN next_issue
                   ELSE least(next_issue, due_date) END AS window_end
    FROM c
)
SELECT w.credit_id, w.seller_id, w.amount, w.issue_date, w.due_date, w.window_end,
       coalesce((SELECT sum(coalesce(i.total, 0)) FROM invoices i
                 WHERE i.seller_id = w.seller_id AND i.period_start IS NOT NULL
                   AND (w.issue_date IS NULL OR i.period_start >= w.issue_date)
                   AND (w.window_end IS NULL OR i.period_start < w.window_end)), 0)::DECIMAL(28,2) AS invoice_sum
FROM w WHERE w.amount IS NOT NULL
