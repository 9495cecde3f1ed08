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
