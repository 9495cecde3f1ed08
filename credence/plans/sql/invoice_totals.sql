-- One settled total per invoice: the stated total, NULL as zero.
SELECT invoice_id, seller_id, period_start, coalesce(total, 0)::DECIMAL(28,2) AS invoice_total FROM invoices
