-- Invoices whose fees are below 5% or above 40% of non-zero sales.
SELECT 'invoices' AS entity, 'fee_ratio_outlier' AS issue, invoice_id AS id, 'Info' AS severity,
       'fees ' || fees::VARCHAR || ' of sales ' || sales_amount::VARCHAR AS detail
FROM invoices
WHERE fees IS NOT NULL AND sales_amount IS NOT NULL AND sales_amount <> 0
  AND (fees::DOUBLE / sales_amount::DOUBLE < 0.05 OR fees::DOUBLE / sales_amount::DOUBLE > 0.40)
