-- Every invoice of seller 7 (and the unknown id INV-0000000000), currency filled.
SELECT invoice_id, seller_id, period_start, period_end, sales_amount, fees, credits_due, from_balance, total,
       coalesce(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), 'USD') AS currency
FROM invoices WHERE seller_id = 7 OR invoice_id = 'INV-0000000000'
