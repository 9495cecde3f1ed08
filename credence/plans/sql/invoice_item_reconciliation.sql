-- Invoices whose stated total is NULL or differs by more than 0.01 from the sum of their distinct items.
WITH it AS (
    SELECT invoice_id, coalesce(sum(amount), 0)::DECIMAL(28,2) AS items_total, count(*) AS item_rows
    FROM (SELECT DISTINCT invoice_id, item_type, amount FROM invoice_items) GROUP BY invoice_id
)
SELECT i.invoice_id, i.seller_id, i.total AS stated_total, it.items_total, it.item_rows::BIGINT AS item_rows,
       (i.total - it.items_total)::DECIMAL(28,2) AS difference
FROM invoices i JOIN it ON i.invoice_id = it.invoice_id
WHERE i.total IS NULL OR abs(i.total - it.items_total) > 0.01
