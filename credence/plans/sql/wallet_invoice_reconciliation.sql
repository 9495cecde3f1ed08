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
