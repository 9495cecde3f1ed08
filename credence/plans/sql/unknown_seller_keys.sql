-- Per fact table: distinct seller ids missing from sellers and the five smallest.
WITH names AS (SELECT * FROM (VALUES ('credits'), ('leads'), ('invoices'), ('wallet_transactions')) v(table_name)),
u AS (
    SELECT DISTINCT 'credits' AS table_name, seller_id FROM credits WHERE seller_id IS NOT NULL
    UNION ALL SELECT DISTINCT 'leads', seller_id FROM leads WHERE seller_id IS NOT NULL
    UNION ALL SELECT DISTINCT 'invoices', seller_id FROM invoices WHERE seller_id IS NOT NULL
    UNION ALL SELECT DISTINCT 'wallet_transactions', seller_id FROM wallet_transactions WHERE seller_id IS NOT NULL
), x AS (
    SELECT * FROM u WHERE NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = u.seller_id)
), g AS (
    SELECT table_name, count(*) AS n, list_sort(list(seller_id))[1:5] AS ids FROM x GROUP BY table_name
)
SELECT names.table_name, coalesce(g.n, 0)::BIGINT AS unknown_count, coalesce(g.ids, []::BIGINT[]) AS sample_ids
FROM names LEFT JOIN g ON names.table_name = g.table_name
