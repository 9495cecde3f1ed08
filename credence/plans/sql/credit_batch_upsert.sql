-- The credits table after merging the landing batch by credit_id.
WITH t AS (
    SELECT *, nullif(regexp_replace(credit_id, '^\s+|\s+$', '', 'g'), '') AS x_credit_id, nullif(regexp_replace(seller_id, '^\s+|\s+$', '', 'g'), '') AS x_seller_id, nullif(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '') AS x_amount,
           nullif(regexp_replace(issue_date, '^\s+|\s+$', '', 'g'), '') AS x_issue_date, nullif(regexp_replace(due_date, '^\s+|\s+$', '', 'g'), '') AS x_due_date,
           lower(nullif(regexp_replace(status, '^\s+|\s+$', '', 'g'), '')) AS t_status, upper(nullif(regexp_replace(currency, '^\s+|\s+$', '', 'g'), '')) AS t_currency
    FROM credit_updates
), p AS (
    SELECT *,
           CASE WHEN regexp_matches(x_credit_id, '^-?[0-9]+$') THEN TRY_CAST(x_credit_id AS BIGINT) END AS t_credit_id,
           CASE WHEN regexp_matches(x_seller_id, '^-?[0-9]+$') THEN TRY_CAST(x_seller_id AS BIGINT) END AS t_seller_id,
           CASE WHEN regexp_matches(x_amount, '^-?[0-9]+(\.[0-9]{1,2})?$') THEN TRY_CAST(x_amount AS DECIMAL(18,2)) END AS t_amount,
           CASE WHEN regexp_matches(x_issue_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(x_issue_date AS DATE) END AS t_issue_date,
           CASE WHEN regexp_matches(x_due_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(x_due_date AS DATE) END AS t_due_date
    FROM t
), r AS (
    SELECT *, list_sort(list_filter([
        CASE WHEN x_credit_id IS NULL THEN 'missing_credit_id' END,
        CASE WHEN x_seller_id IS NULL THEN 'missing_seller_id' END,
        CASE WHEN x_amount IS NULL THEN 'missing_amount' END,
        CASE WHEN x_credit_id IS NOT NULL AND t_credit_id IS NULL THEN 'bad_credit_id' END,
        CASE WHEN x_seller_id IS NOT NULL AND t_seller_id IS NULL THEN 'bad_seller_id' END,
        CASE WHEN x_amount IS NOT NULL AND t_amount IS NULL THEN 'bad_amount' END,
        CASE WHEN x_issue_date IS NOT NULL AND t_issue_date IS NULL THEN 'bad_issue_date' END,
        CASE WHEN x_due_date IS NOT NULL AND t_due_date IS NULL THEN 'bad_due_date' END
    ], lambda x: x IS NOT NULL)) AS reasons
    FROM p
), g AS (
    SELECT * FROM r WHERE len(reasons) = 0
), win AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY t_credit_id ORDER BY arrived_at DESC, source_file DESC, line_no DESC) AS rn FROM g
    ) WHERE rn = 1
)
SELECT c.credit_id, c.seller_id, c.amount, c.issue_date, c.due_date, c.status, c.currency
FROM credits c WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.t_credit_id = c.credit_id)
UNION ALL
SELECT t_credit_id, t_seller_id, t_amount, t_issue_date, t_due_date, t_status, t_currency FROM win
