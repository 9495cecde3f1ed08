-- Every seller in every week, then runs of neighbouring weeks with an open gap.
WITH due AS (
    SELECT seller_id, period_end::DATE AS day, coalesce(total, 0) AS amount FROM invoices WHERE seller_id IS NOT NULL AND period_end IS NOT NULL
), paid AS (
    SELECT seller_id, created_at::DATE AS day, coalesce(amount, 0) AS amount FROM wallet_transactions
    WHERE seller_id IS NOT NULL AND created_at IS NOT NULL AND lower(trim(type, E' \t\n\r')) = 'invoice_payout'
), weeks AS (
    SELECT unnest(generate_series(DATE '2022-12-25', DATE '2025-11-23', INTERVAL 7 DAY))::DATE AS week
), daily AS (
    SELECT seller_id, day, sum(due) AS due, sum(paid) AS paid
    FROM (SELECT seller_id, day, amount AS due, 0 AS paid FROM due UNION ALL SELECT seller_id, day, 0, amount FROM paid) GROUP BY ALL
), totals AS (
    SELECT seller_id, week,
        coalesce(sum(due) FILTER (day < week), 0)::DECIMAL(28,2) AS due, coalesce(sum(paid) FILTER (day < week + 7), 0)::DECIMAL(28,2) AS paid
    FROM daily, weeks GROUP BY ALL
), open_gaps AS (
    SELECT seller_id, week, paid - due AS gap, row_number() OVER (PARTITION BY seller_id ORDER BY week) AS place
    FROM totals WHERE due > 0 AND abs(paid - due) > 0.01 AND abs(paid - due) * 200 > due
)
SELECT seller_id, min(week) AS first_week, max(week) AS last_week, count(*) AS weeks,
    arg_min(gap, week)::DECIMAL(28,2) AS first_gap, arg_max(gap, week)::DECIMAL(28,2) AS last_gap, max(week) = DATE '2025-11-23' AS ongoing
FROM open_gaps GROUP BY seller_id, week - (place * 7)::INTEGER
