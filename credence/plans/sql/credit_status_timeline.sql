-- Periods that each credit spent in one status.
WITH e AS (
    SELECT credit_id, changed_at, max(lower(regexp_replace(status, '^\s+|\s+$', '', 'g'))) AS status
    FROM credit_histories WHERE status IS NOT NULL AND changed_at IS NOT NULL GROUP BY credit_id, changed_at
), p AS (
    SELECT * FROM e WHERE status IS DISTINCT FROM (
        SELECT arg_max(x.status, x.changed_at) FROM e x WHERE x.credit_id = e.credit_id AND x.changed_at < e.changed_at)
), n AS (
    SELECT *, row_number() OVER (PARTITION BY credit_id ORDER BY changed_at) AS period_no,
           lead(changed_at) OVER (PARTITION BY credit_id ORDER BY changed_at) AS left_at
    FROM p
)
SELECT credit_id, period_no::BIGINT AS period_no, status, changed_at AS entered_at, left_at,
       ((epoch_us(left_at) - epoch_us(changed_at)) // 1000000)::BIGINT AS seconds_in_status
FROM n
