-- The last recorded status per credit; at a shared instant the alphabetically greatest.
WITH h AS (
    SELECT credit_id, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS st, changed_at
    FROM credit_histories WHERE status IS NOT NULL AND changed_at IS NOT NULL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY credit_id ORDER BY changed_at DESC, st DESC) AS rn FROM h
)
SELECT credit_id, st AS latest_status, changed_at FROM r WHERE rn = 1
