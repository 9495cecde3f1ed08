-- Every lead unchanged, with the first day of its creation month.
SELECT *, date_trunc('month', created_at)::DATE AS created_month FROM leads
