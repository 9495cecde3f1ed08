-- The restored credits table equals the original.
SELECT credit_id, seller_id, amount, issue_date, due_date, status, currency FROM credits
