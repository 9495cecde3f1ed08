-- Credits due before they were issued.
SELECT 'credits' AS entity, 'due_before_issue' AS issue, credit_id::VARCHAR AS id, 'Warning' AS severity,
       'due ' || due_date::VARCHAR || ' before issue ' || issue_date::VARCHAR AS detail
FROM credits WHERE due_date < issue_date
