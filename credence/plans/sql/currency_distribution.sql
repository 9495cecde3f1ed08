-- Count and share of credits per stored currency value, NULL included.
WITH g AS (SELECT currency, count(*) AS n FROM credits GROUP BY currency), t AS (SELECT count(*) AS total FROM credits)
SELECT currency, n::BIGINT AS credit_count, ((n * 100 * 200 + total) // (2 * total))::DOUBLE / 100 AS pct FROM g, t
