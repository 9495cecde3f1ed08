-- Mean and median days from credit issue to first confirmed lead, per market.
WITH c AS (
    SELECT credit_id, seller_id, issue_date FROM credits
    WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) IN ('approved', 'paid', 'deposit')
      AND seller_id IS NOT NULL AND issue_date IS NOT NULL
), l AS (
    SELECT lead_id, seller_id, created_at FROM leads
    WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'confirmed' AND seller_id IS NOT NULL AND created_at IS NOT NULL
), m AS (
    SELECT c.credit_id, c.seller_id, c.issue_date, l.created_at,
           row_number() OVER (PARTITION BY c.credit_id ORDER BY l.created_at, l.lead_id) AS rn
    FROM c JOIN l ON c.seller_id = l.seller_id AND l.created_at >= c.issue_date::TIMESTAMP
), f AS (
    SELECT upper(regexp_replace(s.market, '^\s+|\s+$', '', 'g')) AS market, (m.created_at::DATE - m.issue_date) AS d
    FROM m LEFT JOIN sellers s ON m.seller_id = s.seller_id WHERE m.rn = 1
)
SELECT market, avg(d)::DOUBLE AS avg_days, median(d)::DOUBLE AS median_days, count(*)::BIGINT AS credit_count
FROM f GROUP BY market
