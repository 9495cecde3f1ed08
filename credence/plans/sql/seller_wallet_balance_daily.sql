-- End-of-day wallet balance per known seller on each day with transactions.
WITH d AS (
    SELECT seller_id, created_at::DATE AS day, count(*) AS n, sum(amount) AS ch
    FROM wallet_transactions
    WHERE seller_id IS NOT NULL AND created_at IS NOT NULL AND amount IS NOT NULL
    GROUP BY seller_id, created_at::DATE
), b AS (
    SELECT d.seller_id, d.day, d.n, d.ch,
           (coalesce(s.initial_wallet, 0) + sum(d.ch) OVER (PARTITION BY d.seller_id ORDER BY d.day
                                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DECIMAL(28,2) AS balance
    FROM d JOIN sellers s ON d.seller_id = s.seller_id
)
SELECT seller_id, day, n::BIGINT AS transactions, ch::DECIMAL(28,2) AS day_change, balance, balance < 0 AS overdrawn FROM b
