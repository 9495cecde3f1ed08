-- One-row probe: stored rates, distinct stored credit currencies, check time.
SELECT (SELECT count(*) FROM exchange_rates)::BIGINT AS rate_rows,
       (SELECT count(DISTINCT currency) FROM credits)::BIGINT AS credit_currencies,
       TIMESTAMP '2025-12-01 00:00:00' AS checked_at
