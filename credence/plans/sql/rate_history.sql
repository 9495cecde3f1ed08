-- Every rate effective by 2025-12-01 with its pair's latest effective date.
SELECT rate_id, from_currency, to_currency, rate, effective_date,
       max(effective_date) OVER (PARTITION BY from_currency, to_currency) AS latest_date
FROM exchange_rates WHERE effective_date <= DATE '2025-12-01'
