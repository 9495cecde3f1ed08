-- Forward x reverse rate for each ordered pair quoted both ways on 2025-06-01.
WITH d AS (SELECT * FROM exchange_rates WHERE effective_date = DATE '2025-06-01')
SELECT f.from_currency, f.to_currency, f.rate AS forward_rate, r.rate AS reverse_rate,
       round(f.rate * r.rate, 4)::DECIMAL(10,4) AS round_trip
FROM d f JOIN d r ON f.from_currency = r.to_currency AND f.to_currency = r.from_currency
WHERE f.from_currency <> f.to_currency
