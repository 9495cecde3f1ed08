-- Requested wallet transactions, accepted or rejected; of several good lines with a new id the first to arrive is accepted.
WITH lines AS (
    SELECT DISTINCT source_file, line_no, arrived_at,
           nullif(regexp_replace(transaction_id, '^\s+|\s+$', '', 'g'), '') AS id,
           nullif(regexp_replace(seller_id, '^\s+|\s+$', '', 'g'), '') AS seller,
           lower(nullif(regexp_replace(type, '^\s+|\s+$', '', 'g'), '')) AS kind,
           nullif(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '') AS money,
           upper(nullif(regexp_replace(currency, '^\s+|\s+$', '', 'g'), '')) AS asked
    FROM wallet_requests
), typed AS (
    SELECT *, CASE WHEN regexp_matches(seller, '^-?[0-9]+$') THEN TRY_CAST(seller AS BIGINT) END AS sid,
           CASE WHEN regexp_matches(money, '^-?[0-9]+(\.[0-9]{1,2})?$') THEN TRY_CAST(money AS DECIMAL(18,2)) END AS amt
    FROM lines
), known AS (
    SELECT t.*, s.seller_id AS found, coalesce(upper(nullif(regexp_replace(s.preferred_currency, '^\s+|\s+$', '', 'g'), '')), 'USD') AS preferred
    FROM typed t LEFT JOIN sellers s ON t.sid = s.seller_id
), checked AS (
    SELECT *, coalesce(asked, preferred) AS cur,
           CASE WHEN id IS NULL OR sid IS NULL OR amt IS NULL THEN 'bad_request'
                WHEN found IS NULL THEN 'unknown_seller'
                WHEN coalesce(asked, preferred) NOT IN ('USD', 'EUR', 'SAR', 'AED') THEN 'unknown_currency' END AS failed
    FROM known
), judged AS (
    SELECT *, coalesce(failed, CASE
        WHEN id IN (SELECT transaction_id FROM wallet_transactions) THEN 'duplicate'
        WHEN row_number() OVER (PARTITION BY id, failed IS NULL ORDER BY arrived_at, source_file, line_no) > 1 THEN 'duplicate' END) AS reason
    FROM checked
)
SELECT source_file, line_no, id AS transaction_id, reason IS NULL AS accepted, reason AS reject_reason,
       CASE WHEN reason IS NULL THEN sid END AS seller_id, CASE WHEN reason IS NULL THEN kind END AS type,
       CASE WHEN reason IS NULL THEN amt END AS amount, CASE WHEN reason IS NULL THEN cur END AS currency,
       CASE WHEN reason IS NULL THEN cur <> preferred END AS currency_mismatch,
       CASE WHEN reason IS NULL THEN arrived_at END AS created_at
FROM judged
