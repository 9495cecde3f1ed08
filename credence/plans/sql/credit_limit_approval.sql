-- New credit requests decided one after the other within their seller's limit, in its preferred currency.
WITH RECURSIVE lr AS (
    SELECT from_currency, to_currency, arg_max(rate, effective_date) AS rate FROM exchange_rates
    WHERE effective_date <= DATE '2025-12-01' GROUP BY from_currency, to_currency
), s AS (
    SELECT seller_id, credit_limit, coalesce(upper(regexp_replace(preferred_currency, '^\s+|\s+$', '', 'g')), 'USD') AS pref FROM sellers
), lines AS (
    SELECT DISTINCT source_file, line_no, arrived_at,
           nullif(regexp_replace(credit_id, '^\s+|\s+$', '', 'g'), '') AS cid,
           nullif(regexp_replace(seller_id, '^\s+|\s+$', '', 'g'), '') AS sid,
           nullif(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '') AS amt,
           upper(nullif(regexp_replace(currency, '^\s+|\s+$', '', 'g'), '')) AS cur
    FROM credit_updates
), typed AS (
    SELECT source_file, line_no, arrived_at, cur,
           CASE WHEN regexp_matches(cid, '^-?[0-9]+$') THEN TRY_CAST(cid AS BIGINT) END AS credit_id,
           CASE WHEN regexp_matches(sid, '^-?[0-9]+$') THEN TRY_CAST(sid AS BIGINT) END AS seller_id,
           CASE WHEN regexp_matches(amt, '^-?[0-9]+(\.[0-9]{1,2})?$') THEN TRY_CAST(amt AS DECIMAL(18,2)) END AS amount
    FROM lines
), accepted AS (
    SELECT t.*, s.credit_limit, s.pref, coalesce(cur, pref) AS currency,
           row_number() OVER (PARTITION BY credit_id ORDER BY arrived_at DESC, source_file DESC, line_no DESC) AS newest
    FROM typed t JOIN s USING (seller_id)
    WHERE credit_id IS NOT NULL AND amount > 0 AND coalesce(cur, pref) IN ('USD', 'EUR', 'SAR', 'AED')
      AND credit_id NOT IN (SELECT credit_id FROM credits)
), q AS (
    SELECT credit_id, seller_id, credit_limit, (a.amount * coalesce(rate, 1))::DECIMAL(38,8) AS asked,
           row_number() OVER (PARTITION BY seller_id ORDER BY arrived_at, source_file, line_no) AS turn
    FROM accepted a LEFT JOIN lr ON from_currency = a.currency AND to_currency = a.pref WHERE newest = 1
), u AS (
    SELECT c.seller_id, sum(c.amount * coalesce(rate, 1))::DECIMAL(38,8) AS used
    FROM credits c JOIN s USING (seller_id)
    LEFT JOIN lr ON from_currency = coalesce(upper(regexp_replace(c.currency, '^\s+|\s+$', '', 'g')), 'USD') AND to_currency = s.pref
    GROUP BY c.seller_id
), d AS (
    SELECT q.*, coalesce(used, 0)::DECIMAL(38,8) AS used_before, coalesce(coalesce(used, 0) + asked <= credit_limit, true) AS approved
    FROM q LEFT JOIN u USING (seller_id) WHERE turn = 1
    UNION ALL
    SELECT n.* EXCLUDE (before), n.before::DECIMAL(38,8), coalesce(n.before + n.asked <= n.credit_limit, true)
    FROM (SELECT q.*, d.used_before + CASE WHEN d.approved THEN d.asked ELSE 0 END AS before FROM d JOIN q ON q.seller_id = d.seller_id AND q.turn = d.turn + 1) n
)
SELECT credit_id, seller_id, asked AS amount_in_preferred, used_before, credit_limit, approved FROM d
