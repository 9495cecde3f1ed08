-- Summary of loading the ten tables into an empty store.
SELECT 'senior_account_managers' AS table_name, (SELECT count(*) FROM senior_account_managers)::BIGINT AS records,
       (SELECT count(*) FROM senior_account_managers WHERE NOT (sam_id IS NOT NULL))::BIGINT AS quarantined,
       (SELECT count(*) FROM (SELECT sam_id FROM (SELECT DISTINCT * FROM senior_account_managers WHERE sam_id IS NOT NULL) GROUP BY ALL HAVING count(*) = 1))::BIGINT AS inserted,
       0::BIGINT AS updated, 0::BIGINT AS skipped,
       (SELECT count(*) FROM senior_account_managers v WHERE v.sam_id IS NOT NULL
          AND EXISTS (SELECT 1 FROM (SELECT sam_id FROM (SELECT DISTINCT * FROM senior_account_managers WHERE sam_id IS NOT NULL) GROUP BY ALL HAVING count(*) > 1) b WHERE v.sam_id IS NOT DISTINCT FROM b.sam_id))::BIGINT AS rejected,
       NULL::BIGINT AS unknown_sellers
UNION ALL
SELECT 'account_managers' AS table_name, (SELECT count(*) FROM account_managers)::BIGINT AS records,
       (SELECT count(*) FROM account_managers WHERE NOT (am_id IS NOT NULL))::BIGINT AS quarantined,
       (SELECT count(*) FROM (SELECT am_id FROM (SELECT DISTINCT * FROM account_managers WHERE am_id IS NOT NULL) GROUP BY ALL HAVING count(*) = 1))::BIGINT AS inserted,
       0::BIGINT AS updated, 0::BIGINT AS skipped,
       (SELECT count(*) FROM account_managers v WHERE v.am_id IS NOT NULL
          AND EXISTS (SELECT 1 FROM (SELECT am_id FROM (SELECT DISTINCT * FROM account_managers WHERE am_id IS NOT NULL) GROUP BY ALL HAVING count(*) > 1) b WHERE v.am_id IS NOT DISTINCT FROM b.am_id))::BIGINT AS rejected,
       NULL::BIGINT AS unknown_sellers
UNION ALL
SELECT 'sellers' AS table_name, (SELECT count(*) FROM sellers)::BIGINT AS records,
       (SELECT count(*) FROM sellers WHERE NOT (seller_id IS NOT NULL AND seller_name IS NOT NULL AND market IS NOT NULL))::BIGINT AS quarantined,
       (SELECT count(*) FROM (SELECT seller_id FROM (SELECT DISTINCT * FROM sellers WHERE seller_id IS NOT NULL AND seller_name IS NOT NULL AND market IS NOT NULL) GROUP BY ALL HAVING count(*) = 1))::BIGINT AS inserted,
       0::BIGINT AS updated, 0::BIGINT AS skipped,
       (SELECT count(*) FROM sellers v WHERE v.seller_id IS NOT NULL AND v.seller_name IS NOT NULL AND v.market IS NOT NULL
          AND EXISTS (SELECT 1 FROM (SELECT seller_id FROM (SELECT DISTINCT * FROM sellers WHERE seller_id IS NOT NULL AND seller_name IS NOT NULL AND market IS NOT NULL) GROUP BY ALL HAVING count(*) > 1) b WHERE v.seller_id IS NOT DISTINCT FROM b.seller_id))::BIGINT AS rejected,
       NULL::BIGINT AS unknown_sellers
UNION ALL
SELECT 'credits' AS table_name, (SELECT count(*) FROM credits)::BIGINT AS records,
       (SELECT count(*) FROM credits WHERE NOT (credit_id IS NOT NULL AND seller_id IS NOT NULL AND amount IS NOT NULL))::BIGINT AS quarantined,
       (SELECT count(*) FROM (SELECT credit_id FROM (SELECT DISTINCT * FROM credits WHERE credit_id IS NOT NULL AND seller_id IS NOT NULL AND amount IS NOT NULL) GROUP BY ALL HAVING count(*) = 1))::BIGINT AS inserted,
       0::BIGINT AS updated, 0::BIGINT AS skipped,
       (SELECT count(*) FROM credits v WHERE v.credit_id IS NOT NULL AND v.seller_id IS NOT NULL AND v.amount IS NOT NULL
          AND EXISTS (SELECT 1 FROM (SELECT credit_id FROM (SELECT DISTINCT * FROM credits WHERE credit_id IS NOT NULL AND seller_id IS NOT NULL AND amount IS NOT NULL) GROUP BY ALL HAVING count(*) > 1) b WHERE v.credit_id IS NOT DISTINCT FROM b.credit_id))::BIGINT AS rejected,
       (SELECT count(DISTINCT seller_id) FROM credits x WHERE seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = x.seller_id))::BIGINT AS unknown_sellers
UNION ALL
SELECT 'leads' AS table_name, (SELECT count(*) FROM leads)::BIGINT AS records,
       (SELECT count(*) FROM leads WHERE NOT (lead_id IS NOT NULL AND seller_id IS NOT NULL))::BIGINT AS quarantined,
       (SELECT count(*) FROM (SELECT lead_id FROM (SELECT DISTINCT * FROM leads WHERE lead_id IS NOT NULL AND seller_id IS NOT NULL) GROUP BY ALL HAVING count(*) = 1))::BIGINT AS inserted,
       0::BIGINT AS updated, 0::BIGINT AS skipped,
       (SELECT count(*) FROM leads v WHERE v.lead_id IS NOT NULL AND v.seller_id IS NOT NULL
          AND EXISTS (SELECT 1 FROM (SELECT lead_id FROM (SELECT DISTINCT * FROM leads WHERE lead_id IS NOT NULL AND seller_id IS NOT NULL) GROUP BY ALL HAVING count(*) > 1) b WHERE v.lead_id IS NOT DISTINCT FROM b.lead_id))::BIGINT AS rejected,
       (SELECT count(DISTINCT seller_id) FROM leads x WHERE seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = x.seller_id))::BIGINT AS unknown_sellers
UNION ALL
SELECT 'invoices' AS table_name, (SELECT count(*) FROM invoices)::BIGINT AS records,
       (SELECT count(*) FROM invoices WHERE NOT (invoice_id IS NOT NULL AND seller_id IS NOT NULL))::BIGINT AS quarantined,
       (SELECT count(*) FROM (SELECT invoice_id FROM (SELECT DISTINCT * FROM invoices WHERE invoice_id IS NOT NULL AND seller_id IS NOT NULL) GROUP BY ALL HAVING count(*) = 1))::BIGINT AS inserted,
       0::BIGINT AS updated, 0::BIGINT AS skipped,
       (SELECT count(*) FROM invoices v WHERE v.invoice_id IS NOT NULL AND v.seller_id IS NOT NULL
          AND EXISTS (SELECT 1 FROM (SELECT invoice_id FROM (SELECT DISTINCT * FROM invoices WHERE invoice_id IS NOT NULL AND seller_id IS NOT NULL) GROUP BY ALL HAVING count(*) > 1) b WHERE v.invoice_id IS NOT DISTINCT FROM b.invoice_id))::BIGINT AS rejected,
       (SELECT count(DISTINCT seller_id) FROM invoices x WHERE seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = x.seller_id))::BIGINT AS unknown_sellers
UNION ALL
SELECT 'invoice_items' AS table_name, (SELECT count(*) FROM invoice_items)::BIGINT AS records,
       (SELECT count(*) FROM invoice_items WHERE NOT (invoice_id IS NOT NULL AND item_type IS NOT NULL AND amount IS NOT NULL))::BIGINT AS quarantined,
       (SELECT count(*) FROM (SELECT invoice_id, item_type FROM (SELECT DISTINCT * FROM invoice_items WHERE invoice_id IS NOT NULL AND item_type IS NOT NULL AND amount IS NOT NULL) GROUP BY ALL HAVING count(*) = 1))::BIGINT AS inserted,
       0::BIGINT AS updated, 0::BIGINT AS skipped,
       (SELECT count(*) FROM invoice_items v WHERE v.invoice_id IS NOT NULL AND v.item_type IS NOT NULL AND v.amount IS NOT NULL
          AND EXISTS (SELECT 1 FROM (SELECT invoice_id, item_type FROM (SELECT DISTINCT * FROM invoice_items WHERE invoice_id IS NOT NULL AND item_type IS NOT NULL AND amount IS NOT NULL) GROUP BY ALL HAVING count(*) > 1) b WHERE v.invoice_id IS NOT DISTINCT FROM b.invoice_id AND v.item_type IS NOT DISTINCT FROM b.item_type))::BIGINT AS rejected,
       NULL::BIGINT AS unknown_sellers
UNION ALL
SELECT 'wallet_transactions' AS table_name, (SELECT count(*) FROM wallet_transactions)::BIGINT AS records,
       (SELECT count(*) FROM wallet_transactions WHERE NOT (transaction_id IS NOT NULL AND seller_id IS NOT NULL AND amount IS NOT NULL))::BIGINT AS quarantined,
       (SELECT count(*) FROM (SELECT transaction_id FROM (SELECT DISTINCT * FROM wallet_transactions WHERE transaction_id IS NOT NULL AND seller_id IS NOT NULL AND amount IS NOT NULL) GROUP BY ALL HAVING count(*) = 1))::BIGINT AS inserted,
       0::BIGINT AS updated, 0::BIGINT AS skipped,
       (SELECT count(*) FROM wallet_transactions v WHERE v.transaction_id IS NOT NULL AND v.seller_id IS NOT NULL AND v.amount IS NOT NULL
          AND EXISTS (SELECT 1 FROM (SELECT transaction_id FROM (SELECT DISTINCT * FROM wallet_transactions WHERE transaction_id IS NOT NULL AND seller_id IS NOT NULL AND amount IS NOT NULL) GROUP BY ALL HAVING count(*) > 1) b WHERE v.transaction_id IS NOT DISTINCT FROM b.transaction_id))::BIGINT AS rejected,
       (SELECT count(DISTINCT seller_id) FROM wallet_transactions x WHERE seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = x.seller_id))::BIGINT AS unknown_sellers
UNION ALL
SELECT 'credit_histories' AS table_name, (SELECT count(*) FROM credit_histories)::BIGINT AS records,
       (SELECT count(*) FROM credit_histories WHERE NOT (credit_id IS NOT NULL AND status IS NOT NULL AND changed_at IS NOT NULL))::BIGINT AS quarantined,
       (SELECT count(*) FROM (SELECT credit_id, changed_at, status FROM (SELECT DISTINCT * FROM credit_histories WHERE credit_id IS NOT NULL AND status IS NOT NULL AND changed_at IS NOT NULL) GROUP BY ALL HAVING count(*) = 1))::BIGINT AS inserted,
       0::BIGINT AS updated, 0::BIGINT AS skipped,
       (SELECT count(*) FROM credit_histories v WHERE v.credit_id IS NOT NULL AND v.status IS NOT NULL AND v.changed_at IS NOT NULL
          AND EXISTS (SELECT 1 FROM (SELECT credit_id, changed_at, status FROM (SELECT DISTINCT * FROM credit_histories WHERE credit_id IS NOT NULL AND status IS NOT NULL AND changed_at IS NOT NULL) GROUP BY ALL HAVING count(*) > 1) b WHERE v.credit_id IS NOT DISTINCT FROM b.credit_id AND v.changed_at IS NOT DISTINCT FROM b.changed_at AND v.status IS NOT DISTINCT FROM b.status))::BIGINT AS rejected,
       NULL::BIGINT AS unknown_sellers
UNION ALL
SELECT 'credit_chat' AS table_name, (SELECT count(*) FROM credit_chat)::BIGINT AS records,
       (SELECT count(*) FROM credit_chat WHERE NOT (credit_id IS NOT NULL AND user_id IS NOT NULL AND role IS NOT NULL AND message_time IS NOT NULL AND message IS NOT NULL))::BIGINT AS quarantined,
       (SELECT count(*) FROM (SELECT credit_id, user_id, message_time FROM (SELECT DISTINCT * FROM credit_chat WHERE credit_id IS NOT NULL AND user_id IS NOT NULL AND role IS NOT NULL AND message_time IS NOT NULL AND message IS NOT NULL) GROUP BY ALL HAVING count(*) = 1))::BIGINT AS inserted,
       0::BIGINT AS updated, 0::BIGINT AS skipped,
       (SELECT count(*) FROM credit_chat v WHERE v.credit_id IS NOT NULL AND v.user_id IS NOT NULL AND v.role IS NOT NULL AND v.message_time IS NOT NULL AND v.message IS NOT NULL
          AND EXISTS (SELECT 1 FROM (SELECT credit_id, user_id, message_time FROM (SELECT DISTINCT * FROM credit_chat WHERE credit_id IS NOT NULL AND user_id IS NOT NULL AND role IS NOT NULL AND message_time IS NOT NULL AND message IS NOT NULL) GROUP BY ALL HAVING count(*) > 1) b WHERE v.credit_id IS NOT DISTINCT FROM b.credit_id AND v.user_id IS NOT DISTINCT FROM b.user_id AND v.message_time IS NOT DISTINCT FROM b.message_time))::BIGINT AS rejected,
       NULL::BIGINT AS unknown_sellers
