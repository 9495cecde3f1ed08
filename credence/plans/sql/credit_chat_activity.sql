-- Per credit conversation: messages, participants, first and last message, first agent reply delay.
WITH d AS (
    SELECT DISTINCT credit_id, user_id, role, message_time, message FROM credit_chat
), r AS (
    SELECT *, lower(regexp_replace(role, '^\s+|\s+$', '', 'g')) AS rl FROM d
), s AS (
    SELECT credit_id, min(message_time) FILTER (WHERE rl = 'seller') AS first_seller FROM r GROUP BY credit_id
), a AS (
    SELECT s.credit_id, min(r.message_time) AS reply_at
    FROM s JOIN r ON r.credit_id = s.credit_id AND r.rl = 'agent' AND r.message_time >= s.first_seller
    GROUP BY s.credit_id
)
SELECT r.credit_id, count(*)::BIGINT AS messages, count(DISTINCT r.user_id)::BIGINT AS participants,
       min(r.message_time) AS first_message_at, max(r.message_time) AS last_message_at,
       floor((epoch_us(any_value(a.reply_at)) - epoch_us(any_value(s.first_seller))) / 60000000)::BIGINT AS first_reply_minutes
FROM r JOIN s ON r.credit_id = s.credit_id LEFT JOIN a ON r.credit_id = a.credit_id
GROUP BY r.credit_id
