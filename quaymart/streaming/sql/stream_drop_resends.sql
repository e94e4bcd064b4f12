-- The first message with each payload.
SELECT DISTINCT ON (payload) place AS msg_offset, received_at, call_key, eqp_id
FROM {{message_records}} WHERE payload IS NOT NULL ORDER BY place
