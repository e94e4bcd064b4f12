-- The messages that the stored warehouse refuses.
SELECT place AS msg_offset, received_at, payload, reasons
FROM {{screened_messages_against_stored}} WHERE reasons IS NOT NULL
