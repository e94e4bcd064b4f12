-- Each message once, with its deliveries. Its place is its offset, and its object is null if the payload is corrupt.
SELECT
    msg_offset AS place,
    received_at,
    payload,
    count(*) AS deliveries,
    CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS object
FROM operation_messages
GROUP BY msg_offset, received_at, payload
