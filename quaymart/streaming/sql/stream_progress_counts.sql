-- The health of the feed per hour.
SELECT
    date_trunc('hour', received_at) AS hour_start,
    sum(deliveries)::BIGINT AS deliveries,
    count(*) AS messages,
    count(*) FILTER (reasons = 'corrupt_json') AS corrupt_messages,
    count(*) FILTER (received_at > departed_at + INTERVAL 24 HOURS) AS late_messages,
    max(place) AS last_offset
FROM {{message_records}}
GROUP BY hour_start
