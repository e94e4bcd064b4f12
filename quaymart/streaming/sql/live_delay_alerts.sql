-- The sliding six-hour windows in which at least half of five or more messages report a delay.
WITH windowed AS (
    SELECT *, date_trunc('hour', received_at) - to_hours(unnest(range(6))) AS window_start
    FROM {{message_records}} WHERE port_name IS NOT NULL
)
SELECT
    port_name,
    window_start,
    window_start + INTERVAL 6 HOURS AS window_end,
    count(*) AS messages,
    count(*) FILTER (status = 'delayed') AS delayed_messages,
    max(delay_weight) AS max_delay_weight
FROM windowed
GROUP BY port_name, window_start HAVING messages >= 5 AND 2 * delayed_messages >= messages
